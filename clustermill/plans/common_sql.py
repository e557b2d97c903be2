"""Shared CTEs and SQL fragments for the DuckDB reference queries.

The queries favour readability over speed, and read the input tables as views of the same name.
"""

from __future__ import annotations

DECIMAL_PATTERN = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"


def is_valid_vector(vector: str = "features", dim: int = 16) -> str:
    """Build a predicate that checks that ``vector`` holds exactly ``dim`` finite numbers."""
    finite_count = f"len(list_filter({vector}, lambda v: isfinite(v)))"
    return f"coalesce(len({vector}) = {dim} AND {finite_count} = {dim}, false)"


def squared(left: str, right: str) -> str:
    """Build an expression for the squared Euclidean distance between two vectors."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda v: (v[1] - v[2]) ** 2))"


def vector_expr(template: str, dim: int = 16) -> str:
    """Build a list expression by substituting each 1-based index for ``{i}`` in ``template``."""
    return f"[{', '.join(template.format(i=i) for i in range(1, dim + 1))}]"


def scaled(vector: str) -> str:
    """Build an expression that min-max scales a vector using the columns of ``bounds``."""
    scaled_value = (
        "CASE WHEN high[i] > low[i] THEN (v - low[i]) / (high[i] - low[i]) ELSE 0 END"
    )
    return f"list_transform({vector}, lambda v, i: {scaled_value})"


def bounds(points: str) -> str:
    """Build the ``bounds`` CTE: one row with the ``low`` and ``high`` vectors of ``points``."""
    low = vector_expr("min(features[{i}])")
    high = vector_expr("max(features[{i}])")
    return f"bounds AS (SELECT {low} AS low, {high} AS high FROM {points})"


def nearest(points: str, id_col: str, centroids: str = "starts") -> str:
    """Build a query for each point's nearest centroid and squared distance ``sq``, per set."""
    return f"""
        SELECT p.*, c.set_name, c.cluster_no, c.centroid, {squared("p.x", "c.centroid")} AS sq
        FROM {points} p, {centroids} c
        QUALIFY row_number() OVER (
            PARTITION BY p.{id_col}, c.set_name ORDER BY sq, c.cluster_no) = 1"""


BEANS_CTE = f"beans AS (SELECT * FROM bean_points WHERE {is_valid_vector()})"

SCANS_CTE = f"scans AS (SELECT DISTINCT ON (scan_id) *, features AS x FROM bean_scans WHERE {is_valid_vector()})"

MEMBERS_CTE = f"""{BEANS_CTE},
    sorted AS (SELECT * FROM beans JOIN sorter_bins USING (point_id) WHERE cluster_no IS NOT NULL),
    {bounds("sorted")},
    members AS (SELECT sorted.*, {scaled("features")} AS x FROM sorted, bounds)"""

LOT_MEANS_CTE = f"""lots AS MATERIALIZED (
    SELECT lot_id, {scaled("mean")} AS x
    FROM bounds, (
        SELECT lot_id, {vector_expr("avg(features[{i}])")} AS mean
        FROM beans WHERE lot_id IS NOT NULL GROUP BY lot_id))"""


def raw_starts_cte(pattern: str) -> str:
    """Build the ``starts`` CTE: the initial centroid sets whose name matches a regex."""
    return f"starts AS (FROM start_centroids WHERE regexp_full_match(set_name, '{pattern}'))"


def raw_space_cte(pattern: str = "house") -> str:
    """Build CTEs for ``points``, with the unscaled vector as ``x``, and the matching ``starts``."""
    points_cte = "points AS MATERIALIZED (SELECT *, features AS x FROM beans)"
    return f"{BEANS_CTE}, {points_cte}, {raw_starts_cte(pattern)}"


def scaled_space_cte(pattern: str = "house") -> str:
    """Like ``raw_space_cte``, but scale ``x`` and the initial centroids by the beans' ``bounds``."""
    return f"""{BEANS_CTE}, {bounds("beans")},
        points AS (SELECT beans.*, {scaled("features")} AS x FROM beans, bounds),
        starts AS (
            SELECT set_name, cluster_no, {scaled("centroid")} AS centroid
            FROM start_centroids, bounds WHERE regexp_full_match(set_name, '{pattern}'))"""


POINTS_PER_SET_QUERY = """
    SELECT set_name, point_id, x, 1.0::DOUBLE AS w, 1.0 AS power
    FROM points, (SELECT DISTINCT set_name FROM starts)"""


def lloyd_cte(
    input_query: str = POINTS_PER_SET_QUERY, starts: str = "starts", dim: int = 16
) -> str:
    """Build recursive CTEs that run Lloyd's k-means algorithm once per ``set_name``.

    ``input_query`` selects each fit's points, their weight ``w`` and the ``power`` to which the
    squared distance is raised in the cost. Defines ``history`` (one row per iteration and
    centroid), ``model`` (the last iteration) and ``fitted`` (the final assignment).
    """
    assignment_query = """
        SELECT inputs.*, best.no AS cluster_no, best.distance ** 2 AS sq
        FROM (
            SELECT set_name, point_id,
                min(struct_pack(distance := list_distance(x, centroid), no := cluster_no)) AS best
            FROM inputs JOIN {} USING (set_name) GROUP BY ALL)
        JOIN inputs USING (set_name, point_id)""".format
    return f"""
    inputs AS MATERIALIZED ({input_query}),
    steps AS (
        SELECT set_name, -1 AS round_no, cluster_no, centroid, 1::BIGINT AS n_points,
            0::DOUBLE AS total_weight, centroid AS mean, 0::DOUBLE AS total_cost, false AS is_last
        FROM {starts}
        UNION ALL (
            WITH moved AS (
                SELECT set_name, round_no + 1 AS round_no, total_cost AS earlier, mean AS centroid,
                    row_number() OVER (PARTITION BY set_name ORDER BY cluster_no) - 1 AS cluster_no
                FROM steps WHERE n_points > 0 AND NOT is_last)
            SELECT set_name, round_no, cluster_no, centroid, count(w), coalesce(sum(w), 0),
                {vector_expr("sum(w * x[{i}]) / sum(w)", dim)},
                sum(sum(w * sq ** power)) OVER (PARTITION BY set_name) AS cost,
                round_no > 0 AND (round_no = 40 OR cost = 0 OR abs(cost / earlier - 1) <= 0.01)
            FROM moved LEFT JOIN ({assignment_query("moved")}) USING (set_name, cluster_no)
            GROUP BY set_name, round_no, earlier, cluster_no, centroid)),
    history AS (FROM steps WHERE round_no >= 0),
    model AS (SELECT *, round_no AS rounds FROM history WHERE is_last),
    fitted AS (
        FROM ({assignment_query("model")})
        JOIN (SELECT DISTINCT set_name, rounds, total_cost FROM model) USING (set_name))"""


def parsed_lines_query(table: str) -> str:
    """Build a query that deduplicates a table's lines, then parses and validates their fields."""
    is_number = (
        f"regexp_full_match(f, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST(f AS DOUBLE))"
    )
    return rf"""
        SELECT file_name, line_no, line_text, regexp_full_match(line_text, '[ \t]*') AS blank,
            len(fields)::INT AS n_fields, fields[-1] AS label,
            TRY_CAST(fields[:-2] AS DOUBLE[]) AS features,
            list_position(
                list_transform(fields[:-2], lambda f: coalesce({is_number}, false)), false
            ) - 1 AS bad_field
        FROM (SELECT DISTINCT *, string_split(line_text, ',') AS fields FROM {table})"""


def adjusted_rand_query(contingency_table: str, group_col: str) -> str:
    """Build a query for the adjusted Rand index per group, from counts ``n`` by ``a`` and ``b``."""
    pair_count_query = (
        f"SELECT {group_col}, sum(n * (n - 1) / 2) AS {{}}"
        f" FROM (SELECT {group_col}, sum(n) AS n FROM {contingency_table} GROUP BY {group_col}{{}}) GROUP BY {group_col}"
    ).format
    return f"""
        SELECT {group_col},
            (joint - in_a * in_b / total)
                / nullif((in_a + in_b) / 2 - in_a * in_b / nullif(total, 0), 0) AS adjusted_rand
        FROM ({pair_count_query("joint", ", a, b")}) NATURAL JOIN ({pair_count_query("in_a", ", a")})
        NATURAL JOIN ({pair_count_query("in_b", ", b")}) NATURAL JOIN ({pair_count_query("total", "")})"""


def histogram_query(values_table: str) -> str:
    """Build a query for a 20-bin histogram of ``v`` per ``feature_no``, including empty bins."""
    return f"""
        SELECT feature_no, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 20 AS bin_low,
            lo + (bin_no + 1) * (hi - lo) / 20 AS bin_high,
            count(*) FILTER (bin = bin_no) AS n_points
        FROM ({binned_values_query(values_table)}), range(20) bins(bin_no)
        GROUP BY feature_no, bin_no, lo, hi"""


def binned_values_query(values_table: str) -> str:
    """Build a query that adds each value's ``bin`` and its feature's bounds ``lo`` and ``hi``."""
    return f"""
        SELECT *, CASE WHEN hi > lo THEN least(floor(20 * (v - lo) / (hi - lo)), 19) ELSE 0 END bin
        FROM (
            SELECT *, min(v) OVER (PARTITION BY feature_no) AS lo,
                max(v) OVER (PARTITION BY feature_no) AS hi
            FROM {values_table})"""


def feature_values_cte(points: str) -> str:
    """Build the ``feature_values`` CTE: ``points`` unnested into ``feature_no`` and value ``v``."""
    return f"""feature_values AS (
        SELECT *, generate_subscripts(features, 1)::INT - 1 AS feature_no, unnest(features) AS v
        FROM {points})"""
