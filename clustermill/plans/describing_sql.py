"""DuckDB reference queries for the jobs in ``describing`` that use no random sampling."""

from clustermill.plans.common_sql import (
    SCANS_CTE,
    adjusted_rand_query,
    vector_expr,
    feature_values_cte,
    lloyd_cte,
    nearest,
    scaled,
    scaled_space_cte,
)

_HOUSE_FIT_CTE = f"WITH RECURSIVE {scaled_space_cte()}, {lloyd_cte()}"

_SCALED_SCANS_CTE = f"""{SCANS_CTE}, scaled_scans AS (
    SELECT scan_id, features, low, high, {scaled("features")} AS x FROM scans, bounds)"""

CLUSTER_PROFILES = f"""{_HOUSE_FIT_CTE}, {feature_values_cte("fitted JOIN beans USING (point_id)")}
    SELECT cluster_no, feature_no, count(*) AS n_points, min(v) AS min_value, avg(v) AS mean_value,
        max(v) AS max_value, stddev_pop(v) AS std_value
    FROM feature_values GROUP BY ALL"""

CLUSTER_EXEMPLARS = f"""{_HOUSE_FIT_CTE}
    SELECT cluster_no,
        (row_number() OVER (PARTITION BY cluster_no ORDER BY sq, point_id))::INT AS place,
        point_id, sqrt(sq) AS distance, variety
    FROM fitted LEFT JOIN bean_labels USING (point_id) QUALIFY place <= 10"""

CLUSTER_OUTLIERS = f"""{_HOUSE_FIT_CTE}
    SELECT point_id, cluster_no, sqrt(sq) AS distance,
        avg(sqrt(sq)) OVER (PARTITION BY cluster_no) AS mean_distance
    FROM fitted QUALIFY distance > 3 * mean_distance"""

CLUSTER_CLASS_AGREEMENT = f"""{_HOUSE_FIT_CTE},
    labelled AS (
        SELECT cluster_no AS a, variety AS b
        FROM fitted JOIN bean_labels USING (point_id) WHERE variety IS NOT NULL),
    cells AS (SELECT true AS everything, a, b, count(*) AS n FROM labelled GROUP BY a, b)
    SELECT count(*) AS n_labelled,
        (SELECT sum(n) FROM (SELECT max(n) AS n FROM cells GROUP BY a)) / count(*) AS purity,
        (SELECT adjusted_rand FROM ({adjusted_rand_query("cells", "everything")})) AS adjusted_rand,
        (entropy(a) + entropy(b) - entropy(concat(a, ':', b)))
            / nullif((entropy(a) + entropy(b)) / 2, 0) AS nmi
    FROM labelled"""

SAVED_MODEL_SCORING = f"""{_HOUSE_FIT_CTE}, {_SCALED_SCANS_CTE}
    SELECT scan_id, cluster_no, sqrt(sq) AS distance,
        list_bool_or({vector_expr("features[{i}] NOT BETWEEN low[{i}] AND high[{i}]")}) AS out_of_bounds
    FROM ({nearest("scaled_scans", "scan_id", "model")})"""

NEAREST_CLASS_MEAN = f"""
    WITH {scaled_space_cte()}, {_SCALED_SCANS_CTE}, labelled AS (
        SELECT x, lower(trim(variety, ' ')) AS class
        FROM points JOIN bean_labels USING (point_id) WHERE class != ''),
    means AS (
        SELECT 'classes' AS set_name, class AS cluster_no, {vector_expr("avg(x[{i}])")} AS centroid
        FROM labelled GROUP BY class HAVING 100 * count(*) >= (SELECT count(*) FROM labelled))
    SELECT scan_id, cluster_no AS predicted_class, sqrt(sq) AS distance
    FROM scans LEFT JOIN ({nearest("scaled_scans", "scan_id", "means")}) USING (scan_id)"""

CLUSTER_LABELS_BY_BIN = f"""{_HOUSE_FIT_CTE}
    SELECT bins.cluster_no AS bin_no, fitted.cluster_no::BIGINT AS prediction,
        variety AS classification, count(*) AS quantity
    FROM fitted JOIN bean_labels USING (point_id) LEFT JOIN sorter_bins bins USING (point_id)
    WHERE variety IS NOT NULL GROUP BY ALL"""
