"""DuckDB queries for the jobs in ``scoring``. Silhouettes are computed over all pairs of points."""

from __future__ import annotations

from clustermill.plans.common_sql import (
    MEMBERS_CTE,
    vector_expr,
    feature_values_cte,
    scaled_space_cte,
    is_valid_vector,
)
from clustermill.plans.features_sql import FLOWERS_CTE

_METRICS_TABLE = "(VALUES ('euclidean', 1), ('sqeuclidean', 2)) metrics(metric, power)"

_EMBEDDINGS_CTE = f"""classed AS (
    SELECT vec_id AS id, label AS cluster_no, embedding::DOUBLE[] AS x, metric AS part, power
    FROM embeddings, {_METRICS_TABLE} WHERE label IS NOT NULL AND {is_valid_vector("embedding", 64)})"""


def cluster_ratios_cte(members_table: str) -> str:
    """Build CTEs for each cluster's scatter and maximum Davies-Bouldin ratio.

    Both ``scatters`` and ``worst`` are computed per ``space`` and metric.
    """
    # Clamp the mean so that rounding error cannot shift it when all values are equal.
    mean_expr = vector_expr("least(greatest(avg(x[{i}]), min(x[{i}])), max(x[{i}]))")
    return f"""
    centres AS (
        SELECT space, cluster_no, {mean_expr} AS centre FROM {members_table} GROUP BY ALL),
    scatters AS (
        SELECT space, metric, power, cluster_no, centre, count(*) AS n_points,
            avg(list_distance(x, centre) ** power) AS scatter
        FROM {members_table} JOIN centres USING (space, cluster_no), {_METRICS_TABLE} GROUP BY ALL),
    worst AS (
        SELECT a.space, a.metric, a.cluster_no, b.cluster_no AS other_cluster,
            (a.scatter + b.scatter) / nullif(list_distance(a.centre, b.centre) ** a.power, 0) ratio
        FROM scatters a LEFT JOIN scatters b
            ON a.space = b.space AND a.metric = b.metric AND a.cluster_no != b.cluster_no
        QUALIFY row_number() OVER (
            PARTITION BY a.space, a.metric, a.cluster_no
            ORDER BY ratio DESC NULLS FIRST, other_cluster) = 1)"""


def silhouettes_cte(members_query: str) -> str:
    """Build the ``scores`` CTE with the silhouette terms a, b and s for each ``id``.

    Points are compared within their ``part``, using Euclidean distance raised to ``power``.
    """
    score_expr = """CASE WHEN b_{0} IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b_{0}) = 0 THEN 0
        ELSE (b_{0} - a) / greatest(a, b_{0}) END AS s_{0}""".format
    return f"""
    scored AS MATERIALIZED ({members_query}),
    sums AS (
        SELECT part, p.id, p.cluster_no, p.cluster_no = q.cluster_no AS own,
            sum(list_distance(p.x, q.x) ** p.power) AS total, count(*) AS n
        FROM scored p JOIN scored q USING (part) GROUP BY part, p.id, p.cluster_no, q.cluster_no),
    scores AS (
        SELECT *, {score_expr("pooled")}, {score_expr("nearest")}
        FROM (
            SELECT part, id, cluster_no, max(total / nullif(n - 1, 0)) FILTER (own) AS a,
                sum(total) FILTER (NOT own) / sum(n) FILTER (NOT own) AS b_pooled,
                min(total / n) FILTER (NOT own) AS b_nearest
            FROM sums GROUP BY ALL))"""


_RATIOS_CTE = f"""WITH {MEMBERS_CTE}, spaces AS (
    SELECT cluster_no, unnest(['raw', 'scaled']) AS space, unnest([features, x]) AS x FROM members),
    {cluster_ratios_cte("spaces")}"""

_SQUARED_EMBEDDING_SCORES_CTE = (
    f"""WITH {_EMBEDDINGS_CTE}, {silhouettes_cte("FROM classed WHERE power = 2")}"""
)

_FINE_CLUSTERS_CTE = f"""WITH {scaled_space_cte("fine")},
    fine AS MATERIALIZED (
        SELECT point_id, any_value(x) AS x,
            min(struct_pack(gap := list_distance(x, centroid), no := cluster_no)).no AS cluster_no
        FROM points, starts GROUP BY point_id)"""

UPDATE_CENTROIDS = f"""WITH {MEMBERS_CTE}
    SELECT cluster_no, count(*) AS n_points, {vector_expr("avg(features[{i}])")} AS centroid
    FROM members GROUP BY cluster_no"""

CLUSTER_LABELS_ROWS = """
    SELECT point_id, cluster_no::BIGINT AS prediction, variety AS classification, 1 AS quantity
    FROM sorter_bins JOIN bean_labels USING (point_id)
    WHERE cluster_no IS NOT NULL AND variety IS NOT NULL"""

CLUSTER_LABELS_COUNTS = f"""
    SELECT prediction, classification, count(*) AS quantity
    FROM ({CLUSTER_LABELS_ROWS}) GROUP BY ALL"""

MAIN_CLASS_PER_BIN = f"""
    SELECT prediction, sum(quantity)::BIGINT AS n_points,
        first(classification ORDER BY quantity DESC, classification) AS main_class,
        max(quantity) / sum(quantity) AS main_share
    FROM ({CLUSTER_LABELS_COUNTS}) GROUP BY prediction"""

FEATURE_VARIANCE_EXPLAINED = f"""WITH {MEMBERS_CTE}, {feature_values_cte("members")}
    SELECT feature_no, sum((v - own) ** 2) AS within_ss, sum((own - overall) ** 2) AS between_ss,
        CASE WHEN min(v) < max(v) THEN between_ss / (within_ss + between_ss) END AS explained
    FROM (
        SELECT feature_no, v, avg(v) OVER (PARTITION BY feature_no, cluster_no) AS own,
            avg(v) OVER (PARTITION BY feature_no) AS overall
        FROM feature_values)
    GROUP BY feature_no"""

CLUSTER_SCATTER = f"""{_RATIOS_CTE}
    SELECT cluster_no, n_points, max(scatters.scatter) FILTER (power = 1) AS scatter,
        max(scatters.scatter) FILTER (power = 2) AS sq_scatter
    FROM scatters WHERE space = 'scaled' GROUP BY cluster_no, n_points"""

CLUSTER_SIMILARITY = f"""{_RATIOS_CTE}
    SELECT metric, cluster_no, other_cluster, ratio FROM worst WHERE space = 'scaled'"""

DAVIES_BOULDIN = f"""{_RATIOS_CTE}
    SELECT space, metric, count(*)::INT AS n_clusters,
        CASE WHEN count(ratio) = count(*) THEN avg(ratio) END AS davies_bouldin
    FROM worst GROUP BY space, metric"""

SILHOUETTE_SAMPLES = f"""
    WITH {FLOWERS_CTE}, trays AS (
        SELECT specimen_id AS id, tray_no AS cluster_no, features AS x, 0 AS part, 1 AS power
        FROM flowers WHERE tray_no IS NOT NULL),
    {silhouettes_cte("FROM trays")}
    SELECT id AS specimen_id, * EXCLUDE (part, id) FROM scores"""

SILHOUETTE_SAMPLES_SQUARED = f"""
    WITH {MEMBERS_CTE},
    {silhouettes_cte("SELECT point_id AS id, cluster_no, x, 0 AS part, 2 AS power FROM members")}
    SELECT id AS point_id, * EXCLUDE (part, id) FROM scores"""

SILHOUETTE_COHESION = f"""{_SQUARED_EMBEDDING_SCORES_CTE}
    SELECT id AS vec_id, cluster_no AS label, a FROM scores"""

SILHOUETTE_SEPARATION = f"""{_SQUARED_EMBEDDING_SCORES_CTE}
    SELECT id AS vec_id, cluster_no AS label, b_pooled, b_nearest FROM scores"""

SILHOUETTE_COEFFICIENT = f"""WITH {_EMBEDDINGS_CTE}, {silhouettes_cte("FROM classed")}
    SELECT metric, unnest(['pooled', 'nearest']) AS form, count(id) AS n_points,
        unnest([avg(s_pooled), avg(s_nearest)]) AS silhouette
    FROM {_METRICS_TABLE} LEFT JOIN scores ON part = metric GROUP BY metric"""

SILHOUETTE_BY_LOT = f"""
    WITH {MEMBERS_CTE},
    {silhouettes_cte("SELECT point_id AS id, cluster_no, x, lot_id AS part, 1 AS power FROM members")}
    SELECT part AS lot_id, count(*) AS n_points, count(DISTINCT cluster_no)::INT AS n_clusters,
        avg(s_pooled) AS silhouette
    FROM scores GROUP BY part"""

FINE_CLUSTER_SIMILARITY = f"""{_FINE_CLUSTERS_CTE},
    parts AS (
        SELECT 'scaled' AS space, bins.cluster_no::BIGINT * 1000 + fine.cluster_no AS cluster_no, x
        FROM fine JOIN sorter_bins bins USING (point_id) WHERE bins.cluster_no IS NOT NULL),
    {cluster_ratios_cte("parts")}
    SELECT metric, cluster_no, other_cluster, ratio FROM worst"""

SILHOUETTE_NEAREST_FINE = f"""{_FINE_CLUSTERS_CTE},
    {silhouettes_cte("SELECT point_id AS id, cluster_no, x, 0 AS part, 1 AS power FROM fine")}
    SELECT id AS point_id, cluster_no, a, b_nearest, s_nearest FROM scores"""
