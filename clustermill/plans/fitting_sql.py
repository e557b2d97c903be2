"""Equivalent DuckDB queries for the jobs in ``fitting`` that use fixed initial centroids."""

from clustermill.plans.common_sql import (
    LOT_MEANS_CTE,
    adjusted_rand_query,
    vector_expr,
    lloyd_cte,
    raw_space_cte,
    scaled_space_cte,
    is_valid_vector,
)
from clustermill.plans.scoring_sql import cluster_ratios_cte

KMEANS_EMBEDDINGS = f"""
    WITH RECURSIVE points AS (
        SELECT vec_id AS point_id, embedding::DOUBLE[] AS x
        FROM embeddings WHERE {is_valid_vector("embedding", 64)}),
    starts AS (
        SELECT 'drawn' AS set_name, x AS centroid,
            (row_number() OVER (ORDER BY md5('42:0:' || point_id)[:13], point_id) - 1)::INT
                AS cluster_no
        FROM points QUALIFY cluster_no < 10),
    {lloyd_cte(dim=64)}
    SELECT cluster_no, centroid, n_points, rounds, total_cost FROM model"""

KMEANS_FROM_CENTROIDS = f"""WITH RECURSIVE {scaled_space_cte("draft")}, {lloyd_cte()}
    SELECT point_id, cluster_no, sqrt(sq) AS distance, rounds FROM fitted"""

KMEANS_COST_HISTORY = f"""
    WITH RECURSIVE {raw_space_cte("draft")},
    metrics(set_name, power) AS (VALUES ('euclidean', 0.5), ('sqeuclidean', 1.0)),
    metric_starts AS (SELECT metrics.set_name, cluster_no, centroid FROM metrics, starts),
    {lloyd_cte("SELECT metrics.*, point_id, x, 1.0::DOUBLE AS w FROM points, metrics", "metric_starts")}
    SELECT set_name AS metric, round_no, count(*)::INT AS n_centroids, total_cost, is_last
    FROM history GROUP BY ALL"""

KMEANS_MANY_CLUSTERS = f"""WITH RECURSIVE {scaled_space_cte("fine")}, {lloyd_cte()}
    SELECT cluster_no, {vector_expr("low[{i}] + centroid[{i}] * (high[{i}] - low[{i}])")} AS centroid,
        n_points, rounds, total_cost
    FROM model, bounds"""

KMEANS_FROM_LOTS = f"""
    WITH RECURSIVE {scaled_space_cte()}, {LOT_MEANS_CTE},
    lot_starts AS (SELECT 'house' AS set_name, lot_id AS cluster_no, x AS centroid FROM lots),
    {lloyd_cte(starts="lot_starts")}
    SELECT cluster_no, centroid, n_points, rounds, total_cost FROM model"""

KMEANS_WEIGHTED = f"""
    WITH RECURSIVE {scaled_space_cte()}, weighted AS (
        SELECT 'house' AS set_name, point_id, x, mass_g AS w, 1.0 AS power
        FROM points WHERE isfinite(mass_g) AND mass_g > 0),
    {lloyd_cte("FROM weighted")}
    SELECT cluster_no, centroid, n_points, total_weight, rounds FROM model"""

KMEANS_PER_LOT = f"""
    WITH RECURSIVE {scaled_space_cte("sweep_03")}, in_lots AS (
        SELECT lot_id AS set_name, point_id, x, 1.0::DOUBLE AS w, 1.0 AS power
        FROM points WHERE lot_id IS NOT NULL),
    lot_starts AS (
        SELECT lots.set_name, cluster_no, centroid
        FROM (SELECT DISTINCT set_name FROM in_lots) lots, starts),
    {lloyd_cte("FROM in_lots", "lot_starts")}
    SELECT point_id, set_name AS lot_id, cluster_no,
        count(*) OVER (PARTITION BY set_name, cluster_no) AS cluster_size
    FROM fitted"""

CHOOSE_K_SWEEP = f"""
    WITH RECURSIVE {scaled_space_cte("sweep_.*")}, {lloyd_cte()},
    members AS (SELECT set_name AS space, cluster_no, x FROM fitted),
    {cluster_ratios_cte("members")},
    scores AS (
        SELECT space AS set_name, count(*)::INT AS n_clusters,
            CASE WHEN count(ratio) = count(*) THEN avg(ratio) END AS davies_bouldin
        FROM worst WHERE metric = 'euclidean' GROUP BY space)
    SELECT k, n_clusters, rounds, total_cost, davies_bouldin,
        davies_bouldin IS NOT NULL
            AND row_number() OVER (ORDER BY davies_bouldin NULLS LAST, k) = 1 AS is_best
    FROM model JOIN scores USING (set_name)
    JOIN (SELECT set_name, count(*)::INT AS k FROM starts GROUP BY ALL) USING (set_name)
    WHERE cluster_no = 0"""

BEST_OF_RESTARTS = f"""WITH RECURSIVE {scaled_space_cte("trial_.*")}, {lloyd_cte()}
    SELECT point_id, cluster_no, set_name, total_cost FROM fitted
    WHERE set_name = (
        SELECT min(set_name) FROM model
        WHERE total_cost <= (SELECT min(total_cost) * (1 + 1e-9) FROM model))"""

RESTART_STABILITY = f"""
    WITH RECURSIVE {scaled_space_cte("trial_.*")}, {lloyd_cte()}, cells AS (
        SELECT a.set_name AS set_a, b.set_name AS set_b, a.cluster_no AS a, b.cluster_no AS b,
            count(*) AS n
        FROM fitted a JOIN fitted b ON a.point_id = b.point_id AND a.set_name < b.set_name
        GROUP BY ALL)
    SELECT set_a, set_b, coalesce(adjusted_rand, 1) AS adjusted_rand
    FROM ({adjusted_rand_query("cells", "set_a, set_b")})"""

SCALING_EFFECT = f"""
    WITH RECURSIVE {scaled_space_cte()}, both_spaces AS (
        SELECT unnest(['raw', 'scaled']) AS set_name, point_id, unnest([features, x]) AS x,
            1.0::DOUBLE AS w, 1.0 AS power
        FROM points),
    both_starts AS (
        SELECT 'raw' AS set_name, cluster_no, centroid FROM start_centroids
        WHERE start_centroids.set_name = 'house'
        UNION ALL SELECT 'scaled', cluster_no, centroid FROM starts),
    {lloyd_cte("FROM both_spaces", "both_starts")}
    SELECT r.cluster_no AS raw_cluster, s.cluster_no AS scaled_cluster, count(*) AS n_points,
        count(*) / sum(count(*)) OVER (PARTITION BY r.cluster_no) AS share
    FROM fitted r JOIN fitted s USING (point_id)
    WHERE r.set_name = 'raw' AND s.set_name = 'scaled'
    GROUP BY r.cluster_no, s.cluster_no"""

KMEANS_RESUME = f"""WITH RECURSIVE {scaled_space_cte("trial_01")}, {lloyd_cte()}
    SELECT round_no, cluster_no, centroid, n_points, total_cost FROM history"""
