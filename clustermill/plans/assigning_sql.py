"""DuckDB reference queries for the jobs in ``assigning``."""

from clustermill.plans.common_sql import (
    vector_expr,
    nearest,
    raw_space_cte,
    scaled,
    scaled_space_cte,
    squared,
)

_ASSIGNED_CTE = f"""assigned AS ({nearest("points", "point_id")})"""

ASSIGN_CLUSTERS = f"""WITH {raw_space_cte()}, {_ASSIGNED_CTE}
    SELECT point_id, coalesce(cluster_no, -1) AS cluster_no, sqrt(sq) AS distance
    FROM bean_points LEFT JOIN assigned USING (point_id)"""

ASSIGN_INCOMPLETE_POINTS = f"""
    WITH {scaled_space_cte()}, known AS (
        FROM (
            SELECT point_id, generate_subscripts(features, 1) AS place, unnest(features) AS raw,
                unnest({scaled("features")}) AS value
            FROM bean_points, bounds WHERE len(features) = 16 AND low[1] IS NOT NULL)
        WHERE isfinite(raw))
    SELECT point_id, count(*)::INT AS n_known, cluster_no,
        sqrt(sum((value - centroid[place]) ** 2)) AS distance
    FROM known, starts GROUP BY point_id, cluster_no HAVING n_known < 16
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_no) = 1"""

ASSIGNMENT_MARGINS = f"""
    WITH {scaled_space_cte()}, distances AS (
        SELECT point_id, cluster_no, sqrt({squared("x", "centroid")}) AS distance
        FROM points, starts)
    SELECT point_id, cluster_no, lead(cluster_no) OVER nearness AS runner_up, distance,
        coalesce(distance / nullif(lead(distance) OVER nearness, 0), 1) AS ambiguity
    FROM distances
    WINDOW nearness AS (PARTITION BY point_id ORDER BY distance, cluster_no)
    QUALIFY row_number() OVER nearness = 1"""

CLUSTER_SIZES = f"""WITH {raw_space_cte("house|draft")}, {_ASSIGNED_CTE}
    SELECT set_name, cluster_no, count(point_id) AS n_points
    FROM starts LEFT JOIN assigned USING (set_name, cluster_no) GROUP BY ALL"""

CLUSTERING_COST = f"""
    WITH {raw_space_cte(".*")}, distances AS (
        SELECT set_name, min(list_distance(x, centroid)) AS distance
        FROM points, starts GROUP BY set_name, point_id)
    SELECT set_name, k, count(distance) AS n_points, coalesce(sum(distance), 0) AS euclidean_cost,
        coalesce(sum(distance ** 2), 0) AS squared_cost
    FROM (SELECT set_name, count(*)::INT AS k FROM starts GROUP BY ALL)
    LEFT JOIN distances USING (set_name) GROUP BY ALL"""

LOT_CLUSTER_MIX = f"""WITH {scaled_space_cte()}, {_ASSIGNED_CTE}
    SELECT *, list_position(cluster_counts, list_max(cluster_counts)) - 1 AS main_cluster,
        list_max(cluster_counts) / n_points AS main_share
    FROM (
        SELECT lot_id, count(*) AS n_points,
            {vector_expr("count(*) FILTER (cluster_no = {i} - 1)", 7)} AS cluster_counts
        FROM assigned WHERE lot_id IS NOT NULL GROUP BY lot_id)"""

CENTROID_DRIFT_WEEKLY = f"""
    WITH {scaled_space_cte()}, {_ASSIGNED_CTE}, weeks AS (
        SELECT date_trunc('week', make_timestamp(epoch_us(measured_at)))::DATE AS week_start,
            cluster_no, centroid, count(*) AS n_points, {vector_expr("avg(x[{i}])")} AS mean
        FROM assigned WHERE measured_at IS NOT NULL GROUP BY ALL)
    SELECT week_start, cluster_no, n_points,
        n_points / sum(n_points) OVER (PARTITION BY week_start) AS share,
        list_distance(mean, centroid) AS drift,
        list_distance(mean, lag(mean) OVER (PARTITION BY cluster_no ORDER BY week_start)) movement
    FROM weeks"""
