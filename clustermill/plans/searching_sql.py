"""DuckDB queries for the jobs in ``searching``, using brute-force pairwise comparison."""

from clustermill.plans.common_sql import (
    LOT_MEANS_CTE,
    SCANS_CTE,
    vector_expr,
    scaled,
    scaled_space_cte,
)

_SCALED_SCANS_CTE = f"""WITH {scaled_space_cte()}, {SCANS_CTE},
    asked AS MATERIALIZED (SELECT scan_id, {scaled("features")} AS x FROM scans, bounds)"""

MOST_SIMILAR_BEANS = f"""{_SCALED_SCANS_CTE},
    stored AS MATERIALIZED (SELECT point_id, x FROM points),
    found AS (
        SELECT scan_id, min(
            struct_pack(distance := list_distance(asked.x, stored.x), neighbour_id := point_id), 5
        ) AS best
        FROM asked, stored GROUP BY scan_id)
    SELECT scan_id, place, neighbour_id, distance, variety
    FROM (
        SELECT scan_id, generate_subscripts(best, 1)::INT AS place, unnest(best, recursive := true)
        FROM found)
    LEFT JOIN bean_labels ON point_id = neighbour_id"""

NEAREST_LOT = f"""{_SCALED_SCANS_CTE}, {LOT_MEANS_CTE}
    SELECT scan_id, lot_id, list_distance(asked.x, lots.x) AS distance
    FROM asked, lots
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY distance, lot_id) = 1"""

_NEAREST_LOT_EXPR = "min(struct_pack(distance := list_distance(points.x, centres.x), lot := centres.lot_id))"

LOTS_AFTER_MOVE = f"""WITH {scaled_space_cte()}, {LOT_MEANS_CTE},
    earlier AS MATERIALIZED (
        SELECT point_id, {_NEAREST_LOT_EXPR} AS was FROM points, lots AS centres GROUP BY point_id),
    means AS MATERIALIZED (
        SELECT was.lot AS lot_id, {vector_expr("avg(x[{i}])")} AS x
        FROM points JOIN earlier USING (point_id) GROUP BY was.lot),
    later AS (SELECT point_id, {_NEAREST_LOT_EXPR} AS best FROM points, means AS centres GROUP BY point_id)
    SELECT point_id, was.lot AS old_lot_id, best.lot AS lot_id, best.distance AS distance,
        best.lot != was.lot AS moved
    FROM earlier JOIN later USING (point_id)"""
