"""DuckDB queries for the final results of the jobs in ``streams``."""

from clustermill.plans.common_sql import (
    SCANS_CTE,
    vector_expr,
    feature_values_cte,
    nearest,
    parsed_lines_query,
    raw_starts_cte,
    scaled,
    scaled_space_cte,
)

_ASSIGNED_CTE = f"""WITH {SCANS_CTE}, {raw_starts_cte("house")}, assigned AS ({nearest("scans", "scan_id")})"""

LINE_TALLY = f"""
    SELECT file_name, count(*) FILTER (n_fields = 17 AND bad_field IS NULL) AS n_points,
        count(*) FILTER (blank) AS n_blank, count(*) - n_points - n_blank AS n_rejected,
        max(line_no) AS last_line_no
    FROM ({parsed_lines_query("bean_lines")}) GROUP BY file_name"""

SCAN_ASSIGNMENTS = f"""
    WITH {scaled_space_cte()}, {SCANS_CTE},
    scaled_scans AS (SELECT scan_id, {scaled("features")} AS x FROM scans, bounds)
    SELECT scan_id, coalesce(cluster_no, -1) AS cluster_no, sqrt(sq) AS distance
    FROM (SELECT DISTINCT scan_id FROM bean_scans)
    LEFT JOIN ({nearest("scaled_scans", "scan_id")}) USING (scan_id)"""

STATION_BOUNDS = f"""WITH {SCANS_CTE}, {feature_values_cte("scans")}
    SELECT station, feature_no, min(v) AS min_value, max(v) AS max_value
    FROM feature_values WHERE station IS NOT NULL GROUP BY ALL"""

DAILY_COST = f"""{_ASSIGNED_CTE}
    SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, station, count(*) AS n_scans,
        avg(sq) AS mean_cost, max(sq) AS max_cost
    FROM assigned WHERE station IS NOT NULL AND scanned_at IS NOT NULL GROUP BY ALL"""

CENTROID_MEANS = f"""{_ASSIGNED_CTE}
    SELECT cluster_no, count(*) AS n_scans, {vector_expr("avg(x[{i}])")} AS mean_vector,
        list_distance(mean_vector, centroid) AS drift
    FROM assigned GROUP BY cluster_no, centroid"""

LATEST_CLUSTER = f"""{_ASSIGNED_CTE}
    SELECT point_id, scan_id, cluster_no,
        (count(DISTINCT cluster_no) OVER (PARTITION BY point_id))::INT AS n_clusters
    FROM assigned WHERE point_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY point_id ORDER BY scanned_at DESC NULLS LAST, scan_id DESC) = 1"""

SCAN_LABEL_COUNTS = f"""{_ASSIGNED_CTE}
    SELECT cluster_no::BIGINT AS prediction, variety AS classification, count(*) AS quantity
    FROM assigned JOIN bean_labels USING (point_id) WHERE variety IS NOT NULL GROUP BY ALL"""
