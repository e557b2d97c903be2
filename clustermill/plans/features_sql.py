"""DuckDB reference queries for the jobs in ``features``."""

from clustermill.plans.common_sql import (
    BEANS_CTE,
    SCANS_CTE,
    binned_values_query,
    vector_expr,
    feature_values_cte,
    histogram_query,
    scaled_space_cte,
    squared,
    is_valid_vector,
)

FLOWERS_CTE = f"""flowers AS (
    FROM (
        SELECT *, [sepal_length, sepal_width, petal_length, petal_width] AS features
        FROM flower_specimens)
    WHERE {is_valid_vector(dim=4)})"""

_PAIRS_CTE = f"""WITH {BEANS_CTE}, {SCANS_CTE}, pairs AS (
    SELECT scan_id, point_id, scans.features AS s, beans.features AS b
    FROM scans JOIN beans USING (point_id))"""

SPLIT_LABELS = (
    f"WITH {FLOWERS_CTE} SELECT specimen_id, features, species AS label FROM flowers"
)

FEATURE_COLUMN = f"WITH {BEANS_CTE} SELECT point_id, features[2] AS value FROM beans"

LOOKUP_POINT = f"""
    SELECT request_id, r.point_id,
        CASE WHEN p.point_id IS NULL THEN 'unknown' WHEN {is_valid_vector()} THEN 'found' ELSE 'invalid' END
            AS status,
        CASE WHEN {is_valid_vector()} THEN features END AS features
    FROM point_requests r LEFT JOIN bean_points p ON p.point_id = r.point_id"""

POINT_INTEGRITY_REPORT = f"""
    WITH {BEANS_CTE}, findings AS (
        SELECT CASE
            WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) != 16 THEN 'wrong_length'
            WHEN list_count(features) < 16 THEN 'null_element'
            WHEN NOT {is_valid_vector()} THEN 'not_finite'
            ELSE 'valid' END AS finding
        FROM bean_points
        UNION ALL SELECT 'no_label' FROM beans LEFT JOIN bean_labels USING (point_id)
            WHERE variety IS NULL
        UNION ALL SELECT 'no_bin' FROM beans LEFT JOIN sorter_bins USING (point_id)
            WHERE cluster_no IS NULL
        UNION ALL SELECT 'orphan_label' FROM bean_labels ANTI JOIN bean_points USING (point_id)
        UNION ALL SELECT 'orphan_bin' FROM sorter_bins ANTI JOIN bean_points USING (point_id))
    SELECT name AS finding, count(findings.finding) AS n_rows
    FROM unnest([
        'null_vector', 'wrong_length', 'null_element', 'not_finite', 'valid',
        'no_label', 'no_bin', 'orphan_label', 'orphan_bin']) names(name)
    LEFT JOIN findings ON findings.finding = name
    GROUP BY name"""

VECTOR_DISTANCE = f"""{_PAIRS_CTE}
    SELECT scan_id, point_id, {squared("s", "b")} AS sqeuclidean, sqrt(sqeuclidean) AS euclidean
    FROM pairs"""

VECTOR_SUBTRACT = f"""{_PAIRS_CTE}
    SELECT scan_id, point_id, {vector_expr("s[{i}] - b[{i}]")} AS difference FROM pairs"""

VECTOR_DIVIDE = f"""{_PAIRS_CTE}
    SELECT scan_id, point_id, {vector_expr("s[{i}] / nullif(b[{i}], 0)")} AS ratio FROM pairs"""

VECTOR_ADD = f"""WITH {BEANS_CTE}
    SELECT lot_id, count(*) AS n_points, {vector_expr("sum(features[{i}])")} AS total
    FROM beans WHERE lot_id IS NOT NULL GROUP BY lot_id"""

VECTOR_SCALE = f"""WITH {BEANS_CTE}
    SELECT point_id, list_transform(features, lambda v: v * 0.2) AS features FROM beans"""

MERGE_RESCANS = f"""
    WITH {BEANS_CTE}, {SCANS_CTE}, latest AS (
        SELECT DISTINCT ON (point_id) * FROM scans WHERE point_id IS NOT NULL
        ORDER BY scanned_at DESC NULLS LAST, scan_id DESC)
    SELECT coalesce(b.point_id, s.point_id) AS point_id,
        coalesce(s.features, b.features) AS features, scan_id,
        CASE WHEN scan_id IS NULL THEN 'kept' WHEN b.point_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
    FROM beans b FULL JOIN latest s ON s.point_id = b.point_id"""

FEATURE_BOUNDS = f"""WITH {BEANS_CTE}, {feature_values_cte("beans")}
    SELECT feature_no, min(v) AS min_value, max(v) AS max_value, count(*) AS n_points
    FROM feature_values GROUP BY feature_no"""

MINMAX_NORMALIZE = (
    f"WITH {scaled_space_cte()} SELECT point_id, x AS features FROM points"
)

FEATURE_HISTOGRAM = f"""WITH {BEANS_CTE}, {feature_values_cte("beans")} {histogram_query("feature_values")}"""

FEATURE_HISTOGRAM_BY_CLASS = f"""WITH {BEANS_CTE}, {feature_values_cte("beans")}
    SELECT variety, feature_no, bin::INT AS bin_no, count(*) AS n_points
    FROM ({binned_values_query("feature_values")}) JOIN bean_labels USING (point_id)
    WHERE variety IS NOT NULL GROUP BY ALL"""
