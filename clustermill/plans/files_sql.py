"""Equivalent DuckDB queries for the jobs in ``files``."""

from clustermill.plans.common_sql import (
    feature_values_cte,
    histogram_query,
    nearest,
    parsed_lines_query,
    scaled_space_cte,
)

_ALL_LINES_CTE = f"""WITH lines AS (
    SELECT 'beans' AS dataset, 17 AS wanted, * FROM ({parsed_lines_query("bean_lines")})
    UNION ALL SELECT 'flowers', 5, * FROM ({parsed_lines_query("flower_lines")}))"""

_ROW_INDEX_EXPR = "row_number() OVER (ORDER BY file_name, line_no) - 1"

READ_POINTS = f"""
    SELECT file_name, line_no, features, label
    FROM ({parsed_lines_query("bean_lines")}) WHERE n_fields = 17 AND bad_field IS NULL"""

INDEX_ROWS = (
    f"SELECT {_ROW_INDEX_EXPR} AS row_no, * FROM (SELECT DISTINCT * FROM bean_lines)"
)

DISTINCT_LABELS = f"""{_ALL_LINES_CTE}
    SELECT dataset, label, count(*) AS n_lines FROM lines WHERE NOT blank GROUP BY ALL"""

REJECTED_LINES = f"""{_ALL_LINES_CTE}
    SELECT dataset, file_name, line_no, n_fields,
        CASE WHEN n_fields = wanted THEN 'bad_number' ELSE 'field_count' END AS reason,
        CASE WHEN n_fields = wanted THEN bad_field END AS bad_field
    FROM lines WHERE NOT blank AND (n_fields != wanted OR lines.bad_field IS NOT NULL)"""

LOAD_BEAN_FILES = f"SELECT {_ROW_INDEX_EXPR} AS point_id, * FROM ({READ_POINTS})"

# Writing the lines back to text files removes any gaps in line_no, so recompute it per file.
LOAD_TEXT_FOLDER = f"""
    SELECT {_ROW_INDEX_EXPR} AS point_id, file_name, line_no, features, label
    FROM (
        SELECT * REPLACE (row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no)
        FROM ({parsed_lines_query("bean_lines")}))
    WHERE n_fields = 17 AND bad_field IS NULL"""

LOAD_FLOWER_FILES = f"""
    WITH readable AS (
        FROM ({parsed_lines_query("flower_lines")}) WHERE n_fields > 1 AND bad_field IS NULL)
    SELECT {_ROW_INDEX_EXPR} AS point_id, file_name, line_no, features, label
    FROM readable
    WHERE n_fields = (
        SELECT n_fields FROM readable GROUP BY n_fields ORDER BY count(*) DESC, n_fields LIMIT 1)"""

BEAN_FEATURE_DISTRIBUTIONS = f"""
    WITH beans AS ({READ_POINTS}), {feature_values_cte("beans")},
    inspected AS (FROM feature_values WHERE feature_no IN (1, 10))
    {histogram_query("inspected")}"""

EXPORT_CLUSTER_FILES = f"""WITH {scaled_space_cte()}
    SELECT point_id, cluster_no, features FROM ({nearest("points", "point_id")})"""
