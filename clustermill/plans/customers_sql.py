"""DuckDB reference queries for the jobs in ``customers``."""

CUSTOMER_ACTIVITY = """
    SELECT c_custkey, (max(max(day)) OVER () - max(day))::INT AS recency_days,
        count(day) AS n_orders, coalesce(sum(o_totalprice), 0) AS spend
    FROM customer LEFT JOIN (
        SELECT *, o_orderdate::DATE AS day
        FROM orders WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    ) ON o_custkey = c_custkey
    GROUP BY c_custkey"""
