"""DuckDB query for the only job in ``seeding`` that does no random sampling."""

from clustermill.plans.common_sql import nearest, raw_space_cte

SEED_WEIGHTS = f"""WITH {raw_space_cte("sweep_03")}
    SELECT point_id, sqrt(sq) AS weight, sqrt(sq) / nullif(sum(sqrt(sq)) OVER (), 0) AS share,
        sq AS sq_weight, sq / nullif(sum(sq) OVER (), 0) AS sq_share
    FROM ({nearest("points", "point_id")})"""
