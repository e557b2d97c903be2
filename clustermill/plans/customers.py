"""Customer segmentation by order recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.functions.randomness import DEFAULT_SEED
from clustermill.operators.assignment import UNASSIGNED, assign_or_flag
from clustermill.operators.kmeans import kmeans, start_number_sql
from clustermill.plans.inputs import InputTables
from clustermill.session import checkpoint

ACTIVITY_FEATURES = ("recency_days", "n_orders", "spend")


def customer_segments(
    spark: SparkSession, data_dir: str, k: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers on scaled recency, order count and spend, with k-means++ initialization.

    Customers without orders are included with a null ``cluster_no``.
    """
    activity = customer_activity(spark, data_dir)
    features = vectors.array(f"double({name})" for name in ACTIVITY_FEATURES)
    points = activity.selectExpr(
        "*", "c_custkey AS point_id", f"{features} AS features"
    )
    buyers = points.filter("n_orders > 0")
    fit = kmeans(
        buyers, k, dim=len(ACTIVITY_FEATURES), scale=True, seed=seed, allow_fewer=True
    )
    return assign_or_flag(
        points, fit.model, ["point_id", *ACTIVITY_FEATURES]
    ).selectExpr(
        "point_id AS c_custkey",
        *ACTIVITY_FEATURES,
        f"{start_number_sql(fit.start_ids)} AS start_no",
        f"nullif(cluster_no, {UNASSIGNED}) AS cluster_no",
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's days since their last order, order count and total spend.

    Recency is relative to the latest order across all customers. An order counts only if it has a
    date, a finite price and a known customer.
    """
    inputs = InputTables(spark, data_dir)
    # Aggregate orders before the join so that customers with many orders do not cause skew.
    order_totals = (
        inputs.table("orders")
        .filter(f"o_orderdate IS NOT NULL AND {vectors.is_finite('o_totalprice')}")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(
            F.expr("unix_date(date(max(o_orderdate))) AS last_day"),
            F.expr("count(*) AS n_orders"),
            F.expr("sum(o_totalprice) AS spend"),
        )
    )
    customers = checkpoint(
        inputs.table("customer").join(order_totals, "c_custkey", "left")
    )
    (latest_day,) = customers.selectExpr("max(last_day)").first()
    return customers.selectExpr(
        "c_custkey",
        f"{latest_day or 0} - last_day AS recency_days",
        "coalesce(n_orders, 0L) AS n_orders",
        "coalesce(spend, 0D) AS spend",
    )
