"""Jobs that build, validate, combine, scale and profile feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.functions import vectors
from clustermill.operators import points, profiling
from clustermill.operators.numbering import range_bucket_sql
from clustermill.operators.rescans import MergedPoints, compare_with_stored
from clustermill.operators.scaling import fit_bounds, normalize
from clustermill.plans.inputs import ARRIVAL_ORDER, InputTables
from clustermill.session import make_temp_path
from clustermill.sources.buckets import BucketedTables
from clustermill.sources.tables import BEAN_DIM, FLOWER_DIM

PERIMETER_INDEX = 1
QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def split_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the wide flower table into points and labels tables, bucketed on a shared id.

    Registers them as the temp views ``flower_points`` and ``flower_labels`` and returns their join,
    which needs no shuffle. Specimens with a missing measurement are excluded from both tables.
    """
    flowers = (
        InputTables(spark, data_dir)
        .flowers()
        .selectExpr("point_id", "features", "species label")
    )
    tables = BucketedTables.create(
        flowers, output or make_temp_path(spark, "flowers"), FLOWER_DIM
    )
    table_columns = {
        "points": ["point_id", "features"],
        "labels": ["point_id", "label"],
    }
    tables.write_parts(flowers, table_columns)
    flower_points, flower_labels = map(tables.read, table_columns)
    flower_points.createOrReplaceTempView("flower_points")
    flower_labels.createOrReplaceTempView("flower_labels")
    return flower_points.join(flower_labels, "point_id").withColumnRenamed(
        "point_id", "specimen_id"
    )


def feature_column(
    spark: SparkSession, data_dir: str, feature_no: int = PERIMETER_INDEX
) -> DataFrame:
    """Select one feature, by default the perimeter, for every valid bean."""
    return points.select_feature(InputTables(spark, data_dir).beans(), feature_no)


def lookup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored vector for each request, with a status for unknown or invalid beans."""
    inputs = InputTables(spark, data_dir)
    return points.lookup_points(
        inputs.table("point_requests"), inputs.table("bean_points"), BEAN_DIM
    )


def point_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid vectors, beans without a label or bin, and orphaned labels and bins."""
    inputs = InputTables(spark, data_dir)
    return points.integrity_report(
        inputs.table("bean_points"),
        inputs.bean_labels(),
        inputs.table("sorter_bins"),
        BEAN_DIM,
    )


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean and squared distance from each rescan to its bean's stored vector."""
    squared_distance = vectors.squared_distance("scanned", "stored", BEAN_DIM)
    pairs = _compare_rescans(spark, data_dir, f"{squared_distance} AS sqeuclidean")
    return pairs.selectExpr("*", "sqrt(sqeuclidean) AS euclidean")


def vector_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each bean's stored vector from its rescan, element-wise."""
    difference = vectors.subtract("scanned", "stored", BEAN_DIM)
    return _compare_rescans(spark, data_dir, f"{difference} AS difference")


def vector_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each rescan by its bean's stored vector, element-wise; zero divisors yield null."""
    ratio = vectors.divide("scanned", "stored", BEAN_DIM)
    return _compare_rescans(spark, data_dir, f"{ratio} AS ratio")


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count the vectors of each lot, so that means can be rolled up over any set of lots."""
    by_lot = (
        InputTables(spark, data_dir)
        .beans()
        .filter("lot_id IS NOT NULL")
        .groupBy("lot_id")
    )
    total = vectors.aggregate_elementwise("sum", "features", BEAN_DIM)
    return by_lot.agg(F.expr("count(*) AS n_points"), F.expr(f"{total} AS total"))


def vector_scale(spark: SparkSession, data_dir: str, factor: float = 0.2) -> DataFrame:
    """Multiply every stored vector by a scalar factor."""
    scaled = vectors.multiply("features", factor, BEAN_DIM)
    return (
        InputTables(spark, data_dir)
        .beans()
        .selectExpr("point_id", f"{scaled} AS features")
    )


def merge_rescans(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the scans into a copy of the stored beans, so that each has its latest vector."""
    inputs = InputTables(spark, data_dir)
    target = MergedPoints(
        spark, output or make_temp_path(spark, "merged-beans"), BEAN_DIM
    )
    target.reset(inputs.table("bean_points"))
    scans = inputs.table("bean_scans")
    batch_sql = range_bucket_sql(scans, ARRIVAL_ORDER, batches)
    for batch_no in range(batches):
        target.merge(scans.filter(f"{batch_sql} = {batch_no}"))
    return target.read()


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of every feature."""
    return profiling.feature_bounds(InputTables(spark, data_dir).beans(), BEAN_DIM)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale every feature to [0, 1], so that large-magnitude features don't dominate distances."""
    return normalize(
        InputTables(spark, data_dir).beans().select("point_id", "features"), BEAN_DIM
    )


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for every feature of the stored beans."""
    return profiling.histogram(InputTables(spark, data_dir).beans(), range(BEAN_DIM))


def feature_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-variety histograms on shared bins, to show which features separate varieties."""
    inputs = InputTables(spark, data_dir)
    beans = inputs.beans()
    labelled = beans.join(
        inputs.table("bean_labels").filter("variety IS NOT NULL"), "point_id"
    )
    return profiling.bin_counts(labelled, fit_bounds(beans, BEAN_DIM), by=["variety"])


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every feature's quantiles, to show how much outliers widen its range."""
    values = profiling.feature_values(InputTables(spark, data_dir).beans())
    return profiling.approximate_percentiles(
        values, "feature_no", "value", QUANTILE_PERCENTS
    )


def _compare_rescans(spark: SparkSession, data_dir: str, comparison: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return compare_with_stored(
        inputs.table("bean_scans"), inputs.beans(), BEAN_DIM, comparison
    )
