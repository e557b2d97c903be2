"""Jobs that validate, load, profile and export measurement files.

Input comes from the bundled ``bean_lines`` and ``flower_lines`` tables. Jobs that accept ``files``
read that directory of text files instead when it is provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clustermill.operators.assignment import assign
from clustermill.operators.numbering import add_row_number
from clustermill.operators.profiling import histogram
from clustermill.plans.inputs import InputTables
from clustermill.session import make_temp_path
from clustermill.sources import lines as text
from clustermill.sources.loader import (
    LoadedTables,
    export_clusters,
    load_files,
    read_exported,
    validate_lines,
)
from clustermill.sources.tables import BEAN_DIM, FLOWER_DIM
from clustermill.sources.versioned import VersionedFolder, write_table
from clustermill.workflows import assign_lines, load_points

# Dataset name -> (raw lines table, number of features).
DATASETS = {"beans": ("bean_lines", BEAN_DIM), "flowers": ("flower_lines", FLOWER_DIM)}

# Temp view name -> feature index, for the bean features that are profiled before fitting.
INSPECTED_FEATURES = {"perimeter": 1, "roundness": 10}


def read_points(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Parse valid bean lines into features and a label, without assigning IDs or writing output."""
    return text.filter_valid_lines(
        text.parse_lines(_read_bean_lines(spark, data_dir, files)), BEAN_DIM
    )


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global zero-based row number to the bean lines, ordered by file name and line."""
    lines = text.deduplicate_lines(InputTables(spark, data_dir).table("bean_lines"))
    return add_row_number(lines, text.LINE_KEY, "row_no")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct class labels in the raw, unparsed files, with their line counts."""
    inputs = InputTables(spark, data_dir)
    bean_counts, flower_counts = (
        text.count_labels(inputs.table(table)).selectExpr(
            f"'{dataset}' AS dataset", "*"
        )
        for dataset, (table, _) in DATASETS.items()
    )
    return bean_counts.unionByName(flower_counts)


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lines that fail validation, and quarantine them with their raw text."""
    inputs = InputTables(spark, data_dir)
    bean_rejects, flower_rejects = (
        text.filter_rejected_lines(
            text.parse_lines(inputs.table(table)), dim
        ).selectExpr(f"'{dataset}' AS dataset", "*")
        for dataset, (table, dim) in DATASETS.items()
    )
    # Deduplicate after filtering so that only the few rejected lines are shuffled.
    rejected_df = bean_rejects.unionByName(flower_rejects).distinct()
    quarantine = write_table(rejected_df, output or make_temp_path(spark, "quarantine"))
    return quarantine.read().drop("line_text")


def load_bean_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load bean files into points and labels tables keyed by ID, quarantining invalid lines."""
    source = files or InputTables(spark, data_dir).table("bean_lines")
    output_dir = output or make_temp_path(spark, "beans")
    return _join_points_and_labels(
        load_files(spark, source, output_dir, BEAN_DIM, bucketed=True)
    )


def load_flower_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load flower files into points and labels tables, inferring the number of features."""
    source = files or InputTables(spark, data_dir).table("flower_lines")
    output_dir = output or make_temp_path(spark, "flowers")
    return _join_points_and_labels(load_files(spark, source, output_dir, bucketed=True))


def load_text_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Assign point IDs to the valid lines in a directory of bean files, without shuffling them.

    If ``files`` is omitted, the bundled lines are first written as text files under ``output``.
    """
    output_dir = output or make_temp_path(spark, "files")
    if files is None:
        files = text.write_lines(
            InputTables(spark, data_dir).table("bean_lines"), f"{output_dir}/files"
        )
    return load_points(spark, files, output_dir, BEAN_DIM)[0]


def bean_feature_distributions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Compute histograms of bean perimeter and roundness, and register a temp view per feature."""
    quarantine = VersionedFolder(
        spark, f"{output or make_temp_path(spark, 'beans')}/quarantine"
    )
    with quarantine.publish() as quarantine_dir:
        beans, _ = validate_lines(
            _read_bean_lines(spark, data_dir, files), quarantine_dir, BEAN_DIM
        )
    for view_name, feature_index in INSPECTED_FEATURES.items():
        values = beans.selectExpr(*text.LINE_KEY, f"features[{feature_index}] AS value")
        values.createOrReplaceTempView(view_name)
    return histogram(beans, list(INSPECTED_FEATURES.values()))


def export_cluster_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the beans as measurement files, one directory per cluster, and read them back."""
    inputs = InputTables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "clusters")
    export_clusters(assign(inputs.beans(), inputs.scaled_model()), output_dir)
    return read_exported(spark, output_dir, BEAN_DIM)


def assign_text_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Assign each line in a directory of bean files to a cluster, or report why it was rejected.

    Uses the default (``house``) centroids. If ``files`` is omitted, the bundled lines are first
    written as text files under ``output``.
    """
    inputs = InputTables(spark, data_dir)
    if files is None:
        files = text.write_lines(
            inputs.table("bean_lines"), output or make_temp_path(spark, "files")
        )
    return assign_lines(text.read_lines(spark, files), inputs.centroids())


def _read_bean_lines(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    if files:
        return text.read_lines(spark, files)
    return text.deduplicate_lines(InputTables(spark, data_dir).table("bean_lines"))


def _join_points_and_labels(tables: LoadedTables) -> DataFrame:
    return tables.points.join(tables.labels, "point_id")
