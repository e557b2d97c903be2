"""Read, parse and write measurement files: headerless CSV lines of numbers followed by a label.

All functions work with a *lines* table: ``file_name``, ``line_no`` (1-based) and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.operators.skew import deduplicate_within_batches
from clustermill.sources.splits import NAMES_TABLE, ScannedFolder
from clustermill.sources.versioned import VersionedFolder

LINE_KEY = ("file_name", "line_no")

REJECTED_SCHEMA = "file_name string, line_no bigint, n_fields int, reason string, bad_field int, line_text string"

# A decimal number: optional sign, digits with an optional point, optional exponent and padding.
NUMBER_PATTERN = (
    r"[ \t]*+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+"
)

IS_BLANK = r"(btrim(line_text, ' \t') = '')"
LAST_FIELD = "substring_index(line_text, ',', -1)"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all text files under ``input_dir``. ``file_name`` is the relative path.

    For a versioned output, such as an export, only the latest committed version is read.
    Files written by ``write_lines`` have their original names restored.
    """
    return ScannedFolder(spark, input_dir).lines()


def write_lines(lines_df: DataFrame, output: str) -> str:
    """Write one plain text file per ``file_name`` as a new version of ``output``.

    Returns the version's directory. File names can be arbitrary strings, so the output is
    partitioned by a hash of the name. Each file is written by a single task, so the largest file
    determines the run time.
    """
    hashed_df = deduplicate_lines(lines_df).withColumn("source", F.md5("file_name"))
    sorted_df = hashed_df.repartition("source").sortWithinPartitions(
        "source", "line_no"
    )
    file_names_df = lines_df.selectExpr(
        "md5(file_name) AS source", "file_name AS name"
    ).distinct()
    with VersionedFolder(lines_df.sparkSession, output).publish() as version_dir:
        writer = sorted_df.select("source", "line_text").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("source").text(version_dir)
        file_names_df.write.parquet(f"{version_dir}/{NAMES_TABLE}")
    return version_dir


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Identical text in a different file or at a different line is kept."""
    return lines_df.select(*LINE_KEY, "line_text").distinct()


def deduplicate_and_sort_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate, evenly range-partition and sort lines by ``LINE_KEY`` in a single shuffle."""
    batch_deduped_df = deduplicate_within_batches(
        lines_df.select(*LINE_KEY, "line_text"), LINE_KEY
    )
    return (
        batch_deduped_df.repartitionByRange(*LINE_KEY)
        .distinct()
        .sortWithinPartitions(*LINE_KEY)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``n_fields``, ``features``, ``label`` and ``bad_field``. Malformed lines never raise.

    ``bad_field`` is the 0-based position of the first field before the label that is not a finite
    decimal number, or null if there is none. Quotes are treated as ordinary characters.
    """
    inf_index_expr = "nullif(array_position(features, double('{}inf')), 0) - 1".format
    n_valid_expr = (
        f"int(least(size(features), {inf_index_expr('+')}, {inf_index_expr('-')}))"
    )
    # Each match is anchored to the end of the last one, so extraction stops at the first bad field.
    numbers_expr = rf"regexp_extract_all(line_text, r'\G({NUMBER_PATTERN}),')"
    n_fields_expr = (
        "octet_length(line_text) - octet_length(replace(line_text, ',', '')) + 1"
    )
    # A generator is evaluated once; a plain column would be inlined into every downstream filter.
    fields_expr = f"inline(array(struct({n_fields_expr}, CAST({numbers_expr} AS array<double>), {LAST_FIELD})))"
    return lines_df.selectExpr(
        "*", f"{fields_expr} AS (n_fields, features, label)"
    ).selectExpr("*", f"nullif({n_valid_expr}, n_fields - 1) AS bad_field")


def is_point_sql(dim: int) -> str:
    """Return a SQL predicate that matches parsed lines with ``dim`` numbers and a label."""
    return f"(n_fields = {dim + 1} AND bad_field IS NULL)"


def filter_valid_lines(parsed_df: DataFrame, dim: int) -> DataFrame:
    """Return the line key, ``features`` and ``label`` of each parsed line that is a valid point."""
    return parsed_df.filter(is_point_sql(dim)).select(*LINE_KEY, "features", "label")


def filter_rejected_lines(parsed_df: DataFrame, dim: int) -> DataFrame:
    """Return the invalid, non-blank lines with their rejection ``reason`` and original text."""
    return parsed_df.filter(f"NOT {is_point_sql(dim)} AND NOT {IS_BLANK}").selectExpr(
        *LINE_KEY,
        "n_fields",
        f"IF(n_fields = {dim + 1}, 'bad_number', 'field_count') AS reason",
        f"IF(n_fields = {dim + 1}, bad_field, NULL) AS bad_field",
        "line_text",
    )


def infer_dim(parsed_df: DataFrame) -> int | None:
    """Return the most common feature count among parseable lines, taking the smaller on ties."""
    field_counts_df = (
        parsed_df.filter("n_fields > 1 AND bad_field IS NULL")
        .groupBy("n_fields")
        .count()
    )
    most_common = field_counts_df.orderBy(F.desc("count"), "n_fields").first()
    return most_common.n_fields - 1 if most_common else None


def count_labels(lines_df: DataFrame) -> DataFrame:
    """Count non-blank lines per ``label``, using the last field as the label without validation."""
    labels_df = lines_df.filter(f"NOT {IS_BLANK}").selectExpr(
        *LINE_KEY, f"{LAST_FIELD} AS label"
    )
    return labels_df.distinct().groupBy("label").agg(F.expr("count(*) AS n_lines"))
