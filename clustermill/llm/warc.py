"""Write web pages to WARC archives with payload deduplication, and read them back.

A *pages* DataFrame has ``page_id bigint``, ``url`` and ``html``. Archives can be stored on any
filesystem that Arrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.llm.documents import sanitize_text, with_struct_fields
from clustermill.llm.warc_source import WarcSource
from clustermill.operators.skew import join_summary, salted_join
from clustermill.sources.folders import Folder
from clustermill.sources.versioned import VersionedFolder, write_table

# The standard WARC profile for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension headers: the page id of the record, and of the response that a revisit refers to.
PAGE_ID_HEADER = "Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"

SPLIT_BYTES = 32 << 20

# The base 32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"

# The size of a duplicated payload's summary row, in 8-byte values.
_VALUES_PER_ORIGINAL = 16


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    cuts: str | None = None,
    **options: object,
) -> DataFrame:
    """Read the records under ``path`` that match ``where``. See ``warc_source`` for the options.

    Predicates that compare a non-payload column with literals are pushed down to the source, so
    the payloads they filter out are never decoded. An empty directory yields no records.

    Set ``cuts`` to the output directory of ``compute_archive_splits`` to split large files across
    multiple tasks.
    """
    _register_data_source(spark)
    reader_options = {"min_partitions": spark.sparkContext.defaultParallelism} | options
    if cuts is not None:
        reader_options["cuts"] = Folder(
            spark, VersionedFolder(spark, cuts).latest()
        ).location()
    scan_df = (
        spark.read.format("warc")
        .options(**reader_options)
        .load(Folder(spark, path).location())
    )
    filtered_df = scan_df if where is None else scan_df.filter(where)
    # All queries on a loaded Python data source share the most recently pushed filters. A generator
    # expression blocks pushdown from later queries, so one query cannot filter another's scan.
    return filtered_df.select(F.inline(F.array(F.struct("*"))))


def compute_archive_splits(
    spark: SparkSession, path: str, output_path: str, span_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Compute split points for the archives under ``path`` and save them for ``read_warc``.

    A single pass over the headers finds the ``file``, ``offset`` and ``record_no`` of the first
    record in each ``span_bytes`` range after the first. A file with a single gzip member has no
    split points, and a corrupt file has none past the corruption. Files added later are read
    unsplit. A file modified later either still yields the correct records or fails the read.
    """
    if span_bytes < 1:
        raise ValueError(f"span_bytes must be at least 1, not {span_bytes}")
    is_past_first_span = F.col("offset") >= span_bytes
    headers_df = read_warc(
        spark, path, is_past_first_span, payloads="none", on_damage="report"
    )
    by_span = headers_df.groupBy(
        "file", F.expr(f"offset DIV {span_bytes:d}").alias("span_no")
    )
    splits_df = by_span.agg(
        F.expr("min(offset) AS offset"), F.expr("min(record_no) AS record_no")
    )
    return write_table(splits_df.drop("span_no"), output_path).read()


def write_warc(records_df: DataFrame, path: str, **options: object) -> None:
    """Append archives to the directory ``path``, from rows with the ``read_warc`` schema."""
    _register_data_source(records_df.sparkSession)
    folder = Folder(records_df.sparkSession, path)
    folder.make(".")
    records_df.write.format("warc").options(**options).mode("append").save(
        folder.location()
    )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    **options: object,
) -> None:
    """Write one record per page, with the full UTF-8 encoded ``html`` as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is the
    ``response``, and the others are ``revisit`` records that refer to it and keep only the HTTP
    headers. Smaller payloads are always responses. ``date`` is the capture time, by default now.

    A null html is treated as empty, and a null url or id omits that field. Null ids sort last, and
    a hash of the url breaks ties. Duplicate rows produce identical records. Line breaks in a url
    are percent-encoded. Other columns are ignored, and empty input produces an empty directory.

    Only digests are aggregated. Payloads are shuffled only if there are too many duplicated digests
    to broadcast, in which case skewed digests are salted.
    """
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    capture_time = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    name_expr = f"md5(to_json(struct('{capture_time}', page_id, url, sha1))) AS name"
    payloads_df = with_struct_fields(
        payloads_df, F.expr("struct(sha1(payload) AS sha1)")
    ).selectExpr("*", f"struct(page_id IS NULL AS no_id, page_id, {name_expr}) AS page")
    originals_df = (
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.expr("min(page) AS original"), F.expr("count(*) AS n_pages"))
        .filter("n_pages > 1")
    )
    joined_df = join_summary(
        payloads_df, originals_df, ["sha1"], _VALUES_PER_ORIGINAL, "left", row_id="page"
    )
    joined_df = joined_df.withColumn("original", F.nullif("original", "page"))
    is_response = F.isnull("original")
    warc_headers = {
        "WARC-Profile": F.when(~is_response, IDENTICAL_PAYLOAD_PROFILE),
        PAGE_ID_HEADER: F.col("page_id"),
        REFERS_TO_PAGE_ID_HEADER: F.col("original.page_id"),
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    records_df = joined_df.select(
        F.when(is_response, "response").otherwise("revisit").alias("record_type"),
        _record_id("page.name").alias("record_id"),
        F.lit(capture_time).alias("date"),
        F.col("url").alias("target_uri"),
        _record_id("original.name").alias("refers_to"),
        F.concat(F.lit("sha1:"), _sha1_to_base32(F.col("sha1"))).alias(
            "payload_digest"
        ),
        F.lit("application/http; msgtype=response").alias("content_type"),
        _to_map_column(warc_headers).alias("headers"),
        F.lit(200).alias("http_status"),
        _to_map_column(http_headers).alias("http_headers"),
        F.when(is_response, F.col("payload")).alias("payload"),
    )
    write_warc(records_df, path, **options)


def read_page_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read per-page metadata from ``archive_pages`` output, in one scan without a shuffle.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base 32 SHA-1), ``record_type`` and
    the page that a revisit ``refers_to``. A response's size and digest are computed from its
    payload, and the read fails if the digest does not match the one in its header.
    """
    records_df = read_warc(
        spark, path, "record_type IN ('response', 'revisit')", payloads="raw"
    )
    records_df = with_struct_fields(records_df, F.expr("struct(sha1(payload) AS sha1)"))
    is_revisit = F.col("record_type") == "revisit"
    header_digest = F.substring_index("payload_digest", ":", -1)
    digest_error = F.raise_error(
        F.concat_ws(" ", F.lit("wrong payload digest in"), "file", "record_id")
    )
    revisit_size = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("bigint")
    )
    return records_df.select(
        _get_page_id_header(PAGE_ID_HEADER).alias("page_id"),
        revisit_size.otherwise(F.length("payload")).alias("payload_bytes"),
        F.when(
            is_revisit | (header_digest == _sha1_to_base32(F.col("sha1"))),
            header_digest,
        )
        .otherwise(digest_error)
        .alias("payload_digest"),
        "record_type",
        _get_page_id_header(REFERS_TO_PAGE_ID_HEADER).alias("refers_to"),
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every response and revisit record.

    Also supports archives written by other tools. A revisit gets the payload of the response it
    refers to, or null if that response is not under ``path``. Payloads are decoded as UTF-8, with
    malformed bytes replaced by U+FFFD.
    """
    page_columns = [
        _get_page_id_header(PAGE_ID_HEADER).alias("page_id"),
        F.col("target_uri").alias("url"),
    ]
    html = sanitize_text(F.col("payload").cast("string")).alias("html")
    responses_df = read_warc(spark, path, "record_type = 'response'")
    revisits_df = read_warc(spark, path, "record_type = 'revisit'", payloads="none")
    originals_df = responses_df.select(F.col("record_id").alias("refers_to"), html)
    resolved_df = salted_join(
        revisits_df.select(*page_columns, "refers_to", "file", "record_no"),
        originals_df.dropDuplicates(["refers_to"]),
        ["refers_to"],
        row_id="file, record_no",
        how="left",
    )
    return responses_df.select(*page_columns, html).unionByName(
        resolved_df.select("page_id", "url", "html")
    )


def _register_data_source(spark: SparkSession) -> None:
    # Spark reads this config whenever it plans a query, so it has to stay set.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _to_map_column(fields: dict[str, Column]) -> Column:
    values = (value.cast("string") for value in fields.values())
    return F.map_from_arrays(F.lit(list(fields)), F.array(*values))


def _get_page_id_header(name: str) -> Column:
    return F.col("headers")[name.lower()].try_cast("bigint")


def _record_id(md5_column: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(md5_column, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _sha1_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex SHA-1 to base 32, mapping each 10 hex digits to 8 base 32 digits."""
    groups = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _SPARK_BASE32_DIGITS, _BASE32_DIGITS)
