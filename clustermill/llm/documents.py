"""Shared helpers for corpus operators: document keys, text expressions and batched Arrow UDFs."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clustermill.session import make_temp_path

BatchFunction = Callable[[pa.Array], Iterable[tuple]]

# Matches a run of digits, a-z and non-ASCII characters. Assumes A-Z are already lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITESPACE = " \t\n\x0b\x0c\r"

# Bytes of text processed at a time in Python, regardless of Spark's Arrow batch size.
_SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Return a non-null 128-bit key derived from ``doc_id`` and ``text``."""
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text"))))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z in ``text``, leaving all other characters unchanged."""
    # Fast path: on ASCII-only text, lower is equivalent to translate and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    # Use explode so the struct is evaluated once. A plain column would be inlined in later filters.
    packed = df.select("*", F.explode(F.array(struct)).alias(struct_col))
    fields = packed.schema[struct_col].dataType.names
    return packed.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``row`` struct, avoiding column name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the rows packed by ``pack_rows``, adding or replacing ``result_cols``."""
    if not result_cols:
        return packed.select("row.*")
    struct_col = unique_column_name(packed.select("row.*"), "results")
    unpacked = packed.select("row.*", F.struct(*result_cols).alias(struct_col))
    return unpacked.withColumns(
        {name: F.col(struct_col)[name] for name in result_cols}
    ).drop(struct_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``docs`` to ``results``, which must have at most one row per ``doc_key``.

    ``build_output`` receives the matched row as a struct (null if unmatched) and returns a struct
    whose fields become the new columns.
    """
    key_col = unique_column_name(docs, "doc_key")
    match_col = unique_column_name(docs, "found")
    values = F.struct(*results.drop("doc_key").columns)
    lookup = results.select(F.col("doc_key").alias(key_col), values.alias(match_col))
    joined = docs.withColumn(key_col, document_key()).join(lookup, key_col, "left")
    return with_struct_fields(joined, build_output(F.col(match_col))).drop(
        key_col, match_col
    )


def with_computed_columns(
    df: DataFrame, source: Column, compute: BatchFunction, schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to batches of ``source``.

    Only ``source`` is sent to Python. ``compute`` receives about 1 MiB of it at a time and returns
    one tuple per value.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_bounded_slices(batch):
                yield pa.array(list(compute(values)), arrow_type)

    return with_struct_fields(df, F.arrow_udf(process_batches, struct_type)(source))


def iter_bounded_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most 1 MiB. A larger value gets a slice of its own."""
    if len(values) > 1 and values.nbytes > _SLICE_BYTES:
        yield from iter_bounded_slices(values[: len(values) // 2])
        yield from iter_bounded_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def make_batch_function(function: Callable[[Any], tuple]) -> BatchFunction:
    """Convert a per-text function into one that processes a batch of texts."""
    return lambda texts: map(function, texts.to_pylist())


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size, with its code, so each worker deserialises it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(model)))


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in shared storage and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning in later steps.
    """
    path = make_temp_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _CloudpickleWrapper:
    """Wraps a cloudpickle payload and unpickles as the original object.

    Broadcasts use standard pickle, which does not serialise class definitions.
    """

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
