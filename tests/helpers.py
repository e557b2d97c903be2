"""Helpers for building test DataFrames and comparing results."""

import math

import duckdb
import pyarrow as pa

from clustermill.session import create_small_df
from clustermill.sources.tables import SCHEMAS


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def make_points_df(spark, vectors, clusters=None):
    """Create a DataFrame of points with IDs starting at 0. Scalars become one-feature vectors."""
    vectors = [[float(v)] if isinstance(v, int | float) else v for v in vectors]
    if clusters is None:
        return create_small_df(
            spark, enumerate(vectors), "point_id bigint, features array<double>"
        )
    rows = zip(range(len(vectors)), vectors, clusters, strict=True)
    return create_small_df(
        spark, rows, "point_id bigint, features array<double>, cluster_no int"
    )


def collect_column(df, column, order_by="point_id"):
    """Collect ``column`` as a list, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables are equal, ignoring row order and rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = (t.sort_by(sort_keys).to_pylist() for t in (actual, expected))
    for got, wanted in zip(actual, expected, strict=True):
        assert _is_close(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
