"""The ``warc`` Spark data source, which reads and writes web archives as one row per record.

Filters are pushed down. File name predicates prune whole files during partition planning. WARC
header predicates run before a record's block is read, and HTTP header predicates before its payload.

Read options:

- ``fields``: comma-separated extra WARC header fields to expose as columns, which can be filtered
  like the built-in ones. ``WARC-IP-Address`` becomes ``warc_ip_address``;
- ``payloads``: ``decoded`` (default) decodes HTTP chunking and compression, ``raw`` returns the
  stored bytes, and ``none`` skips payloads;
- ``max_decoded_bytes``: a payload that would decompress to more than this stays compressed;
- ``partition_bytes``: the target size for packing files into partitions;
- ``cuts``: the table of split offsets from ``warc.compute_archive_splits``, used to split large
  files. Without it files are not split, since a payload may contain anything, even another archive;
- ``min_partitions``: the target minimum number of partitions;
- ``on_damage``: ``fail`` (default), or ``report`` to end a corrupt file or file split with a row of
  type ``damaged``, whose ``error`` header gives the reason.

Write options are ``compression`` (``gzip`` or ``none``) and ``file_bytes``.
"""

from __future__ import annotations

import io
import operator
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import responses
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from clustermill.llm import warc_records as records

# WARC header fields that get their own column. All other fields go in the ``headers`` map.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_STRING_MAP_TYPE = MapType(StringType(), StringType())
_FILE_COLUMNS = {"file": StringType()}
_WARC_COLUMNS = {"record_no": LongType(), "offset": LongType()}
_WARC_COLUMNS |= dict.fromkeys(FIELDS, StringType())
_WARC_COLUMNS |= {"content_length": LongType(), "headers": _STRING_MAP_TYPE}
_HTTP_COLUMNS = {
    "http_status": IntegerType(),
    "media_type": StringType(),
    "http_headers": _STRING_MAP_TYPE,
}
_COLUMNS = _FILE_COLUMNS | _WARC_COLUMNS | _HTTP_COLUMNS | {"payload": BinaryType()}

SCHEMA = StructType([StructField(*column) for column in _COLUMNS.items()])

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}

# By convention, this marks an archive that is still being written.
_IN_PROGRESS_SUFFIX = ".open"

_FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 18
_GZIP_LEVEL = 4

# Estimated size of a row's headers (for batching) and cost of opening a file (for partitioning).
_ROW_BYTES = 1 << 10
_FILE_OPEN_COST_BYTES = 1 << 20


class WarcSource(api.DataSource):
    """The WARC data source. Prefer its wrappers, ``warc.read_warc`` and ``warc.write_warc``.

    Spark 4.1 carries pushed filters over between queries on the same loaded Python source. Callers
    that use ``spark.read.format("warc")`` directly must therefore reload it for every query.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        extra_fields = (
            StructField(column, StringType())
            for column in _parse_extra_fields(self.options)
        )
        return StructType([*SCHEMA, *extra_fields])

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    """A file's records from offset ``start`` up to ``end``, or to EOF if ``end`` is None."""

    path: str
    start: int
    end: int | None
    first_record_no: int


class WarcReader(api.DataSourceReader):
    """Reads the columns of ``schema`` from one archive, or from all archives under a directory."""

    def __init__(self, options: dict[str, str], schema: StructType = SCHEMA):
        self._uri = options["path"]
        self._schema = to_arrow_schema(schema)
        payload_mode = _get_choice_option(options, "payloads", "decoded", "raw", "none")
        self._payloads = payload_mode if "payload" in schema.names else "none"
        self._on_damage = _get_choice_option(options, "on_damage", "fail", "report")
        self._max_decoded = int(options.get("max_decoded_bytes", _FILE_BYTES))
        self._partition_bytes = int(options.get("partition_bytes", _FILE_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._cuts_uri = options.get("cuts")
        self._extras = _parse_extra_fields(options)
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushdown_columns = (_COLUMNS | self._extras).keys() - {"payload"}
        self._filters = [
            f for f in filters if _get_filter_column(f) in pushdown_columns
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[api.InputPartition]:
        file_filter = self._test_of(_FILE_COLUMNS)
        split_offsets = _load_split_offsets(self._cuts_uri) if self._cuts_uri else {}
        sizes = {
            split: (split.end or max(file.size, split.start))
            - split.start
            + _FILE_OPEN_COST_BYTES
            for file in _list_archive_files(self._uri)
            if file_filter({"file": file.path})
            for split in _split_into_spans(file.path, split_offsets.get(file.path, {}))
        }
        target_bytes = min(
            self._partition_bytes, sum(sizes.values()) / self._min_partitions
        )
        groups, group_bytes = [[]], 0
        for split in sorted(sizes, key=lambda split: (-sizes[split], split)):
            if group_bytes and group_bytes + sizes[split] > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += sizes[split]
        return [api.InputPartition(splits) for splits in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = _resolve_filesystem(self._uri)[0]
        rows = []
        n_bytes = 0
        for row in chain.from_iterable(
            self._span_rows(filesystem, split) for split in partition.value
        ):
            rows.append(row)
            n_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _span_rows(
        self, filesystem: fs.FileSystem, split: _FileSplit
    ) -> Iterator[dict]:
        path = split.path
        try:
            with filesystem.open_input_file(path) as file:
                yield from self._rows(io.BufferedReader(file, _BUFFER_BYTES), split)
        except records.CorruptArchiveError as error:
            if self._on_damage == "fail":
                raise records.CorruptArchiveError(f"{path}: {error}") from error
            row = {
                "file": path,
                "record_type": "damaged",
                "headers": {"error": str(error)},
            }
            if self._test_of(_COLUMNS | self._extras)(row):
                yield row

    def _rows(self, file: io.BufferedReader, split: _FileSplit) -> Iterator[dict]:
        warc_filter, http_filter = map(
            self._test_of, (_WARC_COLUMNS | self._extras, _HTTP_COLUMNS)
        )
        record_iter = records.read_records(file, split.start, split.end)
        for record_no, record in enumerate(record_iter, split.first_record_no):
            headers = record.headers
            row = {
                column: headers.pop(name.lower(), None)
                for column, name in FIELDS.items()
            }
            row |= {"file": split.path, "record_no": record_no, "offset": record.offset}
            row |= {column: headers.get(name) for column, name in self._extras.items()}
            row |= {
                "content_length": int(headers.pop("content-length")),
                "headers": headers,
            }
            if not warc_filter(row):
                continue
            if record.unread and (row["content_type"] or "").lower().startswith(
                "application/http"
            ):
                row |= _parse_http_columns(*record.read_http_head())
            if not http_filter(row):
                continue
            if self._payloads != "none":
                http_headers = (
                    row.get("http_headers", {}) if self._payloads == "decoded" else {}
                )
                row["payload"] = records.decode_body(
                    record.read_rest(), http_headers, self._max_decoded
                )
            yield row

    def _test_of(self, columns: dict) -> Callable[[dict], bool]:
        filters = [f for f in self._filters if _get_filter_column(f) in columns]
        return lambda row: all(_evaluate_filter(f, row) for f in filters)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any subset of the ``SCHEMA`` columns. Payloads are stored unchanged.

    A row with an ``http_status`` gets an HTTP status line and headers before its payload. Until the
    job commits, files have the suffix ``.open`` and readers skip them, so output from failed or
    duplicate task attempts never becomes visible.
    """

    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._compression = _get_choice_option(options, "compression", *_SUFFIXES)
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._uri)
        chunks = (
            batch[start : start + 64]
            for batch in iterator
            for start in range(0, len(batch), 64)
        )
        encoded = (self._encoded(row) for chunk in chunks for row in chunk.to_pylist())
        paths = []
        for first_record in encoded:
            filesystem.create_dir(output_dir)
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}{_SUFFIXES[self._compression]}"
            )
            with filesystem.open_output_stream(
                paths[-1] + _IN_PROGRESS_SUFFIX, None, _BUFFER_BYTES
            ) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self._file_bytes and (record := next(encoded, None)):
                    n_bytes += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        paths = [path for message in messages for path in message.paths]
        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(
                    filesystem.move,
                    (path + _IN_PROGRESS_SUFFIX for path in paths),
                    paths,
                )
            )

    def _encoded(self, row: dict) -> bytes:
        block = row.get("payload") or b""
        if (status := row.get("http_status")) is not None:
            status_line = f"HTTP/1.1 {status} {responses.get(status, '')}".encode()
            block = (
                records.format_fields(status_line, row.get("http_headers") or ())
                + block
            )
        fields = [(name, row.get(column)) for column, name in FIELDS.items()]
        record = records.format_record([*fields, *(row.get("headers") or ())], block)
        return (
            records.compress_gzip_member(record, _GZIP_LEVEL)
            if self._compression == "gzip"
            else record
        )


def _get_choice_option(options: dict[str, str], name: str, *allowed: str) -> str:
    if (value := options.get(name, allowed[0])) not in allowed:
        raise ValueError(f"{name} must be one of {allowed}, not {value!r}")
    return value


def _parse_extra_fields(options: dict[str, str]) -> dict[str, str]:
    names = options.get("fields", "").lower().replace(",", " ").split()
    columns = {name.replace("-", "_"): name for name in names}
    if conflicts := columns.keys() & _COLUMNS.keys():
        raise ValueError(
            f"fields would replace the columns {', '.join(sorted(conflicts))}"
        )
    return columns


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _list_archive_files(uri: str) -> list[fs.FileInfo]:
    filesystem, path = _resolve_filesystem(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.path.endswith((*_SUFFIXES.values(),))
    ]


def _load_split_offsets(uri: str) -> dict[str, dict[int, int]]:
    """Load each file's ``{offset: record_no}`` map. There are only a few offsets per partition."""
    filesystem, path = _resolve_filesystem(uri)
    split_offsets = defaultdict(dict)
    for row in pq.read_table(path, filesystem=filesystem).to_pylist():
        split_offsets[row["file"]][row["offset"]] = row["record_no"]
    return split_offsets


def _split_into_spans(
    path: str, record_no_by_offset: dict[int, int]
) -> Iterator[_FileSplit]:
    offsets = sorted(record_no_by_offset)
    for start, end in zip([0, *offsets], [*offsets, None], strict=True):
        yield _FileSplit(path, start, end, record_no_by_offset.get(start, 0))


def _parse_http_columns(start_line: str, headers: dict[str, str]) -> dict:
    status_match = re.match(r"HTTP/\S+ +([0-9]{3})\b", start_line)
    return {
        "http_status": int(status_match[1]) if status_match else None,
        "media_type": headers.get("content-type", "").partition(";")[0].strip().lower()
        or None,
        "http_headers": headers,
    }


def _get_filter_column(condition: api.Filter) -> str:
    is_negated = isinstance(condition, api.Not)
    return (
        _get_filter_column(condition.child)
        if is_negated
        else ".".join(condition.attribute)
    )


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row.get(condition.attribute[0])
    if isinstance(condition, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
