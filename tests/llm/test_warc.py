"""Tests for WARC round trips, handcrafted files and predicate pushdown. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from clustermill import session
from clustermill.llm import warc_records
from clustermill.llm.warc import (
    archive_pages,
    read_page_metadata,
    compute_archive_splits,
    read_warc,
    restore_pages,
)
from clustermill.llm.warc_source import WarcReader
from clustermill.operators import skew
from clustermill.session import checkpoint, create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, with_conflicting_columns


def make_record(record_type, block, *warc_headers):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *warc_headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def make_response(uri, status, media_type, body, *http_headers):
    header_lines = [
        f"HTTP/1.1 {status} Whatever",
        f"Content-Type: {media_type}; x=y",
        *http_headers,
        "",
        "",
    ]
    warc_headers = (
        f"WARC-Target-URI: {uri}",
        "Content-Type: application/http;msgtype=response",
    )
    return make_record(
        "response", "\r\n".join(header_lines).encode() + body, *warc_headers
    )


def encode_chunked(data):
    return b"".join(
        b"%x;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in (data[:9], data[9:], b"")
    )


NESTED_RECORD = make_record("resource", b"an archive within an archive")
RANDOM_BYTES = random.Random(0).randbytes(200_000)
ENCODING_HEADERS = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
RECORDS = [
    make_record("warcinfo", b"software: none", "Note: one", "\tand two", "NOTE: three"),
    make_response(
        "http://a.example/",
        200,
        "text/html",
        encode_chunked(gzip.compress(b"<p>a</p>")),
        *ENCODING_HEADERS,
    ),
    make_response("http://b.example/", 200, "Image/PNG", RANDOM_BYTES),
    make_record(
        "resource", b"\r\n\r\n" + NESTED_RECORD, "WARC-Target-URI: http://b.example/é"
    ),
    make_response(
        "http://c.example/", 404, "text/html", b"not coded", *ENCODING_HEADERS
    ),
    make_record("revisit", b"", "Content-Type: application/http"),
]
PAYLOADS = [
    b"software: none",
    b"<p>a</p>",
    RANDOM_BYTES,
    b"\r\n\r\n" + NESTED_RECORD,
    b"not coded",
    b"",
]
FILES = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(
        warc_records.compress_gzip_member(record, 6) for record in RECORDS
    ),
    "sized-whole.warc.gz": warc_records.compress_gzip_member(b"".join(RECORDS), 6),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture(scope="module")
def archives(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space%20"
    archive_dir.mkdir()
    for name, data in (
        FILES | {"empty.warc": b"", "lost.warc.open": b"half a rec"}
    ).items():
        (archive_dir / name).write_bytes(data)
    return str(archive_dir)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def read_locally(path, *filters, **options):
    reader = WarcReader({"path": str(path), **options})
    assert not list(reader.pushFilters(list(filters)))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def brute_force_revisits(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        duplicate_ids = {
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        }
        canonical_id = min(duplicate_ids - {None}, default=None)
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


@pytest.mark.parametrize("name", FILES)
def test_all_compression_layouts_yield_same_records(archives, name):
    rows = read_locally(f"{archives}/{name}")
    assert [row["payload"] for row in rows] == PAYLOADS
    assert [row["http_status"] for row in rows] == [None, 200, 200, None, 404, None]
    assert rows[0]["headers"] == [("note", "one and two, three")]
    assert (rows[2]["media_type"], rows[3]["target_uri"]) == (
        "image/png",
        "http://b.example/é",
    )
    headers_only = read_locally(f"{archives}/{name}", payloads="none")
    assert headers_only == [row | {"payload": None} for row in rows]


def test_skipped_payloads_are_not_read_or_decompressed():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    for name in ("plain.warc", "sized.warc.gz"):
        file = CountingBytesIO(FILES[name])
        assert len(list(warc_records.read_records(file))) == len(RECORDS)
        assert file.n_read < len(RANDOM_BYTES) / 10


def test_decodes_only_payloads_matching_all_filters(archives, monkeypatch):
    decoded = []
    monkeypatch.setattr(
        warc_records, "decode_body", lambda body, *_: decoded.append(body) or body
    )
    filters = api.EqualTo(("record_type",), "response"), api.GreaterThan(
        ("http_status",), 200
    )
    assert len(read_locally(archives, *filters)) == len(FILES)
    assert decoded == [b"not coded"] * len(FILES)


def test_payload_exceeding_decompression_limit_stays_compressed():
    body = zlib.compress(bytes(10_000))
    headers = {"content-encoding": "deflate"}
    assert warc_records.decode_body(body, headers, 9_000) == body
    assert warc_records.decode_body(body, headers, 11_000) == bytes(10_000)


def test_files_are_packed_into_partitions_and_pruned_by_name(archives):
    def count_files_per_partition(*filters, **options):
        reader = WarcReader({"path": archives, **options})
        reader.pushFilters(list(filters))
        return [len(partition.value) for partition in reader.partitions()]

    assert count_files_per_partition() == [6]
    assert count_files_per_partition(partition_bytes=str(3 << 20)) == [2, 2, 2]
    assert count_files_per_partition(min_partitions="9") == [1] * 6
    assert count_files_per_partition(api.Not(api.StringEndsWith(("file",), ".gz"))) == [
        2
    ]


@pytest.mark.parametrize("name", FILES)
def test_reads_can_start_and_end_at_any_record_offset(name):
    def read_blocks(*byte_range):
        records = warc_records.read_records(io.BytesIO(FILES[name]), *byte_range)
        return [record.read_rest() for record in records]

    offsets = [
        record.offset for record in warc_records.read_records(io.BytesIO(FILES[name]))
    ]
    assert offsets.count(None) == (len(RECORDS) - 1 if "whole" in name else 0)
    for i, offset in enumerate(offsets):
        if offset is not None:
            assert (read_blocks(0, offset), read_blocks(offset)) == (
                read_blocks()[:i],
                read_blocks()[i:],
            )


def test_rejects_split_offset_inside_payload_or_past_eof():
    data = FILES["plain.warc"]
    for end in (data.index(NESTED_RECORD), len(data) + 1):
        with pytest.raises(ValueError, match="has changed"):
            list(warc_records.read_records(io.BytesIO(data), 0, end))


@pytest.mark.parametrize("span_bytes, n_cuts", [(1, 15), (100_000, 3), (10**9, 0)])
def test_split_read_matches_unsplit_read(spark, archives, tmp_path, span_bytes, n_cuts):
    assert (
        compute_archive_splits(spark, archives, str(tmp_path), span_bytes).count()
        == n_cuts
    )
    split_df = read_warc(spark, archives, cuts=str(tmp_path))
    unsplit_df = read_warc(spark, archives)
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_large_file_with_corrupt_tail_is_split_evenly_across_tasks(spark, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "large.warc.gz"
    splits_path = f"{tmp_path}/cuts"
    blocks = [NESTED_RECORD + rng.randbytes(500) for _ in range(600)]
    path.write_bytes(
        b"".join(gzip.compress(make_record("resource", block)) for block in blocks)
        + b"junk"
    )
    compute_archive_splits(
        spark, str(path), splits_path, span_bytes=path.stat().st_size // 6 + 1
    )
    records_df = read_warc(
        spark, str(path), cuts=splits_path, min_partitions=9, on_damage="report"
    )
    records_df = checkpoint(records_df.withColumn("task", F.spark_partition_id()))
    valid_df = records_df.filter("record_type != 'damaged'").select(
        "record_no", "payload"
    )
    assert [payload for _, payload in sorted(valid_df.collect())] == blocks
    partition_sizes = [size for _, size in records_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 601 and max(partition_sizes) < 105


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('revisit', 'resource') AND content_length > 0",
        "http_status != 200 AND target_uri LIKE 'http://c%' AND file LIKE '%.gz'",
        "NOT media_type <=> 'text/html' AND refers_to IS NULL AND record_no <= 3",
        "target_uri NOT LIKE '%b.example%' AND (http_status = 200 OR length(payload) = 0)",
        "note LIKE '%and two%' AND warc_ip_address IS NULL",
    ],
)
def test_predicate_pushdown_matches_spark_filter(spark, archives, condition, capsys):
    pushdown_df = read_warc(spark, archives, condition, fields="Note,WARC-IP-Address")
    pushdown_df.explain("formatted")
    assert re.search(r"PushedFilters: \[\w", capsys.readouterr().out)
    unfiltered_df = checkpoint(
        read_warc(spark, archives, fields="Note,WARC-IP-Address")
    )
    expected_df = unfiltered_df.filter(condition)
    columns = ("file", "record_no", "payload")
    assert (
        to_multiset(pushdown_df.select(*columns))
        == to_multiset(expected_df.select(*columns))
        != to_multiset([])
    )


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, archives):
    records_df = read_warc(spark, f"{archives}/plain.warc")
    filtered_dfs = [
        records_df.filter(records_df.record_type == record_type)
        for record_type in ("response", "revisit")
    ]
    assert (
        filtered_dfs[0].count(),
        records_df.count(),
        filtered_dfs[0].union(filtered_dfs[1]).count(),
    ) == (3, 6, 4)


@pytest.mark.parametrize("payloads", ["raw", "none"])
@pytest.mark.parametrize("name", FILES)
def test_truncated_file_raises_or_is_reported(tmp_path, name, payloads):
    (tmp_path / name).write_bytes(FILES[name][:100_000])
    with pytest.raises(warc_records.CorruptArchiveError, match=name):
        read_locally(tmp_path, payloads=payloads)
    rows = read_locally(tmp_path, payloads=payloads, on_damage="report")
    # The truncated record's headers are intact, so a headers-only read still returns it.
    responses = ["response"] * (2 if payloads == "none" else 1)
    assert [row["record_type"] for row in rows] == ["warcinfo", *responses, "damaged"]


@pytest.mark.parametrize("compression, min_revisit_bytes", [("gzip", 0), ("none", 1)])
def test_edge_case_pages_round_trip(spark, tmp_path, compression, min_revisit_bytes):
    rows = [
        (page_id, text and "http://a.example/é", text)
        for page_id, text in EDGE_CASE_ROWS
    ]
    rows += [
        (10, None, NESTED_RECORD.decode()),
        (11, "x", NESTED_RECORD.decode()),
        (12, "y", EDGE_CASE_ROWS[-1][1]),
    ]
    archive_pages(
        make_pages_df(spark, rows),
        str(tmp_path),
        min_revisit_bytes,
        compression=compression,
    )
    assert to_multiset(read_page_metadata(spark, str(tmp_path))) == to_multiset(
        brute_force_revisits(rows, min_revisit_bytes)
    )
    expected = [(page_id, url, html or "") for page_id, url, html in rows]
    assert to_multiset(restore_pages(spark, str(tmp_path))) == to_multiset(expected)


def test_skewed_payloads_are_salted_and_deduplicated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MAX_SHARED_VALUES", 64)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rows = [(i, f"u{i}", f"<p>{i % 70 if i % 3 else 'hot'}</p>") for i in range(300)]
    archive_pages(make_pages_df(spark, rows), str(tmp_path), file_bytes=5_000)
    assert to_multiset(read_page_metadata(spark, str(tmp_path))) == to_multiset(
        brute_force_revisits(rows)
    )
    files = list(tmp_path.iterdir())
    assert len(files) > 10 and max(file.stat().st_size for file in files) < 6_000
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in files).count(b"<p>hot")
        == 1
    )


def test_written_records_follow_warc_spec_and_digest_detects_tampering(spark, tmp_path):
    rows = [(1, "http://a/\r\nWARC-Type: x", "é")]
    warc_date = datetime(2020, 1, 2, 12, tzinfo=UTC)
    archive_pages(
        make_pages_df(spark, rows), str(tmp_path), date=warc_date, compression="none"
    )
    (file,) = tmp_path.iterdir()
    assert re.sub("uuid:[0-9a-f-]{36}", "id", file.read_bytes().decode()).split(
        "\r\n"
    ) == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:id>",
        "WARC-Date: 2020-01-02T12:00:00Z",
        "WARC-Target-URI: http://a/%0D%0AWARC-Type: x",
        f"WARC-Payload-Digest: sha1:{next(brute_force_revisits(rows))[2]}",
        "Content-Type: application/http; msgtype=response",
        "Page-ID: 1",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        *("", "é", "", ""),
    ]
    file.write_bytes(file.read_bytes().replace("é".encode(), b"ee"))
    with pytest.raises(PySparkException, match="wrong payload digest"):
        read_page_metadata(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), f"{tmp_path}/new")
    assert read_page_metadata(spark, f"{tmp_path}/new").isEmpty()
