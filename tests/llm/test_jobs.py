"""Test the built-in corpus jobs on sample or synthetic tables against SQL and Python references."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import pytest

from clustermill.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows
from tests.llm import test_licenses, test_secret_scan
from tests.llm.corpora import to_multiset
from tests.llm.made_up_tables import write_tables
from tests.llm.test_bpe import encode_packed_ids
from tests.llm.test_sharding import assert_contiguous_slots

SQL_BY_JOB = {
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.repeated_line_report: jobs_sql.REPEATED_LINES,
    jobs.near_duplicate_report: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.archive_report: jobs_sql.ARCHIVED_PAGES,
    jobs.embedding_cluster_report: jobs_sql.EMBEDDING_CLUSTERS,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    if "TEST_DATA_DIR" not in os.environ or os.environ.get("TEST_TABLES") == "made-up":
        write_tables(output_dir := tmp_path_factory.mktemp("corpus"))
        return str(output_dir)
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01"))
    )


@pytest.fixture(scope="module")
def tables(corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(tables):
    return tables.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, tables, job):
    assert_same_rows(
        job(spark, corpus_dir), tables.sql(SQL_BY_JOB[job]).to_arrow_table()
    )


@pytest.mark.parametrize(
    "job", [jobs.license_report, jobs.repeated_line_report, jobs.shard_manifest]
)
def test_plan_has_no_python_udfs(spark, corpus_dir, job, capsys):
    job(spark, corpus_dir).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_token_digests(spark, corpus_dir, texts, job_tokenizer):
    reference, expected = job_tokenizer, []
    for doc_id, text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(encode_packed_ids(reference, text)),
                sha256(decoded),
            )
        )
    assert to_multiset(jobs.compute_token_digests(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_license_report(spark, corpus_dir, texts):
    expected = []
    for doc_id, n_words, matches in test_licenses.brute_force_license_matches(texts):
        base_matches = [
            (start, label) for start, _, phrase_id, label, _ in matches if phrase_id < 3
        ]
        starts = [start for start, _ in base_matches]
        labels = ",".join(sorted({name for _, name in base_matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append((doc_id, n_words, len(base_matches), *start_bounds, labels))
    rows = jobs.license_report(spark, corpus_dir).collect()
    assert to_multiset([row[:6] for row in rows]) == to_multiset(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def test_secret_report(spark, corpus_dir, texts):
    generic_kinds = ("assign", "access", "hex")
    expected = []
    for doc_id, text in texts:
        findings = test_secret_scan.brute_force_secret_scan(text)
        spans = [f"{kind}:{start}:{end}" for kind, start, _, end in findings]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in generic_kinds
        ]
        generic_spans = ",".join(
            span for span in spans if span.startswith(generic_kinds)
        )
        expected.append((doc_id, *counts, sha256(generic_spans), ",".join(spans)))
    assert to_multiset(jobs.build_secret_report(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_shard_manifest(spark, corpus_dir, texts):
    rows = jobs.shard_manifest(spark, corpus_dir).collect()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for i, text in texts
    ]
    assert to_multiset([row[:4] for row in rows]) == to_multiset(expected)
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)


def copy_tables_with_overrides(tables, output_dir, **overrides):
    """Copy ``documents`` and ``labels`` to ``output_dir``, applying per-table column overrides."""
    for name in ("documents", "labels"):
        replace_clause = f"REPLACE ({overrides[name]})" if name in overrides else ""
        tables.sql(f"SELECT * {replace_clause} FROM {name}").write_parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_language_report(spark, corpus_dir, tables, tmp_path):
    labels_sql = (
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL"
    )
    labels = dict(tables.sql(labels_sql).fetchall())
    rows = jobs.build_language_report(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    correct = [
        r.lang_pred == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
    is_held_out = f"doc_id IN {[row.doc_id for row in rows if row.held_out]}"
    mislabelled_dir = copy_tables_with_overrides(
        tables, tmp_path, documents=f"IF({is_held_out}, 'xx', lang) AS lang"
    )
    assert_same_rows(
        jobs.build_language_report(spark, mislabelled_dir), spark.createDataFrame(rows)
    )


def test_toxicity_report(spark, corpus_dir, tables, tmp_path):
    labels = dict(
        tables.sql(
            "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"
        ).fetchall()
    )
    rows = jobs.build_toxicity_report(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.96 * len(correct) > 0
    is_held_out = f"doc_id IN {[row.doc_id for row in rows if row.held_out]}"
    mislabelled_dir = copy_tables_with_overrides(
        tables, tmp_path, labels=f"IF({is_held_out}, 1 - toxic, toxic) AS toxic"
    )
    assert_same_rows(
        jobs.build_toxicity_report(spark, mislabelled_dir), spark.createDataFrame(rows)
    )
