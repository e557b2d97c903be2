"""Tests for the corpus pipeline on a synthetic corpus that triggers every filtering stage."""

import random

import pytest

import corpus_pipeline
from clustermill.session import checkpoint, create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_packed_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_QUESTION = generate_text(random.Random(9), 25)

# Four edge-case rows contain no letters, and one is a duplicate of another row.
EDGE_CASE_COUNTS_BY_STAGE = dict(
    language_id=6, line_dedup=10, near_dedup=9, decontamination=10, bpe=10
)


def table(spark, texts):
    rows = (
        (doc_id, text, None if doc_id in (7, 46, 47) else "ka", None, len(text or ""))
        for doc_id, text in texts
    )
    return create_small_df(spark, rows, SCHEMA)


@pytest.fixture
def folder(spark, tmp_path, job_tokenizer):
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_filtering_stage(spark, folder, job_tokenizer):
    rng = random.Random(0)
    clean_texts = {
        i: f"{generate_text(rng, 80)}\n{generate_text(rng, 80)}" for i in range(30)
    }
    texts = clean_texts | {
        i: f"{clean_texts[i]}\nkalo mine suta" for i in range(10, 22)
    }
    texts |= {40: "1234 5678", 41: None, 42: "KALO mine suta\n"}
    texts |= {
        43: clean_texts[1],
        44: f"{clean_texts[2]} kaka",
        45: f"{generate_text(rng, 40)} {BENCHMARK_QUESTION[20:]}",
    }
    texts |= {
        46: rng.randbytes(200).hex(),
        47: generate_text(rng, 50, "жа ро ми ны".split()),
    }
    table(spark, [*texts.items(), (3, clean_texts[3])]).write.parquet(
        f"{folder}/documents.parquet"
    )

    expected_texts = clean_texts | {10: texts[10]}
    expected = [
        (i, encode_packed_ids(job_tokenizer, text))
        for i, text in expected_texts.items()
    ]
    assert to_multiset(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids")
    ) == to_multiset(expected)


def test_settings_are_passed_to_named_stage(spark, folder):
    table(spark, [(0, "kalo mine")]).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(ValueError, match="does not know fi"):
        corpus_pipeline.run(spark, folder, {"language_id": {"languages": ["ka", "fi"]}})
    with pytest.raises(ValueError, match="no stage language"):
        corpus_pipeline.run(spark, folder, {"language": {}})


def test_line_dedup_updates_n_chars(spark, folder):
    docs = table(spark, [(i, f"é{i}\nfooter") for i in range(10)])
    rows = sorted(corpus_pipeline.remove_repeated_lines(spark, docs, folder).collect())
    assert [row.n_chars for row in rows] == [9] + [2] * 9


@pytest.mark.parametrize("name, n_kept", EDGE_CASE_COUNTS_BY_STAGE.items())
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, n_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    result = checkpoint(stage(spark, docs, folder))
    assert result.count() == n_kept
    if name != "bpe":
        assert result.dtypes == docs.dtypes
        assert to_multiset(result) <= to_multiset(docs)
        assert_only_replaced(result)
    assert stage(spark, docs.limit(0), folder).isEmpty()
