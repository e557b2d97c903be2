"""Tests for near-duplicate grouping against all-pairs Jaccard similarity on full shingle sets."""

import random
import re
from itertools import combinations

import pytest

from clustermill.llm import neighbourhoods, sketch_lists
from clustermill.llm.components import EDGE_SCHEMA, connected_components
from clustermill.llm.documents import WHITESPACE
from clustermill.llm.near_dedup import (
    TaskLimits,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from clustermill.llm.sketch_lists import candidate_edges, build_inverted_lists
from clustermill.llm.sketches import SUMMARY_SCHEMA, SimilarityConfig, Sketcher
from clustermill.operators import skew
from clustermill.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    lower,
    generate_text,
    with_conflicting_columns,
)

TINY_TASK_LIMITS = TaskLimits(list_length=12, block_sets=10, block_shingles=2_000)


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return components


def brute_force_near_dedup(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(f"[^{WHITESPACE}]+", lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )

    def is_near_duplicate(i, j):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        return n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        )

    edges = (
        pair for pair in combinations(range(len(rows)), 2) if is_near_duplicate(*pair)
    )
    for (doc_id, _), shingles, group in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges), strict=True
    ):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_corpus(shingle_size):
    """Generate lightly and heavily edited copies, an edit chain, texts with a shared passage, and very short texts."""
    rng = random.Random(shingle_size)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 50)
    chain = [generate_text(rng, 300)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 26 // shingle_size))
    texts = [*chain, *[base_text.upper()] * 20]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(30 // shingle_size))
        for _ in range(150)
    ]
    texts += [f"{generate_text(rng, rng.randrange(30))} {passage}" for _ in range(80)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(60)]
    for n_words in range(10, 400, 10):
        original = generate_text(rng, n_words)
        texts += [
            original,
            apply_random_edits(rng, original, n_words // (9 * shingle_size)),
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "size, limits",
    [
        (2, TaskLimits()),
        (5, TaskLimits()),
        (2, TINY_TASK_LIMITS),
        (5, TINY_TASK_LIMITS),
    ],
)
def test_groups_match_brute_force_regardless_of_task_limits(
    spark, monkeypatch, size, limits
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", limits.list_length)
    rows = generate_near_duplicate_corpus(size)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(size), limits
    )
    assert to_multiset(groups) == to_multiset(brute_force_near_dedup(rows, size))


def generate_shared_prefix_groups(n_groups, n_shared, n_copies):
    """Generate groups of near-duplicates that all share the first `n_shared` of their 200 words.

    Each group also gets one text that falls just below the similarity threshold.
    """
    rng = random.Random(n_groups)
    template = generate_text(rng, n_shared)
    bodies = [generate_text(rng, 200 - n_shared) for _ in range(n_groups)]
    texts = [
        f"{template} {body} own{copy}" for body in bodies for copy in range(n_copies)
    ]
    return texts + [f"{template} {body} {generate_text(rng, 70)}" for body in bodies]


@pytest.fixture
def tile_rows(spark, monkeypatch):
    """Return a function that checks the texts' component IDs and returns the total rows sent to tiles."""
    row_counts = []
    original_as_tiles = sketch_lists._as_tiles
    original_open_tiles = neighbourhoods._open_tiles

    def record_row_count(tiles, count_expr):
        row_counts.append(
            tiles.selectExpr(f"coalesce(sum({count_expr}), 0)").first()[0]
        )
        return tiles

    def run(texts, expected_ids):
        row_counts.clear()
        groups = find_near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(2), TaskLimits(40, 40)
        )
        assert to_multiset(groups.select("doc_id", "component_id")) == to_multiset(
            list(enumerate(expected_ids))
        )
        return sum(row_counts)

    monkeypatch.setattr(
        sketch_lists,
        "_as_tiles",
        lambda *args: record_row_count(original_as_tiles(*args), "1"),
    )
    monkeypatch.setattr(
        neighbourhoods,
        "_open_tiles",
        lambda *args: record_row_count(original_open_tiles(*args), "size(tiles)"),
    )
    return run


@pytest.mark.parametrize("n_groups, n_shared", [(2, 90), (5, 130)])
def test_groups_with_shared_template_scale_linearly(tile_rows, n_groups, n_shared):
    def count_tile_rows(n_copies):
        texts = generate_shared_prefix_groups(n_groups, n_shared, n_copies)
        expected_ids = [
            i - i % n_copies * (i < n_groups * n_copies) for i in range(len(texts))
        ]
        return tile_rows(texts, expected_ids)

    assert count_tile_rows(400) <= 2.2 * count_tile_rows(200)


def test_pairs_with_shared_template_are_compared_only_within_pair(tile_rows):
    # A template covering 80% of each text would put every pair just below the threshold, which is quadratic.
    texts = generate_shared_prefix_groups(600, 140, 2)[:1_200]
    assert tile_rows(texts, [i - i % 2 for i in range(1_200)]) <= 2 * 1_200


def test_finds_single_edge_between_two_large_groups(spark):
    rng = random.Random(5)
    words = generate_text(rng, 240).split()
    left = " ".join(words[:200])
    right = " ".join(words[40:])
    texts = [f"{text} own{copy}" for text in (left, right) for copy in range(60)]
    rows = list(enumerate([*texts, " ".join(words[10:210]), " ".join(words[30:230])]))
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(2), TINY_TASK_LIMITS
    )
    assert to_multiset(groups) == to_multiset(brute_force_near_dedup(rows, 2))
    assert {row.component_id for row in groups.collect()} == {0}


def test_similarity_threshold_is_inclusive(spark):
    rows = []
    for pair in range(150):
        words = [f"{pair}-{i}" for i in range(5 * (pair + 1))]
        n_shared = 4 * (pair + 1) - (pair % 3 == 0)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[:n_shared])),
        ]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert to_multiset(groups) == to_multiset(brute_force_near_dedup(rows, 1))


def test_long_inverted_lists_connect_near_duplicates_but_not_texts_sharing_only_vocabulary(
    spark,
):
    rng = random.Random(3)
    sketcher = Sketcher(SimilarityConfig(shingle_words=1))
    texts = [" ".join(map(str, rng.sample(range(400), 30))) for _ in range(300)]
    original_ids = [7] * 40 + list(range(100, 160))
    texts += [
        f"{texts[original_id]} extra{i}" for i, original_id in enumerate(original_ids)
    ]
    summaries = (
        (node, *sketcher.summary(text.encode())) for node, text in enumerate(texts)
    )
    nodes = create_small_df(spark, summaries, f"node bigint, {SUMMARY_SCHEMA}")
    components = connected_components(candidate_edges(nodes, sketcher, list_length=4))
    assert to_multiset(components) == to_multiset(list(enumerate(original_ids, 300)))


def test_large_group_stays_connected_to_two_dissimilar_list_heads(spark):
    # Nodes 0 and 1 are each the head of one inverted list. All other nodes are in both lists, equidistant from the heads.
    heads = [([1], [0, 0]), ([2], [-1, -1])]
    rows = (
        (node, 41, b"", sketch, 1, [*bits, *[0] * 6])
        for node, (sketch, bits) in enumerate([*heads, *[([1, 2], [-1, 0])] * 20])
    )
    nodes = create_small_df(spark, rows, f"node bigint, {SUMMARY_SCHEMA}")
    edges = candidate_edges(
        nodes, Sketcher(SimilarityConfig()), list_length=4, crowd_size=10
    )
    assert to_multiset(connected_components(edges)) == to_multiset(
        [(node, 0) for node in range(1, 22)]
    )


def collect_candidate_pairs(spark, sketches, overlaps, list_length):
    """Return the candidate node pairs, repeated once for each inverted list they share."""
    rows = (
        (node, len(sketch), b"", sketch, overlap, [0] * 8)
        for node, (sketch, overlap) in enumerate(zip(sketches, overlaps, strict=True))
    )
    entries = build_inverted_lists(
        create_small_df(spark, rows, f"node bigint, {SUMMARY_SCHEMA}"), list_length
    )
    inverted_lists = (
        entries.select("value", "node").toPandas().groupby("value")["node"].agg(sorted)
    )
    return [pair for members in inverted_lists for pair in combinations(members, 2)]


@pytest.mark.parametrize("list_length", [1, 2])
def test_sketches_sharing_only_their_most_frequent_values_are_candidates(
    spark, list_length
):
    sketches, overlaps = [], []
    for n_shared in range(1, 50):
        # Consecutive values fill the bins evenly, which minimises the number of paired values.
        start = 1_000 * (n_shared - 25)
        shared = range(start, start + n_shared)
        left, right = (
            range(start + offset, start + offset + 15) for offset in (100, 200)
        )
        # The third sketch ensures that values not shared by the first two also get an inverted list.
        sketches += [[*shared, *left], [*shared, *right], [*shared, *left, *right]]
        overlaps += [n_shared, max(n_shared - 1, 1), n_shared + 30]
    candidates = set(collect_candidate_pairs(spark, sketches, overlaps, list_length))
    assert candidates >= {(node, node + 1) for node in range(0, len(sketches), 3)}


def test_pairing_frequent_values_reduces_false_positive_candidates(spark):
    rng = random.Random(8)
    sketches = [rng.sample(range(-2_000, 2_000), 64) for _ in range(1_500)]
    with_pairing, without_pairing = (
        collect_candidate_pairs(spark, sketches, [32] * 1_500, limit)
        for limit in (1, 1_500)
    )
    assert 20 * len(with_pairing) < len(without_pairing)


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "SAID twice, word for word."),
        (8, LONG_TEXT[20_000:]),
        (9, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(
        brute_force_near_dedup(rows, 5)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    dropped_rows = {(None, "SAID twice, word for word."), (2**63 - 1, LONG_TEXT)}
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        list(set(rows) - dropped_rows)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_connected_components_handles_chain_star_and_cycles_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    edges += [(rng.randrange(700, 990), rng.randrange(700, 990)) for _ in range(200)]
    rng.shuffle(edges)
    components = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA), edges_per_task=200
    )
    roots = enumerate(map(min, find_connected_components(1_000, edges)))
    assert to_multiset(components) == to_multiset(
        [(node, root) for node, root in roots if node != root]
    )
