"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_comparable_rows
from tests.llm.samples import (
    compute_connected_components,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tillroll.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tillroll.llm.lsh_forest import LEVELS, LshForest, find_candidates
from tillroll.llm.words import shingle_sets


def compute_expected_clusters(rows):
    def get_shingles(text):
        tokens = (text or "").encode().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        return overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    ids = [doc_id for doc_id, _ in rows]
    doc_shingles = [get_shingles(text) for _, text in rows]
    adjacency = [
        [
            i
            for i, right in enumerate(doc_shingles)
            if right is not left and is_near_duplicate(left, right)
        ]
        for left in doc_shingles
    ]
    return zip(ids, compute_connected_components(ids, adjacency), map(len, adjacency))


def make_corpus():
    rng = random.Random(5)

    def replace_random_words(tokens, num_edits):
        tokens = list(tokens)
        for index in rng.sample(range(len(tokens)), num_edits):
            tokens[index] = f"edit{rng.random()}"
        return " ".join(tokens)

    texts = [
        replace_random_words(words(120, seed=1), rng.randint(0, 3)) for _ in range(90)
    ]
    chain_words = words(400, seed=2)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    # Jaccard similarity to all 54 words is exactly 0.8 for the first 44, just below for the last 43.
    for seed in range(100, 500):
        all_words = words(54, seed)
        texts += [
            " ".join(all_words),
            " ".join(all_words[:44] if seed % 4 else all_words[11:]),
        ]
    texts += ["a b c", "a\tb  c", "a b", "a b c d e", "la " * 9, "la " * 30]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, "a b c"), *make_edge_case_documents()]


def test_neighbor_counts_and_clusters_match_brute_force_across_tiles(spark, many_tasks):
    result_df = jaccard_join(
        create_documents_df(spark, make_corpus()), forest=LshForest(block_nodes=12)
    )
    assert Counter(to_comparable_rows(result_df)) == Counter(
        compute_expected_clusters(make_corpus())
    )


def test_deduplication_finds_same_clusters_without_counting_neighbors(spark):
    rows = [(doc_id, text) for doc_id, text in make_corpus() if doc_id in range(9000)]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), forest=LshForest(block_nodes=12)
    )
    cluster_ids = {cluster_id for _, cluster_id, _ in compute_expected_clusters(rows)}
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        cluster_ids
    )


@pytest.fixture
def candidates(monkeypatch):
    """Capture the candidate DataFrames that each join passes on for verification."""
    candidate_dfs = []

    def record_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr("tillroll.llm.jaccard_join.find_candidates", record_candidates)
    return candidate_dfs


def make_near_duplicates(suffix_lengths):
    """Build documents with a shared 100-shingle prefix and distinct suffixes of given word counts."""
    return [
        (doc_id, f"{generate_text(104, seed=0)} {generate_text(length, doc_id)}")
        for doc_id, length in enumerate(suffix_lengths, 1)
    ]


def test_dense_cluster_is_compared_only_with_borderline_documents(spark, candidates):
    rows = make_near_duplicates([*[1, 4, 7, 10] * 150, 20])
    result_df = jaccard_join(
        create_documents_df(spark, rows + rows[:3]), forest=LshForest(block_nodes=16)
    )
    assert Counter(to_comparable_rows(result_df)) == Counter(
        compute_expected_clusters(rows + rows[:3])
    )
    assert candidates[0].count() < 2 * len(rows)


def test_deduplicates_star_shaped_cluster_without_candidate_pairs(spark, candidates):
    docs = create_documents_df(spark, make_near_duplicates([*[24] * 300, 0]))
    deduplicated_df = drop_near_duplicates(docs, forest=LshForest(block_nodes=16))
    assert [row.doc_id for row in deduplicated_df.collect()] == [1]
    assert candidates[0].isEmpty()


def test_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).toArrow().shape == (0, 3)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(60, seed=1)
    other_text = generate_text(60, seed=2)
    expected_rows = [
        (2, text + " more"),
        (3, other_text),
        (4, None),
        (5, ""),
        (None, generate_text(60, seed=3)),
    ]
    duplicate_rows = [(7, text), (None, text), (3, other_text), (3, text)]
    result_df = drop_near_duplicates(
        create_documents_df(spark, expected_rows + duplicate_rows)
    )
    assert Counter(to_comparable_rows(result_df)) == Counter(
        add_conflicting_columns(expected_rows)
    )


def test_signature_collision_rate_and_independence_match_theory():
    word_lists = [words(54, seed) for seed in range(2000)]
    texts = pa.array(
        [
            " ".join(variant)
            for all_words in word_lists
            for variant in (all_words, all_words[:44])
        ]
    )
    forest = LshForest()
    signatures = forest.sign(shingle_sets(texts, 5))
    collisions = (signatures[::2] == signatures[1::2]).reshape(
        len(word_lists), forest.trees, LEVELS
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions.mean(axis=(1, 2)).std() == pytest.approx(
        np.sqrt(0.16 / 256), rel=0.1
    )
    assert collisions.all(axis=2).any(axis=1).mean() == pytest.approx(
        forest.chance(0.8, 8), abs=0.004
    )


def test_prefix_depth_is_reduced_only_as_candidates_require():
    forest = LshForest()
    assert forest.depth_needed(Counter({250: 10_000}), searched=LEVELS) == LEVELS
    assert forest.depth_needed(Counter({250: 10_000, 205: 1000}), searched=LEVELS) == 6
    assert forest.depth_needed(Counter({205: 1000}), searched=LEVELS) == 5
    assert forest.depth_needed(Counter(), searched=LEVELS) == 5


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)
