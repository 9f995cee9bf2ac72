"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_comparable_rows
from tests.llm.samples import compute_connected_components, create_df
from tillroll.llm.embedding_dedup import find_candidate_rows, link_embeddings

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}


def compute_expected_components(rows):
    def normalize(embedding, label):
        vector = np.array(embedding or [0], np.float32).astype(float)
        is_valid = label is not None and np.isfinite(vector).all() and vector.any()
        return (
            ((label, len(vector)), vector / np.linalg.norm(vector))
            if is_valid
            else (None, None)
        )

    ids = [row[0] for row in rows]
    normalized = [normalize(*row[1:]) for row in rows]
    adjacency = [
        [
            j
            for j, (other_key, y) in enumerate(normalized)
            if i != j and key and key == other_key and x @ y >= 0.98
        ]
        for i, (key, x) in enumerate(normalized)
    ]
    component_ids = compute_connected_components(ids, adjacency)
    return [
        (vec_id, len(neighbors), component_id, vec_id == component_id)
        for vec_id, neighbors, component_id in zip(ids, adjacency, component_ids)
    ]


def make_vector_rows():
    rng = np.random.default_rng(7)
    scales = 0.9 ** np.arange(40)
    centroids = rng.normal(size=(12, 40)) * scales
    cluster_ids = rng.choice(12, 500, p=[0.34, *[0.06] * 11])
    noise = 0.15 * rng.normal(size=(500, 40)) * scales
    vectors = (centroids[cluster_ids] + noise) * rng.uniform(1, 9, (500, 1))
    rows = [(vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    rows += [([np.cos(angle), np.sin(angle)], 0) for angle in np.arange(0, 4, 0.19)]
    rows += [rows[0]] * 40 + [(rows[0][0], None)] * 2
    rows += [([3e38, 3e38], 0), ([1e-40], 0), ([2.0], 0)]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows += [(vector, 0) for vector in invalid_vectors] * 2
    rows_with_ids = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    return [
        *rows_with_ids,
        rows_with_ids[1],
        (None, *rows[2]),
        (None, [1.0], 7),
        (rows_with_ids[3][0], [1.0], 8),
    ]


@pytest.mark.parametrize(
    "rows", [make_vector_rows(), [(1, None, 1)], []], ids=["odd", "unusable", "empty"]
)
def test_neighbor_counts_and_components_match_brute_force_across_tiles(
    spark, many_tasks, rows
):
    result_df = link_embeddings(create_df(spark, rows, **COLUMNS), block_rows=16)
    assert Counter(to_comparable_rows(result_df)) == Counter(
        compute_expected_components(rows)
    )


def test_prunes_vectors_that_cannot_reach_threshold():
    basis = np.eye(64)
    # The last two pairs differ only after the leading dimensions.
    left = basis[[0, 1, 62, 63]]
    right = basis[[2, 0, 61, 63]]
    rows, columns = find_candidate_rows(left, right, np.ones((4, 4), bool), 0.98)
    assert (rows.tolist(), columns.tolist()) == ([0, 3], [1, 3])
