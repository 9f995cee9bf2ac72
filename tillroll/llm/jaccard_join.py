"""Self-join a corpus on the Jaccard similarity of word shingles."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillroll.llm.arrays import (
    Batches,
    Ragged,
    binary_to_ragged,
    slice_text_batches,
    to_numpy,
    rebatch_by_group,
)
from tillroll.llm.cores import find_cores
from tillroll.llm.documents import KEY_TYPE, select_key_and_row, select_key_and_text
from tillroll.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    collapse_exact_duplicates,
    summarise_links,
)
from tillroll.llm.lsh_forest import (
    TILE_COLUMNS,
    LshForest,
    find_candidates,
    find_oversized_subtrees,
    build_sorted_leaves,
)
from tillroll.llm.words import shingle_sets
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ranking import first_per_group
from tillroll.sources.scratch import stage

_SIGNATURE_SCHEMA = f"key {KEY_TYPE}, digest binary, size long, signature binary"
_SHINGLES_PER_MATMUL = 8192


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Return each document's `doc_id`, cluster (`class_id`) and near-duplicate count (`n_links`).

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `forest.threshold`. Candidate pairs from the LSH forest are verified against the full sets, so
    there are no false positives. A cluster is a connected component of the links, identified by
    its minimum id, or by null if all of its ids are null.

    Text is tokenised on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle. Null or blank texts have no links. Duplicate rows are linked to each other.
    """
    return _cluster_near_duplicates(
        docs, shingle_words, forest, count_links=True
    ).select(
        col("key.id").alias("doc_id"), col("keeper.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` cluster: the minimum-id row, with all its columns."""
    clusters = _cluster_near_duplicates(docs, shingle_words, forest, count_links=False)
    representatives = clusters.filter(col("key") == col("keeper"))
    # The windows prune duplicate rows before the shuffle, and the join reuses that shuffle.
    rows = first_per_group(
        select_key_and_row(docs), ["key"], [xxhash64(col("row").cast("string"))]
    )
    return rows.join(
        representatives.select("key").distinct(), "key", "left_semi"
    ).select("row.*")


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, forest: LshForest, count_links: bool
) -> DataFrame:
    """Return each row's `key`, cluster representative (`keeper`) and, optionally, `n_links`."""
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, forest=forest
    )
    rows, nodes = collapse_exact_duplicates(
        select_key_and_text(docs).mapInArrow(signature_fn, _SIGNATURE_SCHEMA)
    )
    texts = select_key_and_text(docs).withColumnRenamed("key", "node")
    leaves = stage(build_sorted_leaves(forest, nodes))
    oversized_groups = stage(
        find_oversized_subtrees(forest, leaves).join(
            nodes.select("node", "copies"), "node"
        )
    )
    cores = find_cores(
        oversized_groups, texts, shingle_words, forest.threshold, count_links
    )
    candidates = find_candidates(forest, leaves, nodes, cores).drop("least_agreement")

    candidate_nodes = broadcast_if_small(stage(candidates.select("node").distinct()))
    texts = texts.join(candidate_nodes, "node", "left_semi").dropDuplicates(["node"])
    tiles = candidates.join(texts, "node").repartition(*TILE_COLUMNS)
    verify_fn = partial(
        _verify_candidates, shingle_words=shingle_words, threshold=forest.threshold
    )
    summaries = tiles.sortWithinPartitions(*TILE_COLUMNS, "seat").mapInArrow(
        verify_fn, LINK_SUMMARY_SCHEMA
    )
    clusters = assign_clusters(rows, nodes, summaries.unionByName(cores.drop("core")))
    return clusters if count_links else clusters.drop("n_links")


def _compute_signatures(
    batches: Batches, shingle_words: int, forest: LshForest
) -> Batches:
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets.lists()
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": pa.array(digests, pa.binary()),
                "size": sets.lengths(),
                "signature": pa.array(map(bytes, forest.sign(sets)), pa.binary()),
            }
        )


def _verify_candidates(
    batches: Batches, shingle_words: int, threshold: float
) -> Batches:
    for batch, offsets in rebatch_by_group(slice_text_batches(batches), TILE_COLUMNS):
        sets = shingle_sets(batch["text"], shingle_words)
        tile_positions = to_numpy(batch["seat"])
        candidate_bitmaps = binary_to_ragged(batch["partners"])
        links = []
        for start, stop in pairwise(offsets.tolist()):
            bitmaps = candidate_bitmaps.cut(start, stop).values.reshape(
                stop - start, -1
            )
            is_candidate = np.unpackbits(bitmaps, axis=1)[:, tile_positions[start:stop]]
            is_link = is_candidate & (
                _compute_pairwise_jaccard(sets.cut(start, stop)) >= threshold
            )
            links.append(start + np.argwhere(np.triu(is_link)))
        yield summarise_links(batch, *np.concatenate(links).T)


def _compute_pairwise_jaccard(sets: Ragged) -> np.ndarray:
    """Compute the Jaccard similarity matrix using matrix products over shared shingles.

    Only the off-diagonal entries are valid.
    """
    shingles, counts = np.unique(sets.values, return_counts=True)
    shared_shingles = shingles[counts > 1]
    sizes = sets.lengths()
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(shared_shingles), _SHINGLES_PER_MATMUL):
        columns = shared_shingles[start : start + _SHINGLES_PER_MATMUL]
        incidence = np.zeros((len(sizes), len(columns)), np.float32)
        for row, hashes in zip(incidence, sets.lists()):
            hashes = hashes[
                hashes.searchsorted(columns[0]) : hashes.searchsorted(
                    columns[-1], "right"
                )
            ]
            indices = columns.searchsorted(hashes)
            row[indices[columns[indices] == hashes]] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
