"""Link a group of near duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so two sets are guaranteed to be linked if their
distances to any third set sum to at most the distance threshold. The third set used here is the
group's centroid: the shingles present in the majority of a small sample of members. Each member is
compared with the centroid once, and those close enough form the group's core. A poor centroid only
shrinks the core; nodes outside a core are still compared with all their candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from tillroll.llm.arrays import Batches, slice_text_batches
from tillroll.llm.documents import KEY_TYPE
from tillroll.llm.words import shingle_sets
from tillroll.operators.joins import broadcast_if_small, salted_join
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import stage

_DISTANCE_SCHEMA = f"node {KEY_TYPE}, crowd long, copies long, distance double"
_CORE_SCHEMA = f"node {KEY_TYPE}, core long, n_links long, anchor {KEY_TYPE}"
_CENTROID_SAMPLE_SIZE = 9
# Well above floating-point error, so a pair that a direct comparison would reject is never linked.
_FLOAT_TOLERANCE = 1e-9


def find_cores(
    groups: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
) -> DataFrame:
    """Return each `node` in a `core`, with its `n_links` within the core and a linked `anchor`.

    `groups` is a materialised table of `node`, `crowd` (the group id) and `copies`; `texts` holds
    each node's `text`. If `count_links` is true, all nodes in a core are pairwise linked. Otherwise
    they only need to link to the anchor, which up to doubles the radius, and `n_links` is null.
    """
    if groups.isEmpty():
        return groups.sparkSession.createDataFrame([], _CORE_SCHEMA).limit(0)
    members = stage(texts.join(broadcast_if_small(groups), "node"))
    with_centroids = salted_join(
        members,
        _compute_centroids(members, shingle_words),
        ["crowd"],
        "count",
        ["node"],
    )
    compute_distances = partial(
        _compute_centroid_distances, shingle_words=shingle_words
    )
    distances = stage(
        with_centroids.mapInArrow(compute_distances, _DISTANCE_SCHEMA).distinct()
    )

    nearest = F.min(struct("distance", "node")).alias("nearest")
    anchors = stage(distances.groupBy("crowd").agg(nearest, count("*").alias("nodes")))
    neighbour_distance = col("distance" if count_links else "nearest.distance")
    core_members = salted_join(distances, anchors, ["crowd"], "nodes", ["node"]).filter(
        col("distance") + neighbour_distance <= 1 - threshold - _FLOAT_TOLERANCE
    )
    core_sizes = stage(core_members.groupBy("crowd").agg(F.sum("copies").alias("rows")))
    return stage(
        salted_join(core_members, core_sizes, ["crowd"], "rows", ["node"]).select(
            "node",
            col("crowd").alias("core"),
            when(lit(count_links), col("rows") - col("copies")).alias("n_links"),
            col("nearest.node").alias("anchor"),
        )
    )


def _compute_centroids(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return the centroid (`centre`, as packed shingle hashes) and row `count` per `crowd`."""

    def compute_centroid(sample: pa.Table) -> pa.Table:
        sample_shingles = shingle_sets(sample["text"].combine_chunks(), shingle_words)
        shingles, counts = np.unique(sample_shingles.values, return_counts=True)
        centroid = shingles[2 * counts > len(sample)].tobytes()
        return pa.table({"crowd": sample["crowd"][:1], "centre": [centroid]})

    samples = top_per_group(
        members, ["crowd"], [xxhash64("node")], _CENTROID_SAMPLE_SIZE, "draw"
    )
    centroids = samples.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd long, centre binary"
    )
    return stage(centroids.join(members.groupBy("crowd").count(), "crowd"))


def _compute_centroid_distances(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_text_batches(batches):
        shingles = shingle_sets(batch["text"], shingle_words).lists()
        centroids = (
            np.frombuffer(centroid.as_py(), np.uint64) for centroid in batch["centre"]
        )
        distances = pa.array(map(_jaccard_distance, shingles, centroids), pa.float64())
        yield batch.select(["node", "crowd", "copies"]).append_column(
            "distance", distances
        )


def _jaccard_distance(shingles: np.ndarray, other: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(shingles, other, assume_unique=True))
    return 1 - intersection_size / (len(shingles) + len(other) - intersection_size)
