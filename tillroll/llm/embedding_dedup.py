"""Deduplicate embeddings with an exact, tiled cosine similarity join and PCA-based pruning.

Unit vectors are rotated to concentrate their energy in the leading dimensions. Dot products are
accumulated from those dimensions first, with the remainder bounded by the residual norms, and a
vector is pruned once none of its pairs can reach the threshold. Vectors are also sorted into blocks
by their leading components, so distant blocks are never compared.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import Batches, Ragged, to_numpy, rebatch_by_group
from tillroll.llm.documents import build_row_key
from tillroll.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    collapse_exact_duplicates,
    summarise_links,
)
from tillroll.sources.scratch import stage

_GROUP_COLUMNS = ["label", "width"]
_LEADING_COMPONENT_COLUMNS = ("lead_0", "lead_1", "lead_2")
# Dimensions beyond this limit are not rotated, which caps the rotation matrix at 8 MB.
_ROTATED_DIMENSIONS = 1024
_PREFILTER_DIMENSIONS = 16
_CHUNK_ROWS = 256
_BOXES_PER_TASK = 256
# Well above the rotation's floating-point error, so pruning never discards a true match.
_FLOAT_TOLERANCE = 1e-9


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = 2048
) -> DataFrame:
    """Cluster embeddings and return each row's `vec_id`, `n_links`, `component_id` and `kept` flag.

    Rows are linked if they share a `label` and their `embedding` cosine similarity, in double
    precision, is at least `threshold`. Each connected component is identified by its lowest id, and
    rows with that id are kept. A row has no links if its label is null, or if its vector is null,
    empty, all zeros, or contains a null or non-finite value. Vectors of different dimensions are
    never linked. Duplicate rows link to each other, and null ids sort last.

    The cost per label is quadratic when the leading components do not separate the vectors, but no
    task holds more than two blocks of `block_rows` vectors at a time.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    digest = struct(*(xxhash64(lit(seed), "label", embedding) for seed in range(2)))
    rows, nodes = collapse_exact_duplicates(
        vectors.select(
            build_row_key("vec_id", "label", embedding),
            when(is_valid, digest).alias("digest"),
            "label",
            size(embedding).alias("width"),
            embedding,
        )
    )
    basis = _compute_principal_axes(nodes)
    blocks = stage(_blocks(nodes, basis, threshold, block_rows))
    tile_assignments = stage(_assign_blocks_to_tiles(blocks, threshold))
    tiles = (
        blocks.join(tile_assignments, [*_GROUP_COLUMNS, "block"])
        .drop(*_GROUP_COLUMNS, *_LEADING_COMPONENT_COLUMNS)
        .repartition("tile")
    )
    compare = partial(_compare_tiles, basis=basis, threshold=threshold)
    sorted_tiles = tiles.sortWithinPartitions("tile", "block", "node")
    link_summaries = sorted_tiles.mapInArrow(compare, LINK_SUMMARY_SCHEMA)
    return assign_clusters(rows, nodes, link_summaries).select(
        col("key.id").alias("vec_id"),
        "n_links",
        col("keeper.id").alias("component_id"),
        col("key.id").eqNullSafe(col("keeper.id")).alias("kept"),
    )


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, candidate_mask: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices into two unit-vector matrices for candidates that can reach `threshold`."""
    left_indices = np.arange(len(left))
    right_indices = np.arange(len(right))
    dot_products = np.zeros(candidate_mask.shape)
    offset = 0
    while len(left_indices) and offset < left.shape[1]:
        step = max(offset, _PREFILTER_DIMENSIONS)
        left_tail, right_tail = (
            left[left_indices, offset:],
            right[right_indices, offset:],
        )
        dot_products += left_tail[:, :step] @ right_tail[:, :step].T
        residual_bound = np.outer(
            *(
                np.linalg.norm(tail[:, step:], axis=1)
                for tail in (left_tail, right_tail)
            )
        )
        candidate_mask = candidate_mask & (
            dot_products + residual_bound >= threshold - _FLOAT_TOLERANCE
        )
        active_masks = candidate_mask.any(axis=1), candidate_mask.any(axis=0)
        left_indices = left_indices[active_masks[0]]
        right_indices = right_indices[active_masks[1]]
        dot_products = dot_products[np.ix_(*active_masks)]
        candidate_mask = candidate_mask[np.ix_(*active_masks)]
        offset += step
    return left_indices, right_indices


def _compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Compute an orthonormal basis for the unit vectors, with columns in descending energy order."""
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    num_dims = min(max(max_width, len(_LEADING_COMPONENT_COLUMNS)), _ROTATED_DIMENSIONS)

    def compute_second_moments(batches: Batches) -> Batches:
        moments = np.zeros((num_dims, num_dims))
        for batch in batches:
            for _, matrix in _group_by_dimension(batch):
                unit_vectors = _normalize_and_pad(matrix, num_dims)[:, :num_dims]
                moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    vectors = nodes.select("width", "embedding")
    partial_sums = vectors.mapInArrow(
        compute_second_moments, "cell long, moment double"
    )
    flat_indices, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((num_dims, num_dims))
    moments.flat[to_numpy(flat_indices)] = to_numpy(sums)
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _blocks(
    nodes: DataFrame, basis: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Add each node's leading principal components and assign it to a `block` of nearby nodes."""

    def project(batches: Batches) -> Batches:
        for batch in batches:
            for rows, matrix in _group_by_dimension(batch):
                components = (
                    _normalize_and_pad(matrix, len(basis))[:, : len(basis)]
                    @ basis[:, : len(_LEADING_COMPONENT_COLUMNS)]
                )
                yield pa.record_batch(
                    [*rows.columns, *components.T],
                    [*rows.schema.names, *_LEADING_COMPONENT_COLUMNS],
                )

    nodes = nodes.drop("digest")
    schema = nodes.withColumns(
        dict.fromkeys(_LEADING_COMPONENT_COLUMNS, lit(0.0))
    ).schema
    buckets = (
        floor(col(component) / _cosine_to_radius(threshold))
        for component in _LEADING_COMPONENT_COLUMNS[:-1]
    )
    # Round so that partitioning stays deterministic when a task is retried on another machine.
    sort_keys = [
        *_GROUP_COLUMNS,
        *buckets,
        F.round(_LEADING_COMPONENT_COLUMNS[-1], 6),
        "node",
    ]
    partitioned = nodes.mapInArrow(project, schema).repartitionByRange(*sort_keys)
    block_id = expr(f"monotonically_increasing_id() div {block_rows:d}")
    return partitioned.sortWithinPartitions(*sort_keys).withColumn("block", block_id)


def _assign_blocks_to_tiles(blocks: DataFrame, threshold: float) -> DataFrame:
    """Assign a `tile` to each block pair with close enough bounding boxes, including self-pairs."""
    bounds = array(
        *(
            struct(F.min(x).alias("low"), F.max(x).alias("high"))
            for x in _LEADING_COMPONENT_COLUMNS
        )
    )
    boxes = blocks.groupBy(*_GROUP_COLUMNS, "block").agg(bounds.alias("box"))
    # Salt the self-join: split a label's boxes across tasks and replicate the other side to each.
    num_tasks = ceil(
        count("*").over(Window.partitionBy(*_GROUP_COLUMNS)) / _BOXES_PER_TASK
    )
    boxes = boxes.withColumn("tasks", num_tasks)
    salted_boxes = boxes.withColumn("salt", pmod(xxhash64("block"), "tasks"))
    replicated_boxes = boxes.select(
        *_GROUP_COLUMNS,
        col("block").alias("facing"),
        col("box").alias("facing_box"),
        explode(sequence(lit(0), col("tasks") - 1)).alias("salt"),
    )

    def compute_gap(axis: int) -> Column:
        left = col("box")[axis]
        right = col("facing_box")[axis]
        return greatest(
            left["low"] - right["high"], right["low"] - left["high"], lit(0.0)
        )

    distance = sqrt(
        sum(compute_gap(axis) ** 2 for axis in range(len(_LEADING_COMPONENT_COLUMNS)))
    )
    return (
        salted_boxes.join(replicated_boxes, [*_GROUP_COLUMNS, "salt"])
        .filter(
            (col("block") <= col("facing")) & (distance <= _cosine_to_radius(threshold))
        )
        .sortWithinPartitions(*_GROUP_COLUMNS, "block", "facing")
        .withColumn("tile", monotonically_increasing_id())
        .withColumn("block", explode(array_distinct(array("block", "facing"))))
        .select(*_GROUP_COLUMNS, "tile", "block")
    )


def _compare_tiles(batches: Batches, basis: np.ndarray, threshold: float) -> Batches:
    for batch, bounds in rebatch_by_group(batches, ["tile"]):
        for start, stop in pairwise(bounds.tolist()):
            tile = batch[start:stop]
            left_indices, right_indices = _find_similar_pairs(
                _to_scaled_matrix(tile), to_numpy(tile["block"]), basis, threshold
            )
            if len(left_indices):
                yield summarise_links(tile, left_indices, right_indices)


def _find_similar_pairs(
    matrix: np.ndarray, block_ids: np.ndarray, basis: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the row index pairs that meet `threshold`, within one block or between two."""
    rotated = _normalize_and_pad(matrix, len(basis))
    rotated[:, : len(basis)] = rotated[:, : len(basis)] @ basis
    norms = np.linalg.norm(matrix, axis=1)
    left_indices, right_indices = (
        np.flatnonzero(block_ids == block_ids[i]).astype(np.int32) for i in (0, -1)
    )
    right_vectors, pairs = rotated[right_indices], []
    for chunk in np.split(
        left_indices, range(_CHUNK_ROWS, len(left_indices), _CHUNK_ROWS)
    ):
        rows, columns = find_candidate_rows(
            rotated[chunk], right_vectors, chunk[:, None] < right_indices, threshold
        )
        rows = chunk[rows]
        columns = right_indices[columns]
        # Verify candidates on the unrotated vectors to avoid the rotation's rounding error.
        similarities = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        left_matches, right_matches = np.nonzero(
            (similarities >= threshold) & (rows[:, None] < columns)
        )
        pairs.append([rows[left_matches], columns[right_matches]])
    return np.concatenate(pairs, axis=1)


def _cosine_to_radius(threshold: float) -> float:
    """Convert a cosine threshold to the maximum Euclidean distance between linked unit vectors."""
    return math.sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> list[tuple[pa.RecordBatch, np.ndarray]]:
    widths = to_numpy(batch["width"])
    groups = (batch.filter(widths == width) for width in np.unique(widths))
    return [(group, _to_scaled_matrix(group)) for group in groups]


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so that its norm is near 1."""
    matrix = (
        Ragged.from_arrow(batch["embedding"])
        .values.reshape(len(batch), -1)
        .astype(np.float64)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_pad(matrix: np.ndarray, min_width: int) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.pad(unit_vectors, [(0, 0), (0, max(min_width - matrix.shape[1], 0))])
