"""Generate Jaccard join candidates with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each node has one label per tree, made of eight MinHash values (digits). The trees are stored as a
single table of leaves sorted by label, so every subtree of the prefix tries is a contiguous range
of rows. Two nodes are candidates if their labels share a prefix in any tree. The search starts with
full labels and shortens the prefix until the recall, estimated from the pairs found so far, reaches
its target.

Pairs are never materialised as rows. Subtrees with the same minimum node hash form a cell, and each
cell is split into blocks. A task compares a pair of blocks (a tile) and emits a candidate bitmap
for each node. Nodes in a core are already known to be in the same cluster, so blocks from the same
core are never compared.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.arrays import (
    Batches,
    Ragged,
    binary_to_ragged,
    find_run_offsets,
    to_numpy,
    rebatch_by_group,
)
from tillroll.llm.documents import KEY_TYPE
from tillroll.operators.joins import broadcast_if_small, salted_join, union_all
from tillroll.sources.scratch import stage

LEVELS = 8
TILE_COLUMNS = ("depth", "cell", "first_block", "second_block")

_DIGIT_DTYPE = np.dtype("<u2")
_LABEL_BYTES = LEVELS * _DIGIT_DTYPE.itemsize
_SHINGLES_IN_CACHE = 2**16
# Maps a bitmask of matching digits (most significant bit first) to the common prefix length.
_PREFIX_LENGTH = np.array(
    [LEVELS - (bits ^ 0xFF).bit_length() for bits in range(256)], np.int8
)

_MATCH_SCHEMA = (
    "depth int, cell long, first_block long, second_block long, "
    f"node {KEY_TYPE}, copies long, seat int, partners binary, least_agreement int"
)


@dataclass(frozen=True)
class LshForest:
    """LSH parameters for finding pairs with similarity >= `threshold` at the target `recall`.

    A block is limited to roughly `block_nodes` nodes or `block_shingles` shingles, whichever is
    reached first.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    block_nodes: int = 256
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 1 <= self.trees <= 63
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < recall < 1, and 1 to 63 trees"
            )
        if self.chance(self.threshold, depth=1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets share a `depth`-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def sign(self, sets: Ragged) -> np.ndarray:
        """Compute one MinHash signature per set of 64-bit hashes, with digits ordered by tree."""
        seeds = np.random.RandomState(0).randint(
            2**32, size=self.trees * LEVELS, dtype=np.uint32
        )
        signatures = np.zeros((len(sets.bounds) - 1, len(seeds)), _DIGIT_DTYPE)
        non_empty = np.flatnonzero(sets.lengths())
        for start, stop in pairwise(
            find_run_offsets(sets.bounds[non_empty] // _SHINGLES_IN_CACHE)
        ):
            rows = non_empty[start:stop]
            offsets = sets.bounds[rows]
            values = sets.values[offsets[0] : sets.bounds[rows[-1] + 1]].astype(
                np.uint32
            )
            min_hashes = [
                np.minimum.reduceat(values * multiplier, offsets - offsets[0])
                for multiplier in seeds | 1
            ]
            signatures[rows] = np.transpose(min_hashes)
        return signatures

    def depth_needed(self, agreement_counts: Counter, searched: int) -> int:
        """Return the longest prefix length that meets the target recall.

        Recall is estimated from each node's least similar candidate, weighting a pair found with
        probability p by 1 / p. One pair exactly at the threshold is always included, so a corpus
        with few candidates is searched as if all of its pairs were at the threshold.
        """
        pair_counts = Counter({self.threshold: 1})
        for agreement, count in agreement_counts.items():
            similarity = max(agreement / (self.trees * LEVELS), self.threshold)
            pair_counts[similarity] += count / self.chance(similarity, searched)

        def estimate_recall(depth: int) -> float:
            return (
                sum(n * self.chance(s, depth) for s, n in pair_counts.items())
                / pair_counts.total()
            )

        return next(
            (d for d in range(searched, 1, -1) if estimate_recall(d) >= self.recall), 1
        )

    def least_depth(self) -> int:
        """Return the minimum prefix length that a search can use."""
        return self.depth_needed(Counter(), LEVELS)

    def blocks_for(self, node_count: Column, shingle_count: Column) -> Column:
        """Return the number of blocks needed for the given node count and total shingle count."""
        load = greatest(
            node_count / self.block_nodes, shingle_count / self.block_shingles
        )
        return least(ceil(load), node_count)

    def least_plausible_agreement(self) -> int:
        """Return the minimum number of matching signature digits for a candidate pair.

        Pruning pairs below this cutoff uses 0.1% of the false-negative budget.
        """
        n, p = self.trees * LEVELS, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1, sum(probability <= (1 - self.recall) / 1000 for probability in cdf)
        )


def build_sorted_leaves(forest: LshForest, nodes: DataFrame) -> DataFrame:
    """Return the sorted leaves that could match, with their longest prefix match length (`reach`).

    `nodes` must be a staged table with `node`, `copies`, shingle set `size` and `signature`.
    """
    labels = (
        concat(
            lit(bytes([tree])),
            substring("signature", tree * _LABEL_BYTES + 1, _LABEL_BYTES),
        )
        for tree in range(forest.trees)
    )
    leaves = nodes.select(
        posexplode(array(*labels)).alias("tree", "label"), "node", "size"
    )
    sorted_leaves = leaves.repartitionByRange("label", "node").sortWithinPartitions(
        "label"
    )
    prefix_match_fn = partial(
        _find_longest_prefix_matches, shortest=forest.least_depth()
    )
    return sorted_leaves.mapInArrow(
        prefix_match_fn, leaves.withColumn("reach", lit(0)).schema
    )


def find_oversized_subtrees(forest: LshForest, leaves: DataFrame) -> DataFrame:
    """Assign a group id (`crowd`) to each `node` in a subtree too large for one block.

    A large group of near-duplicates has such a subtree in every tree. A node's `home` is the
    largest subtree containing it, and its group id is a hash of the largest `home` of any node in
    that subtree. This gives the whole group one id even if no single subtree contains all of it.
    """
    leaves = _truncate_labels(leaves, forest.least_depth())
    subtrees = leaves.groupBy("label").agg(*_build_size_aggregates())
    oversized = stage(
        subtrees.filter(forest.blocks_for(col("nodes"), col("shingles")) > 1)
    )
    if oversized.isEmpty():
        return leaves.select("node", lit(None).cast("long").alias("crowd")).limit(0)
    node_subtrees = stage(
        salted_join(leaves, oversized, ["label"], "nodes", spread_by=["node"])
        .groupBy("node")
        .agg(
            F.max(struct("nodes", "label")).alias("home"),
            collect_list("label").alias("all"),
        )
    )
    group_ids = stage(
        node_subtrees.select(explode("all").alias("label"), "home")
        .groupBy("label")
        .agg(xxhash64(F.max("home")).alias("crowd"), F.count("*").alias("nodes"))
    )
    largest_subtrees = node_subtrees.select("node", "home.label")
    return salted_join(
        largest_subtrees, group_ids, ["label"], "nodes", ["node"]
    ).select("node", "crowd")


def find_candidates(
    forest: LshForest, leaves: DataFrame, nodes: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return one row per `node` and tile in which it has candidates outside its own `core`.

    All three input tables must be staged. Tiles are keyed by `TILE_COLUMNS`. Bit `s` of the
    `partners` bitmap marks the node whose position in the tile (`seat`) is `s`. Each pair appears
    in exactly one tile.
    """
    cores = broadcast_if_small(cores.select("node", "core"))
    pass_results, agreement_counts = [], Counter()
    depth, searched = LEVELS, LEVELS + 1
    while depth < searched:
        members = stage(
            _get_cell_members(_truncate_labels(leaves, depth)).join(
                cores, "node", "left"
            )
        )
        match_fn = partial(
            _find_tile_candidates, forest=forest, lengths=range(depth, searched)
        )
        pass_results.append(
            stage(
                _assign_tiles(forest, members, nodes, depth).mapInArrow(
                    match_fn, _MATCH_SCHEMA
                )
            )
        )
        # Safe to collect: there is at most one row per signature digit.
        agreement_counts.update(
            dict(pass_results[-1].groupBy("least_agreement").count().collect())
        )
        depth, searched = forest.depth_needed(agreement_counts, depth), depth
    return union_all(pass_results)


def _truncate_labels(leaves: DataFrame, depth: int) -> DataFrame:
    """Keep leaves that may share a `depth`-digit prefix and truncate their labels to it."""
    prefix = substring("label", 1, 1 + depth * _DIGIT_DTYPE.itemsize)
    return leaves.filter(col("reach") >= depth).withColumn("label", prefix)


def _build_size_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("nodes"), F.sum("size").alias("shingles")


def _get_cell_members(leaves: DataFrame) -> DataFrame:
    """Return the nodes in each `cell`, with a bitmask of the `trees` that assign them to it."""
    subtrees = leaves.groupBy("label").agg(
        F.min(xxhash64("node")).alias("cell"), F.count("*").alias("leaves")
    )
    shared_subtrees = stage(subtrees.filter(col("leaves") > 1))
    return (
        salted_join(leaves, shared_subtrees, ["label"], "leaves", spread_by=["node"])
        .groupBy("cell", "node", "size")
        .agg(bit_or(expr("shiftleft(1L, tree)")).alias("trees"))
    )


def _find_large_cells(forest: LshForest, members: DataFrame) -> DataFrame:
    """Return each `cell` that needs multiple `blocks`.

    Blocks after the first `open_blocks` are reserved for the cell's largest core (`main_core`).
    """
    largest_core = F.max(
        when(col("core").isNotNull(), struct("nodes", "shingles", "core"))
    )
    core_sizes = members.groupBy("cell", "core").agg(*_build_size_aggregates())
    size_columns = ("nodes", "shingles")
    cells = core_sizes.groupBy("cell").agg(
        largest_core.alias("main"), *(F.sum(n).alias(n) for n in size_columns)
    )
    total_sizes = [col(name) for name in size_columns]
    main_core_sizes = [zeroifnull(col("main")[name]) for name in size_columns]
    open_blocks = forest.blocks_for(
        *(total - core_size for total, core_size in zip(total_sizes, main_core_sizes))
    )
    return cells.filter(forest.blocks_for(*total_sizes) > 1).select(
        "cell",
        col("main.core").alias("main_core"),
        open_blocks.alias("open_blocks"),
        (open_blocks + forest.blocks_for(*main_core_sizes)).alias("blocks"),
    )


def _assign_tiles(
    forest: LshForest, members: DataFrame, nodes: DataFrame, depth: int
) -> DataFrame:
    """Hash each node to a block and replicate it to every tile that includes that block.

    Blocks outside the main core (open blocks) are paired with every block in their cell. Main core
    blocks are paired only with open blocks.
    """
    member_signatures = nodes.drop("size").join(broadcast_if_small(members), "node")
    large_cells = stage(_find_large_cells(forest, members))
    blocks, open_blocks = (coalesce(name, lit(1)) for name in ("blocks", "open_blocks"))
    in_main_core = col("core") == col("main_core")
    block_offset = when(in_main_core, open_blocks).otherwise(0)
    eligible_blocks = when(in_main_core, blocks - open_blocks).otherwise(open_blocks)
    paired_blocks = when(in_main_core, open_blocks).otherwise(blocks)
    return (
        salted_join(
            member_signatures,
            large_cells,
            ["cell"],
            "blocks",
            spread_by=["node"],
            how="left",
        )
        .withColumn("block", block_offset + pmod(xxhash64("node"), eligible_blocks))
        .withColumn(
            "facing",
            explode(when(paired_blocks > 0, sequence(lit(0), paired_blocks - 1))),
        )
        .select(
            lit(depth).alias("depth"),
            "cell",
            least("block", "facing").alias("first_block"),
            greatest("block", "facing").alias("second_block"),
            *("node", "copies", "core", "block", "trees", "size", "signature"),
        )
        .repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS, "node")
    )


def _find_longest_prefix_matches(batches: Batches, shortest: int) -> Batches:
    """Add each leaf's longest common prefix length (`reach`) and drop leaves below `shortest`.

    Leaves are sorted, so the longest match is with an adjacent row. The first and last leaves of a
    batch get the maximum length because their neighbours may be in another batch.
    """
    for batch in filter(len, batches):
        labels = binary_to_ragged(batch["label"]).values.reshape(len(batch), -1)
        prefix_bytes = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
            axis=1
        )
        lengths = np.concatenate(
            [[LEVELS], (prefix_bytes - 1) // _DIGIT_DTYPE.itemsize, [LEVELS]]
        )
        max_lengths = np.maximum(lengths[:-1], lengths[1:]).astype(np.int32)
        yield batch.append_column("reach", pa.array(max_lengths)).filter(
            max_lengths >= shortest
        )


class _Members(NamedTuple):
    """Per-node arrays for a batch of tiles.

    Within a tile, two nodes are compared only if they differ in both `sides` and `cores`.
    """

    sides: np.ndarray
    cores: np.ndarray
    trees: np.ndarray
    sizes: np.ndarray
    digits: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Members":
        is_diagonal = to_numpy(batch["first_block"]) == to_numpy(batch["second_block"])
        sides = np.where(is_diagonal, np.arange(len(batch)), to_numpy(batch["block"]))
        digits = (
            binary_to_ragged(batch["signature"])
            .values.view(_DIGIT_DTYPE)
            .reshape(len(batch), -1)
        )
        # Give each node without a core a unique negative id.
        cores = to_numpy(batch["core"].dictionary_encode().indices.fill_null(-1))
        cores = np.where(cores < 0, ~np.arange(len(batch)), cores)
        return cls(
            sides, cores, to_numpy(batch["trees"]), to_numpy(batch["size"]), digits
        )

    def agreements(self, tile: slice, lengths: range, threshold: float) -> np.ndarray:
        """Return a matrix of matching digit counts for the pairs assigned to this tile.

        Entries are 0 for all other pairs, and for pairs whose longest common prefix length is not
        in `lengths`.
        """
        sides, cores, trees, sizes, digits = (column[tile] for column in self)
        size_ratio_ok = sizes[:, None] / sizes >= threshold
        is_eligible = ((trees[:, None] & trees) != 0) & (cores[:, None] != cores)
        left, right = np.nonzero(
            (sides[:, None] < sides) & is_eligible & size_ratio_ok & size_ratio_ok.T
        )

        match_masks = np.packbits(digits[left] == digits[right], axis=1)
        prefix_lengths = _PREFIX_LENGTH[match_masks]
        # Deduplicate by assigning each pair to the cell of the first tree in which it matches.
        first_tree = (prefix_lengths >= lengths.start).argmax(axis=1)
        is_new = ((trees[left] >> first_tree) & 1 == 1) & (
            prefix_lengths.max(axis=1) < lengths.stop
        )
        match_counts = np.zeros(is_eligible.shape, np.int32)
        match_counts[left, right] = match_counts[right, left] = (
            is_new * np.bitwise_count(match_masks).sum(axis=1)
        )
        return match_counts


def _find_tile_candidates(
    batches: Batches, forest: LshForest, lengths: range
) -> Batches:
    """Emit a row with a candidate bitmap for each node that has candidates in a tile."""
    agreement_cutoff = forest.least_plausible_agreement()
    for batch, offsets in rebatch_by_group(batches, TILE_COLUMNS):
        members = _Members.of(batch)
        row_indices = []
        tile_positions = []
        bitmaps = []
        min_agreements = []
        for start, stop in pairwise(offsets.tolist()):
            match_counts = members.agreements(
                slice(start, stop), lengths, forest.threshold
            )
            positions = np.flatnonzero(match_counts.max(axis=1) >= agreement_cutoff)
            is_candidate = match_counts[positions] >= agreement_cutoff
            row_indices += (start + positions).tolist()
            tile_positions += positions.tolist()
            bitmaps += map(bytes, np.packbits(is_candidate, axis=1))
            min_agreements += (
                match_counts[positions]
                .min(axis=1, where=is_candidate, initial=match_counts.max())
                .tolist()
            )
        yield (
            batch.select([*TILE_COLUMNS, "node", "copies"])
            .take(pa.array(row_indices, pa.int64()))
            .append_column("seat", pa.array(tile_positions, pa.int32()))
            .append_column("partners", pa.array(bitmaps, pa.binary()))
            .append_column("least_agreement", pa.array(min_agreements, pa.int32()))
        )
