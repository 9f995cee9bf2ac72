"""Cross-document substring deduplication with a count-min sketch prefilter.

Documents are stored in blocks of bounded size, and word windows are hash-partitioned into shards.

1. Each block sends its sketch to the shards. Each shard merges its partition of all sketches and
   flags the windows that may be duplicates. The sketch never underestimates a count.
2. Only these candidates are grouped exactly, by 128-bit digest, to find their first occurrences.
3. Each block removes the words covered by a window that occurs in an earlier document in any block.

The merged sketch scales with the corpus and is never broadcast, so it does not saturate. A block
sends each distinct window once, and the shards return one flag per window.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillroll.llm.arrays import (
    Batches,
    Ragged,
    find_run_offsets,
    slice_text_batches,
    to_numpy,
)
from tillroll.llm.documents import select_id_and_text
from tillroll.llm.words import (
    Words,
    hash_pairs,
    hash_windows,
    split_words,
    window_start_mask,
)
from tillroll.operators.joins import get_shuffle_partitions
from tillroll.sources.scratch import stage

# One odd multiplier per sketch row, taken from the 64-bit xxHash primes.
_HASH_MULTIPLIERS = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_TEXT_BYTES_PER_SHARD = 16 * 2**20
_MAX_DOC_ID = np.iinfo(np.int64).max

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 13,
    counters_per_window: float = 4,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original `n_words` and `n_removed`.

    Text is split on ASCII whitespace. A word is removed if it is part of `window` consecutive words
    that also occur in the input text of a document with a smaller id. The remaining words are
    joined by single spaces. Duplicates within a document, or among rows with the same id, are kept.
    Rows with a null id neither lose words nor cause removals elsewhere. Null text has no words.

    `counters_per_window` scales the width of each sketch row. Lower values pass more false
    positives to the exact grouping, but never change the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    pack = partial(_pack_blocks, block_bytes=block_bytes)
    packed_df = select_id_and_text(docs_df).mapInArrow(
        pack, "text_bytes long, documents binary"
    )
    staged_df = stage(packed_df.withColumn("block", monotonically_increasing_id()))
    text_bytes = staged_df.agg(F.sum("text_bytes")).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(docs_df), math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD)
    )
    processor = _BlockProcessor(window, num_shards)

    blocks_df = staged_df.select("block", "documents")
    sketches_df = blocks_df.mapInArrow(
        processor.sketch,
        "block long, shard long, keys array<int>, counts array<tinyint>",
    )
    flag_candidates = partial(_may_repeat, counters_per_window=counters_per_window)
    candidate_flags_df = _query_shards(sketches_df, flag_candidates, "may_repeat")
    blocks_df = blocks_df.join(candidate_flags_df.hint("merge"), "block", "left")
    candidates_df = blocks_df.mapInArrow(
        processor.suspects,
        "block long, shard long, high array<long>, low array<long>, first_id array<long>",
    )
    duplicate_flags_df = _query_shards(
        candidates_df, _has_earlier_occurrence, "is_late"
    )
    return blocks_df.join(duplicate_flags_df.hint("merge"), "block", "left").mapInArrow(
        processor.remove, _RESULT_SCHEMA
    )


def estimate_with_count_min(
    keys: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Estimate each key's total count using a count-min sketch with `width` counters per row."""
    keys = keys.astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _HASH_MULTIPLIERS:
        buckets = ((keys * np.uint64(multiplier) >> 32) * np.uint64(width) >> 32).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


class _WindowBlock:
    """The word windows of a block of documents. Distinct windows are indexed in digest order."""

    def __init__(self, packed_docs: pa.BinaryScalar, window: int) -> None:
        documents = pa.ipc.open_stream(packed_docs.as_buffer()).read_next_batch()
        self.ids: pa.Array = documents["doc_id"]
        self.words: Words = split_words(documents["text"])
        codes, offsets = self.words.codes
        high, low = (
            hash_windows(Ragged(hashes[codes], offsets), window)
            for hashes in hash_pairs(self.words.vocabulary)
        )
        self.order, self.runs = _group_digests(high.values, low.values)
        distinct_indices = self.order[self.runs[:-1]]
        self.high = high.values[distinct_indices]
        self.low = low.values[distinct_indices]
        self.owners = high.owners()[self.order]

    def window_ids(self) -> np.ndarray:
        """Return the document id of every window, in digest order."""
        return to_numpy(self.ids.fill_null(_MAX_DOC_ID))[self.owners]

    def first_ids(self) -> np.ndarray:
        """Return the minimum document id in this block for each distinct window."""
        return np.minimum.reduceat(self.window_ids(), self.runs[:-1])


class _BlockProcessor(NamedTuple):
    """Per-block logic for the three deduplication passes."""

    window: int
    shards: int

    def sketch(self, batches: Batches) -> Batches:
        """Yield each block's sparse sketch, where a 32-bit key determines a window's counters."""
        for row, block in self._blocks(batches):
            counts = np.minimum(np.diff(block.runs), 2).astype(np.int8)
            yield self._by_shard(
                row, block.high, keys=block.low.astype(np.int32), counts=counts
            )

    def suspects(self, batches: Batches) -> Batches:
        """Yield the digest and minimum document id of each candidate duplicate window."""
        for row, block in self._blocks(batches):
            is_candidate = _extract_flags(row["may_repeat"])
            yield self._by_shard(
                row,
                block.high[is_candidate],
                high=block.high[is_candidate].view(np.int64),
                low=block.low[is_candidate].view(np.int64),
                first_id=block.first_ids()[is_candidate],
            )

    def remove(self, batches: Batches) -> Batches:
        """Yield each block's documents, dropping words in windows seen in an earlier document."""
        for row, block in self._blocks(batches):
            seen_earlier = np.zeros(len(block.high), bool)
            seen_earlier[_extract_flags(row["may_repeat"])] = _extract_flags(
                row["is_late"]
            )
            counts = np.diff(block.runs)
            is_duplicate = seen_earlier.repeat(counts) | (
                block.window_ids() > block.first_ids().repeat(counts)
            )
            is_duplicate &= to_numpy(block.ids.is_valid())[block.owners]

            vocabulary, codes = block.words
            starts = np.flatnonzero(window_start_mask(codes, self.window))[
                block.order[is_duplicate]
            ]
            coverage_deltas = np.zeros(len(codes.values) + 1, np.int32)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + self.window] -= 1
            kept_codes = codes.keep(coverage_deltas[:-1].cumsum() == 0)
            words = pa.ListArray.from_arrays(
                kept_codes.bounds, vocabulary.take(kept_codes.values)
            )
            yield pa.record_batch(
                {
                    "doc_id": block.ids,
                    "text": pc.binary_join(words, pa.scalar(" ", vocabulary.type)),
                    "n_words": codes.lengths(),
                    "n_removed": codes.lengths() - kept_codes.lengths(),
                }
            )

    def _blocks(
        self, batches: Batches
    ) -> Iterator[tuple[pa.StructScalar, _WindowBlock]]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield row, _WindowBlock(row["documents"], self.window)

    def _by_shard(
        self, row: pa.StructScalar, hashes: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Split each column into one list per shard by range-partitioning the sorted `hashes`."""
        shard_ids = ((hashes >> 32) * np.uint64(self.shards) >> 32).view(np.int64)
        offsets = find_run_offsets(shard_ids)
        list_cols = {
            name: Ragged(values, offsets).to_arrow() for name, values in columns.items()
        }
        block_ids = pa.repeat(row["block"], len(offsets) - 1)
        return pa.record_batch(
            {"block": block_ids, "shard": shard_ids[offsets[:-1]], **list_cols}
        )


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Serialize each slice of documents into a single compressed Arrow IPC value."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in slice_text_batches(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write(batch)
        yield pa.record_batch(
            {"text_bytes": [batch.nbytes], "documents": [bytes(sink.getvalue())]}
        )


def _query_shards(
    requests_df: DataFrame,
    compute_flags: Callable[[pa.Table], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Run `compute_flags` per shard and return each block's window flags in request order."""

    def process_shard(shard: pa.Table) -> pa.Table:
        offsets = Ragged.from_arrow(shard.columns[-1]).bounds
        flags = Ragged(compute_flags(shard), offsets).to_arrow()
        return shard.select(["block", "shard"]).append_column("flags", flags)

    schema = "block long, shard long, flags array<boolean>"
    flags_df = requests_df.groupBy("shard").applyInArrow(process_shard, schema)
    ordered_flags = sort_array(collect_list(struct("shard", "flags")))["flags"]
    return (
        flags_df.repartition("block")
        .groupBy("block")
        .agg(flatten(ordered_flags).alias(output_col))
    )


def _may_repeat(shard: pa.Table, counters_per_window: float) -> np.ndarray:
    keys, counts = (
        Ragged.from_arrow(shard[name]).values for name in ("keys", "counts")
    )
    return (
        estimate_with_count_min(
            keys, counts, math.ceil(counters_per_window * len(keys))
        )
        > 1
    )


def _has_earlier_occurrence(shard: pa.Table) -> np.ndarray:
    high, low, ids = (
        Ragged.from_arrow(shard[name]).values for name in ("high", "low", "first_id")
    )
    order, run_offsets = _group_digests(high, low)
    min_ids = np.empty_like(ids)
    min_ids[order] = np.minimum.reduceat(ids[order], run_offsets[:-1]).repeat(
        np.diff(run_offsets)
    )
    return min_ids < ids


def _group_digests(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the digests and the offsets of each run of equal digests."""
    order = high.argsort()
    run_offsets = find_run_offsets(high[order])
    if not np.isin(find_run_offsets(low[order]), run_offsets, kind="table").all():
        # Collisions on the high half are rare, so this two-key sort is almost never needed.
        order = np.lexsort((low, high))
        run_offsets = find_run_offsets(high[order], low[order])
    return order, run_offsets


def _extract_flags(flags: pa.ListScalar) -> np.ndarray:
    return to_numpy(flags.values) if flags.is_valid else np.zeros(0, bool)
