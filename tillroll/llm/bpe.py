"""Byte-level BPE tokenizer that uses a merge rank table and produces the same IDs as tiktoken."""

import base64
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tillroll.llm.arrays import (
    Batches,
    Ragged,
    ragged_to_binary,
    lengths_to_offsets,
    binary_to_ragged,
    slice_text_batches,
    to_numpy,
)
from tillroll.llm.documents import select_id_and_text
from tillroll.llm.rank_queue import RankQueue
from tillroll.llm.words import Words, split_before_spaces

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SENTINEL = -1


class BytePairCodec:
    """Batch encoder and decoder between text and token IDs. A token's rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pair_ranks = np.array(
            [ranks.get(pair.to_bytes(2), _SENTINEL) for pair in range(256**2)], np.int32
        ).reshape(256, 256)
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        # Append a sentinel larger than every pair key so that binary search stays in bounds.
        self._pair_keys, self._pair_ranks = np.array(
            [*pairs, (2**62, _SENTINEL)]
        ).T.copy()

    @classmethod
    def load(cls, path: str | Path) -> "BytePairCodec":
        """Load a local `.tiktoken` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token IDs, running BPE once per distinct pre-token in the batch."""
        words = split_before_spaces(texts)
        matches = map(regex.compile(SPLIT_PATTERN).findall, to_numpy(words.vocabulary))
        pretokens = Words.from_lists(pa.array(matches, pa.list_(pa.string())))
        ids = self._encode_pieces(pretokens.vocabulary.cast(pa.binary()))
        return words.codes.expand(pretokens.codes.expand(ids)).to_arrow()

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes, raising an error on out-of-vocabulary IDs."""
        tokens = self._tokens.take(pc.list_flatten(ids))
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        data, offsets = binary_to_ragged(tokens)
        return ragged_to_binary(
            Ragged(data, offsets[lengths_to_offsets(pc.list_value_length(ids))])
        )

    def _encode_pieces(self, pretokens: pa.BinaryArray) -> Ragged:
        """Encode pre-tokens as token IDs, skipping merges for those already in the vocabulary."""
        vocab_ids = to_numpy(pc.index_in(pretokens, self._tokens).fill_null(_SENTINEL))
        in_vocab = vocab_ids != _SENTINEL
        merged = self._merge(binary_to_ragged(pretokens.filter(~in_vocab)))
        lengths = np.ones(len(pretokens), np.int64)
        lengths[~in_vocab] = merged.lengths()
        ids = np.repeat(vocab_ids, lengths)
        ids[ids == _SENTINEL] = merged.values
        return Ragged(ids, lengths_to_offsets(lengths))

    def _merge(self, pretokens: Ragged) -> Ragged:
        """Apply BPE merges to each pre-token, always merging its leftmost lowest-rank pair first.

        All pre-tokens share one priority queue and one sentinel-delimited doubly linked list. A
        merge only updates its two neighbors, so its cost is independent of pre-token length.
        """
        tokens = np.insert(
            self._byte_ids[pretokens.values], pretokens.bounds, _SENTINEL
        )
        padded_bytes = np.insert(pretokens.values, pretokens.bounds, 0)
        sentinel_positions = pretokens.bounds + np.arange(len(pretokens.bounds))
        # Rank of the pair starting at each position. Queue entries with a different rank are stale.
        ranks = self._byte_pair_ranks[padded_bytes, np.roll(padded_bytes, -1)]
        ranks[sentinel_positions] = ranks[sentinel_positions - 1] = _SENTINEL
        next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
        prev_pos = next_pos - 2

        queue = RankQueue(len(self._tokens))
        to_enqueue = next_pos - 1
        while True:
            to_enqueue = to_enqueue[ranks[to_enqueue] != _SENTINEL]
            queue.push(ranks[to_enqueue], to_enqueue)
            if not queue:
                return Ragged(tokens, sentinel_positions).keep(tokens != _SENTINEL)
            rank, candidates = queue.pop()
            to_enqueue = candidates = candidates[ranks[candidates] == rank]
            if not len(candidates):
                continue

            left = _drop_overlapping_pairs(candidates, next_pos)
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            # For adjacent merges, the left neighbor of the second is the result of the first.
            adjacent = (before[1:] == right[:-1]).nonzero()[0]
            before[adjacent + 1] = left[adjacent]
            tokens_before = tokens[before].astype(np.int64)
            tokens_before[adjacent + 1] = rank
            ranks_before = self._rank_of(tokens_before << 32 | rank)
            ranks_after = self._rank_of(np.int64(rank << 32) | tokens[after])

            # A new lower-rank pair takes priority, so the merges to its right are requeued.
            creates_lower_rank = _has_lower_rank(ranks_before, rank) | _has_lower_rank(
                ranks_after, rank
            )
            n_merges = (
                creates_lower_rank.argmax() + 1
                if creates_lower_rank.any()
                else len(left)
            )
            left = left[:n_merges]
            right = right[:n_merges]
            before = before[:n_merges]
            after = after[:n_merges]
            tokens[left], tokens[right] = rank, _SENTINEL
            next_pos[left], prev_pos[after] = after, left
            ranks[left], ranks[right] = ranks_after[:n_merges], _SENTINEL
            ranks[before] = ranks_before[:n_merges]
            to_enqueue = np.concatenate(
                [before, left, candidates[candidates > left[-1]]]
            )

    def _rank_of(self, pairs: np.ndarray) -> np.ndarray:
        indices = self._pair_keys.searchsorted(pairs)
        return np.where(
            self._pair_keys[indices] == pairs, self._pair_ranks[indices], _SENTINEL
        )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize documents, returning `doc_id` and `ids`. Null or empty text yields an empty list.

    Special token strings are encoded as ordinary text. No shuffle is required.
    """
    encode_batches = partial(_encode, codec=codec)
    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def round_trip_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in the same task, returning `doc_id`, `packed_ids` and `decoded` bytes."""

    def round_trip_batches(batches: Batches) -> Batches:
        for doc_id, ids in (batch.columns for batch in _encode(batches, codec)):
            columns = {
                "doc_id": doc_id,
                "packed_ids": pack_ids(ids),
                "decoded": codec.decode(ids),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, packed_ids binary, decoded binary"
    return select_id_and_text(docs).mapInArrow(round_trip_batches, schema)


def pack_ids(ids: pa.Array) -> pa.Array:
    """Pack each list of token IDs into a binary value of little-endian uint32s."""
    values, offsets = Ragged.from_arrow(ids)
    return ragged_to_binary(Ragged(values.astype("<u4"), offsets))


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`. A null list yields empty bytes."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = codec.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = coalesce(col("ids"), array()).cast("array<int>").alias("ids")
    ids_df = encoded_docs.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _encode(batches: Batches, codec: BytePairCodec) -> Batches:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        )


def _has_lower_rank(ranks: np.ndarray, rank: int) -> np.ndarray:
    return (ranks != _SENTINEL) & (ranks < rank)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Sort and deduplicate positions, keeping every other pair in overlapping runs such as `aaaa`."""
    positions = np.sort(positions)
    if not (next_pos[positions[:-1]] >= positions[1:]).any():
        return positions
    positions = positions[np.append(True, positions[1:] != positions[:-1])]
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    indices = np.arange(len(positions))
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
