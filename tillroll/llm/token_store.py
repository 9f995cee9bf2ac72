"""Store a corpus's token ids in ORC files as a single sequence, ordered by ascending `doc_id`.

Each document is one row. Within a stripe, token ids are stored contiguously in one stream using
ORC's integer run-length encoding. Stripes are read in parallel, even within a file. Lookups by
`doc_id` prune stripes by their statistics, and row groups by the row index and its Bloom filters.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    Batches,
    Ragged,
    lengths_to_offsets,
    slice_text_batches,
    to_numpy,
)
from tillroll.llm.documents import select_id_and_text
from tillroll.llm.words import merge_pieces, split_before_spaces

_TOKEN_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_WORDS_PER_CALL = 64
# Larger slices have a lower proportion of distinct words.
_SLICE_BYTES = 20 * 2**20


class TextEncoder:
    """A Hugging Face tokenizer wrapper that does not add special tokens, truncate or pad.

    Special token strings are encoded as ordinary text. Plain byte-level tokenizers encode each
    distinct word in a batch only once, which yields the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._token_bytes is None:
            return self._encode(texts)
        vocabulary, codes = split_before_spaces(texts)
        ids = self._encode(merge_pieces(vocabulary, _WORDS_PER_CALL)).values
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        word_starts = lengths_to_offsets(pc.binary_length(vocabulary))
        return codes.expand(Ragged(ids, np.searchsorted(token_starts, word_starts)))

    def _encode(self, texts: pa.Array) -> Ragged:
        # Encode one text per call so that the library uses only this Spark task's core.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_arrays = [
            np.array(encode([text])[0].ids, np.int32) for text in to_numpy(texts)
        ]
        return Ragged.from_arrow(pa.array(id_arrays, pa.list_(pa.int32())))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class TokenStore:
    """A directory with one ORC file per shard in `tokens` and shard start offsets in `shards`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        stripe_bytes: int = 32 * 2**20,
        index_stride: int = 1000,
    ) -> None:
        """Tokenize each full text with a local tokenizer file, append `end_id` and write the ids.

        Null or empty text is stored as just `end_id`. Null document ids sort last. Rows with
        duplicate ids are all stored, ordered by text hash. The store must not already exist.
        """
        encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

        def encode(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"])
                ids_with_eos = Ragged(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "offset": tokens_written + ids_with_eos.bounds[:-1],
                        "n_tokens": ids_with_eos.lengths(),
                        "ids": ids_with_eos.to_arrow(),
                    }
                )
                tokens_written += len(ids_with_eos.values)

        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        sorted_df = (
            select_id_and_text(docs_df)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        tokens_df = sorted_df.mapInArrow(encode, _TOKEN_SCHEMA).withColumn(
            "shard", spark_partition_id()
        )
        orc_options = {
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": index_stride,
            "orc.row.index.stride": index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        tokens_df.write.options(**orc_options).orc(
            f"{self.path}/tokens", compression="zstd"
        )

        # The unpartitioned window has only one row per file.
        # The store is not readable until the `shards` table is written.
        sizes_df = self._rows().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        sizes_df.select("shard", start.alias("shard_start")).write.orc(
            f"{self.path}/shards"
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids`, optionally filtered to `doc_ids`.

        `start` is the document's global token offset; `n_tokens` includes the EOS token.
        """
        tokens_df = self._rows()
        if doc_ids is not None:
            tokens_df = tokens_df.filter(col("doc_id").isin(*doc_ids))
        # Safe to broadcast: one row per file is less than the metadata Spark needs for the scan.
        shards_df = self.spark.read.schema("shard int, shard_start long").orc(
            f"{self.path}/shards"
        )
        start = (col("shard_start") + col("offset")).alias("start")
        return tokens_df.join(broadcast(shards_df), "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_TOKEN_SCHEMA}, shard int").orc(
            f"{self.path}/tokens"
        )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if words cannot be encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
        or "merges" not in model
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths
