"""A Bloom filter that splits rows by key without a shuffle, so only matches need shuffling."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillroll.sources.scratch import stage

_WORDS = 2**20

# Offsets of the three bit indexes within a key's hash. The lowest bits select the word.
_BIT_OFFSETS = (40, 46, 52)

# Arrow batches aggregated at a time before the shuffle, and rows per bucket after it.
_GATHERED_BATCHES = 25
_BUCKET_ROWS = 500_000


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over the column `key` that treats null as a regular value.

    It is stored as at most a million 64-bit words, so it can always be broadcast. There are no
    false negatives. The false positive rate is about 1% for four million keys and 50% for 35
    million. Rows with the same key always get the same result.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, more_than: int = 0, size: int | None = None
    ) -> Self:
        """Eagerly build a filter of the keys whose count in `rows` exceeds `more_than`.

        Pass the row count as `size` to avoid an extra scan.
        """
        hashes = rows.select(xxhash64(key).alias("hash"))
        key_hash = col("hash")
        if more_than:
            hashes = _count_hashes(hashes, size or rows.count()).filter(
                col("count") > more_than
            )
        words = hashes.groupBy(_word(key_hash).alias("_word"))
        return cls(key, stage(words.agg(bit_or(_bits(key_hash)).alias("_bits"))))

    def is_empty(self) -> bool:
        """Return whether the filter contains no keys."""
        return self.words.isEmpty()

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(rows, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of `matching`: rows whose key is definitely not in the filter."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(self.key)
        has_bits = col("_bits").bitwiseOR(_bits(key_hash)) == col("_bits")
        return rows.join(
            broadcast(self.words), (_word(key_hash) == col("_word")) & has_bits, how
        )


def _count_hashes(hashes: DataFrame, size: int) -> DataFrame:
    """Return the `count` of each distinct `hash` across `size` rows, using bounded memory.

    A plain `groupBy` holds all distinct hashes of an input split in memory. Instead, pre-aggregate
    a few batches at a time, which still collapses hot keys, and shuffle arrays into small buckets.
    """
    num_buckets = max(1, math.ceil(size / _BUCKET_ROWS))

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _GATHERED_BATCHES):
            by_hash = pa.Table.from_batches(chunk).group_by(
                ["bucket", "hash"], use_threads=False
            )
            counts = by_hash.aggregate([([], "count_all")]).group_by(
                "bucket", use_threads=False
            )
            bucket_arrays = counts.aggregate([("hash", "list"), ("count_all", "list")])
            yield from bucket_arrays.rename_columns(
                ["bucket", "hash", "count"]
            ).to_batches()

    return (
        hashes.withColumn("bucket", pmod("hash", lit(num_buckets)).cast("int"))
        .mapInArrow(
            pre_aggregate, "bucket int, hash array<bigint>, count array<bigint>"
        )
        .repartitionById(num_buckets, "bucket")
        .select("bucket", inline(arrays_zip("hash", "count")))
        .groupBy("bucket", "hash")
        .agg(F.sum("count").alias("count"))
        .drop("bucket")
    )


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_WORDS - 1)


def _bits(key_hash: Column) -> Column:
    indexes = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), index) for index in indexes
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
