"""Join helpers for nullable keys, skewed keys and tables too large to broadcast."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Conservative estimate of the per-row overhead in a join's hash table.
_ROW_OVERHEAD_BYTES = 96


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(right_keys[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Scan a materialized DataFrame and return whether it is small enough to broadcast."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        # Broadcast joins are disabled for this session.
        return False
    values = concat_ws("", *(col(name).cast("string") for name in df.columns))
    estimated_bytes = df.agg(F.sum(octet_length(values) + _ROW_OVERHEAD_BYTES)).first()[
        0
    ]
    return (estimated_bytes or 0) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_column: str | None,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys to spread them across tasks.

    `lookup` must be materialized. Its `weight_column` must be constant per key and approximate the
    key's row count in `df`. If `lookup` is small enough, it is broadcast. Otherwise, each hot key
    gets salt buckets in proportion to its weight: its lookup rows are replicated to every bucket,
    and its rows in `df` are assigned to one by hashing the `spread_by` columns.

    Without a `weight_column`, key counts are computed from `df`, which must then be materialized
    too. This also salts hot keys that are missing from `lookup`.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)

    num_partitions = get_shuffle_partitions(df)
    weights = (
        lookup.select(*keys, weight_column).distinct()
        if weight_column
        else df.groupBy(*keys).count()
    )
    # Any key outside the top `num_partitions` has less than one partition's share of the rows.
    top_keys = (
        weights.toDF(*keys, "_weight")
        .orderBy(desc("_weight"), *keys)
        .limit(num_partitions)
    )
    total_weight = top_keys.agg(F.sum("_weight")).scalar()
    salts = top_keys.select(
        *keys, ceil(col("_weight") / total_weight * num_partitions).alias("_salts")
    )
    hot_keys = broadcast(salts.filter(col("_salts") > 1))

    salt_count = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), salt_count)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
