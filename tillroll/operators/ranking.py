"""Skew-resistant ranking and running totals for groups of any size.

A plain window sends each group to one task, causing stragglers on a placeholder ID, a walk-in
account or a global customer ranking. These operators give the same results with bounded task sizes.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillroll.operators.joins import join_null_safe
from tillroll.operators.key_filter import KeyBloomFilter
from tillroll.sources.scratch import stage

# Number of rows a single task can sort, using about 100 MB for sales records.
SMALL_TABLE_ROWS = 400_000

# Target rows per partition when computing running totals.
_SLICE_ROWS = 250_000


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    position_column: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `position_column`.

    For limits of up to 1000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(position_column, row_number).filter(
        col(position_column) <= limit
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_position").drop("_position")


def first_per_key(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Deduplicate by `key`. Like `first_per_group`, but optimized for mostly unique keys.

    For large tables, only potential duplicates are shuffled and sorted, and this runs eagerly.
    `rows` is scanned several times, so it must be deterministic.
    """
    row_count = rows.count()
    if row_count <= SMALL_TABLE_ROWS:
        return first_per_group(rows, [key], order)
    duplicate_keys = KeyBloomFilter.of(rows, key, more_than=1, size=row_count)
    candidates = duplicate_keys.matching(rows).withColumn(
        "_source", spark_partition_id()
    )
    # Each task sorts all its rows to deduplicate, and a split may hold millions of duplicates.
    rebalanced = candidates.hint("rebalance", key, "_source").drop("_source")
    return duplicate_keys.others(rows).unionByName(
        stage(first_per_group(rebalanced, [key], order))
    )


def mark_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    flag_column: str = "is_first",
) -> DataFrame:
    """Add `flag_column`, which is true only for the first row of each group.

    Rows are ranked within their input partition first. Only each partition's first row is then
    ranked across the group in a single task.
    """

    def is_first_in(subgroup: Column) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*keys, subgroup).orderBy(*order))
            == 1
        )

    partition_id = col("_source")
    return (
        rows.withColumn("_source", spark_partition_id())
        .withColumn(flag_column, is_first_in(partition_id))
        .withColumn(
            flag_column,
            col(flag_column) & is_first_in(when(~col(flag_column), partition_id)),
        )
        .drop("_source")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group.

    Each entry of `sums` adds `<name>_before` (0 for the first row) and `<name>_overall`, the sum
    over the whole group. Each entry of `maxima` adds `<name>_before` (null for the first row).
    `order` must have no ties within a group. If `keys` is empty, all rows form one group.

    Rows are range-partitioned into even slices, whose count grows with the table, and aggregated
    per slice. Groups that span slices are then offset by the totals of their other slices.
    """
    maxima = maxima or {}
    num_slices = math.ceil(rows.count() / _SLICE_ROWS)
    if num_slices > 1:
        range_partitioned = rows.repartitionByRange(num_slices, *keys, *order)
    else:
        range_partitioned = rows.repartitionByRange(*keys, *order)
    # Range bounds are sampled, so materialize the slices to keep them consistent for both readers.
    sliced = stage(range_partitioned.withColumn("_slice", spark_partition_id()))
    # Hash partitioning could send several slices of a large group to the same task.
    repartitioned = (
        sliced.repartitionById(num_slices, "_slice") if num_slices > 1 else sliced
    )
    slice_window = Window.partitionBy("_slice", *keys)
    preceding_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def add_carryover(local_sum: Column, carryover_column: str) -> Column:
        return coalesce(local_sum, lit(0)) + coalesce(carryover_column, lit(0))

    totals = {}
    for name, value in sums.items():
        totals[f"{name}_before"] = add_carryover(
            F.sum(value).over(preceding_window), f"_{name}_earlier"
        )
        totals[f"{name}_overall"] = add_carryover(
            F.sum(value).over(slice_window), f"_{name}_elsewhere"
        )
    for name, value in maxima.items():
        totals[f"{name}_before"] = greatest(
            F.max(value).over(preceding_window), f"_{name}_earlier"
        )

    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    carryover = broadcast(_compute_carryover_totals(sliced, keys, sums, maxima))
    joined = join_null_safe(repartitioned, carryover, ["_slice", *keys], "left")
    return joined.select(
        *rows.columns, *(value.alias(name) for name, value in totals.items())
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    position_column: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, as a bigint in `position_column`."""
    counted = with_running_totals(rows, keys, order, {"rows": lit(1)})
    return counted.select(
        (col("rows_before") + 1).alias(position_column), *rows.columns
    )


def _compute_carryover_totals(
    sliced: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate the preceding and all other slices."""
    slice_totals = sliced.groupBy("_slice", *keys).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in sums.items()),
        *(F.max(value).alias(f"_{name}") for name, value in maxima.items()),
    )
    # These windows contain one row per slice, regardless of group size.
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = {"_slices": count("*").over(group_window)}
    for name in sums:
        carryover[f"_{name}_earlier"] = F.sum(f"_{name}").over(preceding_window)
        carryover[f"_{name}_elsewhere"] = F.sum(f"_{name}").over(
            group_window
        ) - zeroifnull(f"_{name}")
    for name in maxima:
        carryover[f"_{name}_earlier"] = F.max(f"_{name}").over(preceding_window)
    return slice_totals.withColumns(carryover).filter(col("_slices") > 1)
