"""Approximate aggregations for non-additive metrics, using mergeable sketches.

Each task shuffles one bounded-size sketch per group, regardless of how many values the group has.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillroll.sources.scratch import stage

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256

# Per-task memory budget for sketches, and the config key that limits how many stay in memory.
_SKETCH_MEMORY_BYTES = 128 * 2**20
_FALLBACK_THRESHOLD_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def estimate_distinct_customers(
    sales: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per category, by month and for the period `all`.

    The standard error is 1.04 / sqrt(2 ** precision_bits), 0.8% by default. The all-time estimate
    is the union of the monthly HyperLogLog sketches, so sales are aggregated only once. The
    monthly sketches are materialized eagerly.
    """
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision_bits)
    monthly_sketches = (
        sales.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("category", "year", "month")
        .agg(count("*").alias("sale_count"), sketch.alias("sketch"))
    )
    with _override_fallback_threshold(
        sales.sparkSession, _SKETCH_MEMORY_BYTES >> precision_bits
    ):
        monthly_sketches = stage(monthly_sketches)
    periods = array(format_string("%04d-%02d", "year", "month"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_amount_percentiles(sales: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile transaction amount per category.

    Each estimate is an observed amount with a relative rank error of at most about 1 / `accuracy`.
    """
    estimates = percentile_approx("total_amount", list(PERCENTILES.values()), accuracy)
    return sales.groupBy("category").agg(
        count("*").alias("sale_count"),
        *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def find_popular_products(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return products that make up at least `min_share` of all sales, with estimated counts.

    There are no false negatives, and products below `min_share / 2` are never reported. The error
    in each count is less than `min_share / 4` of the total number of sales.
    """
    # A frequent-items sketch has an error of at most 3.5 / max_items_tracked of the row count.
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        sales.dropna(subset="product_id")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("sale_count"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    # Group by a constant so that empty input yields no groups; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(top_k_expr).alias("leaders"), F.sum("sale_count").alias("sale_count")
    )
    return (
        merged.select(inline("leaders"), "sale_count")
        .filter(col("count") >= col("sale_count") * (0.75 * min_share))
        .select(col("item").alias("product_id"), col("count").alias("approx_purchases"))
    )


@contextmanager
def _override_fallback_threshold(spark: SparkSession, threshold: int) -> Iterator[None]:
    """Temporarily set the sort-based aggregation fallback threshold, unless it is already set.

    By default, a task that reaches 128 groups falls back to sorting the rest of its input split.
    """
    if spark.conf.get(_FALLBACK_THRESHOLD_KEY, None) is not None:
        yield
        return
    spark.conf.set(_FALLBACK_THRESHOLD_KEY, threshold)
    try:
        yield
    finally:
        spark.conf.unset(_FALLBACK_THRESHOLD_KEY)
