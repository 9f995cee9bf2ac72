"""Revenue breakdowns by time period, category, region and price tier.

Window functions run on aggregated rows, such as a category's monthly totals, never on single sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, when, zeroifnull

from tillroll.functions.money import (
    divide_cents_half_up,
    mean_amount,
    safe_divide,
    sum_cents,
    to_dollars,
)
from tillroll.operators.enrichment import TRANSACTION_SIZES
from tillroll.operators.summaries import aggregate_totals, with_totals


def compute_category_growth(sales: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, share of the monthly total, and MoM and YoY ratios.

    A ratio is null if the category had no revenue exactly one or twelve months earlier.
    """
    cents = col("cents")
    category_window = Window.partitionBy("category").orderBy(
        col("year") * 12 + col("month")
    )

    def growth_ratio(months_ago: int) -> Column:
        return safe_divide(
            cents,
            F.sum(cents).over(category_window.rangeBetween(-months_ago, -months_ago)),
        )

    monthly_totals = aggregate_totals(
        sales.dropna(subset="transaction_date"), "category", "year", "month"
    )
    return monthly_totals.select(
        "category",
        "year",
        "month",
        to_dollars(cents).alias("revenue"),
        safe_divide(
            cents, F.sum(cents).over(Window.partitionBy("year", "month"))
        ).alias("month_share"),
        growth_ratio(1).alias("ratio_to_last_month"),
        growth_ratio(12).alias("ratio_to_last_year"),
    )


def cube(
    sales: DataFrame,
    dimensions: Sequence[str] = ("category", "region", "payment_method"),
) -> DataFrame:
    """Compute totals for every subset of `dimensions`.

    `rollup_level` is the grouping ID: one bit is set per rolled-up dimension, with the first as the
    most significant bit. It distinguishes subtotals from groups whose value is actually null.
    """
    # Pre-aggregate at the finest grain so the cube expands groups rather than individual sales.
    base_totals = aggregate_totals(sales, *dimensions)
    subtotals = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("transactions").alias("total_transactions"),
        F.sum("units").alias("total_units_sold"),
        to_dollars(F.sum("cents")).alias("total_revenue"),
    )
    return subtotals.select("rollup_level", *subtotals.drop("rollup_level").columns)


def compute_tier_size_mix(sales: DataFrame) -> DataFrame:
    """Compute sale counts by size, revenue and category share for each category and price tier."""
    size_columns = {f"{size.lower()}_sales": size for size in TRANSACTION_SIZES.labels}
    tier_totals = sales.groupBy("category", "price_tier").agg(
        *(
            count_if(sales.transaction_size == size).alias(name)
            for name, size in size_columns.items()
        ),
        sum_cents().alias("cents"),
    )
    category_cents = F.sum("cents").over(Window.partitionBy("category"))
    return tier_totals.select(
        "category",
        "price_tier",
        *size_columns,
        to_dollars(col("cents")).alias("revenue"),
        safe_divide(col("cents"), category_cents).alias("category_share"),
    )


def compute_weekday_revenue(sales: DataFrame) -> DataFrame:
    """Compute total and average daily revenue by region and weekday, ignoring days with no sales."""
    group_keys = ("region", "day_of_week", "day_name")
    daily_totals = aggregate_totals(
        sales.dropna(subset="transaction_date"), *group_keys, "transaction_date"
    )
    return daily_totals.groupBy(*group_keys).agg(
        count("*").alias("trading_days"),
        F.sum("sale_count").alias("sale_count"),
        to_dollars(F.sum("cents")).alias("revenue"),
        mean_amount(F.sum("cents"), count("*")).alias("avg_daily_revenue"),
    )


def compute_price_volume_bridge(
    sales: DataFrame, base_year: int, comparison_year: int
) -> DataFrame:
    """Decompose each category's revenue change into volume, price, new and lost product effects.

    For a product sold in both years, volume and price effects are separated by valuing the
    comparison year's units at the base year's mean price, rounded half-up to cents. The components
    reconcile to the cent.
    """

    def sum_for_year(year: int, column: str) -> Column:
        return F.sum(when(col("year") == year, col(column)))

    product_totals = (
        with_totals(sales.filter(col("year").isin(base_year, comparison_year)))
        .groupBy("category", "product_id")
        .agg(
            sum_for_year(base_year, "cents").alias("before"),
            sum_for_year(comparison_year, "cents").alias("after"),
            divide_cents_half_up(
                sum_for_year(base_year, "cents")
                * sum_for_year(comparison_year, "units"),
                sum_for_year(base_year, "units"),
            ).alias("at_old_prices"),
        )
    )
    cents_before, cents_after, cents_at_base_prices = map(
        col, ("before", "after", "at_old_prices")
    )
    components = {
        "revenue_before": cents_before,
        "volume_effect": cents_at_base_prices - cents_before,
        "price_effect": cents_after - cents_at_base_prices,
        "new_revenue": when(cents_before.isNull(), cents_after),
        "lost_revenue": when(cents_after.isNull(), cents_before),
        "revenue_after": cents_after,
    }
    agg_exprs = (
        to_dollars(zeroifnull(F.sum(cents))).alias(name)
        for name, cents in components.items()
    )
    return product_totals.groupBy("category").agg(*agg_exprs)
