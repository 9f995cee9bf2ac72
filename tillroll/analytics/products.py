"""Product analytics: revenue rankings, ABC classification and price outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, isnotnull, lit, when

from tillroll.functions.money import safe_divide, to_dollars
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import top_per_group, with_running_totals
from tillroll.operators.summaries import aggregate_totals
from tillroll.sources.scratch import stage

# Doubles within this relative tolerance may compare differently from the decimals they represent.
_FLOAT_TOLERANCE = 1e-12


def get_top_products_by_region_and_month(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each region and month."""
    group_keys = ["region", "year", "month"]
    totals = aggregate_totals(
        sales.dropna(subset=["product_id", "year"]), *group_keys, "product_id"
    )
    return top_per_group(totals, group_keys, _get_revenue_sort_keys(), top_n).select(
        *group_keys,
        "position",
        "product_id",
        "units",
        to_dollars(col("cents")).alias("revenue")
    )


def assign_abc_classes(
    sales: DataFrame, a_cutoff_pct: int = 80, b_cutoff_pct: int = 95
) -> DataFrame:
    """Rank products by revenue and classify them by the cumulative share of those ranked higher.

    A product is class A if that share is below `a_cutoff_pct` percent of total revenue, B if it
    is below `b_cutoff_pct` percent, and C otherwise.
    """
    product_totals = aggregate_totals(sales.dropna(subset="product_id"), "product_id")
    ranked = with_running_totals(
        product_totals.select("product_id", "cents"),
        keys=[],
        order=_get_revenue_sort_keys(),
        sums={"products": lit(1), "cents": col("cents")},
    )
    preceding_cents = col("cents_before")
    total_cents = col("cents_overall")
    abc_class = (
        when(preceding_cents * 100 < total_cents * a_cutoff_pct, "A")
        .when(preceding_cents * 100 < total_cents * b_cutoff_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        to_dollars(col("cents")).alias("revenue"),
        (col("products_before") + 1).alias("position"),
        safe_divide(preceding_cents + col("cents"), total_cents).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's sale count and exact lower median price from its price histogram."""
    histogram = sales.groupBy("product_id", "unit_price").count()
    ranked = with_running_totals(
        histogram, ["product_id"], [asc("unit_price")], {"sales": col("count")}
    )
    preceding_count = col("sales_before")
    total_count = col("sales_overall")
    is_median = (preceding_count * 2 < total_count) & (
        (preceding_count + col("count")) * 2 >= total_count
    )
    return ranked.filter(is_median).select(
        "product_id",
        col("unit_price").alias("median_price"),
        total_count.alias("sale_count"),
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 10, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than `factor` times above or below their product's median price.

    Free items and products with fewer than `min_sales` priced sales are excluded.
    """
    has_price = isnotnull("product_id") & (col("unit_price") > 0)
    priced_sales = stage(
        sales.filter(has_price).select("transaction_id", "product_id", "unit_price")
    )
    medians = stage(
        compute_median_prices(priced_sales).filter(col("sale_count") >= min_sales)
    )
    price = col("unit_price")
    median = col("median_price")
    too_high = _exceeds_by_factor(price, median, factor)
    too_low = _exceeds_by_factor(median, price, factor)
    return (
        salted_join(
            priced_sales,
            medians,
            ["product_id"],
            "sale_count",
            spread_by=["transaction_id"],
        )
        .select(*priced_sales.columns, "median_price")
        .withColumn("direction", when(too_high, "high").when(too_low, "low"))
        .filter(isnotnull("direction"))
    )


def _get_revenue_sort_keys() -> list[Column]:
    return [desc("cents"), asc("product_id")]


def _exceeds_by_factor(price: Column, base: Column, factor: int) -> Column:
    """Check whether `price > base * factor`, comparing as decimals only for near-equal values."""
    decimal_type = "decimal(34,18)"
    is_close = F.abs(price - base * factor) <= price * _FLOAT_TOLERANCE
    exceeds_as_decimal = (
        price.try_cast(decimal_type) > base.try_cast(decimal_type) * factor
    )
    return coalesce(when(is_close, exceeds_as_decimal), price > base * factor)
