"""Store-level analytics: rolling revenue and regional rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, unix_date, year

from tillroll.functions.money import safe_divide, to_dollars
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.summaries import aggregate_totals
from tillroll.sources.scratch import stage


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per store with rolling 7-day, 28-day and year-to-date totals.

    Sales are pre-aggregated by day, so each window partition has at most one row per date.
    """
    date_col = col("transaction_date")
    store_window = Window.partitionBy("store_id").orderBy(unix_date(date_col))
    ytd_window = Window.partitionBy("store_id", year(date_col)).orderBy(date_col)

    def rolling_revenue(days: int) -> Column:
        return to_dollars(F.sum("cents").over(store_window.rangeBetween(1 - days, 0)))

    group_keys = ["store_id", "transaction_date"]
    return aggregate_totals(sales.dropna(subset=group_keys), *group_keys).select(
        *group_keys,
        to_dollars(col("cents")).alias("daily_revenue"),
        rolling_revenue(7).alias("revenue_7d"),
        rolling_revenue(28).alias("revenue_28d"),
        to_dollars(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    )


def rank_stores_in_region(sales: DataFrame) -> DataFrame:
    """Compute each store's revenue rank and share within its region. Ties get the same rank."""
    # Wrapping the join key in a struct makes the join null-safe for region.
    join_key = struct("region", "cents").alias("level")
    totals = aggregate_totals(sales.dropna(subset="store_id"), "region", "store_id")
    stores = stage(totals.select("store_id", join_key))
    running_totals = with_running_totals(
        stores.groupBy("level").count().select("*", "level.*"),
        keys=["region"],
        order=[desc("cents")],
        sums={"stores": col("count"), "cents": col("cents") * col("count")},
    )
    return salted_join(
        stores, stage(running_totals), ["level"], "count", spread_by=["store_id"]
    ).select(
        "region",
        "store_id",
        to_dollars(col("cents")).alias("revenue"),
        (col("stores_before") + 1).alias("region_rank"),
        safe_divide(col("cents"), col("cents_overall")).alias("region_share"),
    )
