"""Customer analytics: RFM scores, cohort retention and purchase history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    trunc,
    when,
)

from tillroll.functions.dates import to_month_index
from tillroll.functions.money import CENTS_TYPE, to_cents, to_dollars
from tillroll.functions.rows import explode_structs, build_asc_sort_keys, build_struct
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.summaries import aggregate_totals
from tillroll.schema import WALK_IN_CUSTOMER
from tillroll.sources.scratch import stage

RFM_LEVELS = 5


def filter_identified_sales(
    sales: DataFrame, walk_in_id: str = WALK_IN_CUSTOMER
) -> DataFrame:
    """Keep sales with a date and customer ID, except the walk-in account that many people share."""
    return sales.filter(
        isnotnull("transaction_date") & (col("customer_id") != walk_in_id)
    )


def compute_rfm_values(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each identified customer's recency in days, purchase count and spend at `as_of`."""
    sales_to_date = filter_identified_sales(sales).filter(
        col("transaction_date") <= as_of
    )
    return aggregate_totals(sales_to_date, "customer_id").select(
        "customer_id",
        datediff(lit(as_of), "last_date").alias("recency_days"),
        col("sale_count").alias("purchases"),
        to_dollars(col("cents")).alias("spent"),
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Add a quintile score from 1 to 5 for each metric returned by `compute_rfm_values`.

    Scores are based on the exact share of customers with a worse value, so ties get the same
    score. Only the few score thresholds are collected to the driver; customers are then scored
    without a join.
    """
    customers = stage(compute_rfm_values(sales, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchases"),
        "m_score": to_cents(col("spent")),
    }
    unpivot_expr = explode_structs(
        build_struct(name=name, merit=metrics[name].cast(CENTS_TYPE))
        for name in metrics
    )
    histogram = customers.select(unpivot_expr).groupBy("name", "merit").count()
    ranked = with_running_totals(
        histogram, ["name"], [asc("merit")], {"peers": col("count")}
    )
    level = expr(f"cast(1 + {RFM_LEVELS} * peers_before div peers_overall as int)")
    thresholds = ranked.groupBy("name", level.alias("level")).agg(
        F.min("merit").alias("merit")
    )
    threshold_rows = thresholds.collect()

    def build_score_column(name: str) -> Column:
        metric_thresholds = (row for row in threshold_rows if row.name == name)
        levels_reached = [
            when(metrics[name] >= row.merit, row.level) for row in metric_thresholds
        ]
        return array_max(array(lit(1), *levels_reached))

    return customers.withColumns({name: build_score_column(name) for name in metrics})


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    In both windows, each partition has at most one row per calendar month.
    """
    sale_month = trunc("transaction_date", "month").alias("sale_month")
    monthly_activity = aggregate_totals(
        filter_identified_sales(sales), "customer_id", sale_month
    ).withColumn(
        "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = to_month_index(col("sale_month")) - to_month_index(col("cohort_month"))
    cohort_totals = monthly_activity.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        to_dollars(F.sum("cents")).alias("revenue"),
    )
    # The maximum equals the cohort size because every member is active in the first month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def build_purchase_history(sales: DataFrame) -> DataFrame:
    """Number each customer's dated sales and add days since the previous sale and running spend.

    The walk-in account is included; its history is split across as many partitions as needed.
    """
    columns = ["transaction_id", "customer_id", "transaction_date", "total_amount"]
    cents = to_cents(col("total_amount"))
    history = with_running_totals(
        sales.dropna(subset=["customer_id", "transaction_date"]).select(*columns),
        keys=["customer_id"],
        order=build_asc_sort_keys(["transaction_date", "transaction_id"]),
        sums={"purchases": lit(1), "cents": cents},
        maxima={"date": col("transaction_date")},
    )
    return history.select(
        *columns,
        (col("purchases_before") + 1).alias("purchase_no"),
        datediff("transaction_date", "date_before").alias("days_since_previous"),
        to_dollars(col("cents_before") + cents).alias("running_spent"),
    )
