"""Repeat-purchase propensity scoring with logistic regression on customer history.

The model is trained only on historical data: customer snapshots at earlier cutoffs whose outcomes
are already known. One snapshot is taken a year before the cutoff to capture the seasonality of the
prediction window.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillroll.analytics.customers import filter_identified_sales
from tillroll.sources.scratch import stage

_DAYS_PER_YEAR = 365
_LOOKBACK_WINDOWS_DAYS = (90, 180, 365)


def score_repeat_purchase(
    sales_df: DataFrame, cutoff: date, horizon_days: int = 92
) -> DataFrame:
    """Predict the `probability` that each customer known at `cutoff` buys within `horizon_days`.

    The returned `bought_again` is the actual outcome, as far as `sales_df` covers the horizon.
    It is never used for training.
    """
    snapshots_df = stage(_build_snapshots(sales_df, cutoff, horizon_days)).withColumn(
        "features", _build_feature_vector()
    )
    train_df = snapshots_df.filter(col("days_back") > 0).select(
        "features", col("bought_again").cast("double").alias("label")
    )
    current_df = snapshots_df.filter(col("days_back") == 0)
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < row_count:
        # Iteratively reweighted least squares needs a few passes; gradient methods need dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        scored_df = regression.fit(train_df).transform(current_df)
    else:
        scored_df = current_df.withColumn(
            "prediction", lit((positive_count + 1) / (row_count + 2))
        )
    probability = F.round("prediction", 6).alias("probability")
    return scored_df.select("customer_id", "bought_again", probability)


def _build_snapshots(sales_df: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build point-in-time customer features and labels at the cutoff and `days_back` before it."""
    snapshot_offsets = sorted(
        {0, horizon_days, 2 * horizon_days, max(_DAYS_PER_YEAR, horizon_days)}
    )
    visits_df = (
        filter_identified_sales(sales_df)
        .select("customer_id", "transaction_date")
        .distinct()
    )
    visit_age = datediff(lit(cutoff), "transaction_date") - col("days_back")
    past_visit_age = when(visit_age >= 0, visit_age)
    return (
        visits_df.withColumn("days_back", explode(lit(snapshot_offsets)))
        .groupBy("customer_id", "days_back")
        .agg(
            F.min(past_visit_age).alias("recency"),
            F.max(past_visit_age).alias("tenure"),
            count(past_visit_age).alias("visits"),
            *(
                count_if(past_visit_age < days).alias(f"visits_{days}")
                for days in _LOOKBACK_WINDOWS_DAYS
            ),
            bool_or(visit_age.between(-horizon_days, -1)).alias("bought_again"),
        )
        .filter(col("visits") > 0)
    )


def _build_feature_vector() -> Column:
    # Add 30 days to the active period so that a single visit does not inflate the daily rate.
    daily_rate = col("visits") / (col("tenure") - col("recency") + 30)
    missed_visits = daily_rate * col("recency")
    count_columns = [
        "recency",
        "tenure",
        "visits",
        *(f"visits_{days}" for days in _LOOKBACK_WINDOWS_DAYS),
    ]
    same_season = (col("days_back") % _DAYS_PER_YEAR == 0).cast("double")
    return array_to_vector(
        array(*map(log1p, [*count_columns, missed_visits]), same_season)
    )
