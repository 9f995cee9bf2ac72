"""Top-down forecasting of daily revenue per store.

Daily sales for a single store are too noisy to estimate seasonality, and a few mispriced sales
can distort mean revenue. The forecast is therefore the product of three more stable factors:

    chain-wide daily sale count  x  typical sale value  x  the store's usual revenue share

The chain-wide count is modelled from its recent level, day-of-week effects and yearly seasonality.
Typical sale values are medians across weeks. All history up to the cutoff is used, with recent days
weighted more heavily. Only chain-wide daily totals are collected to the driver, so the collected
data is bounded by the number of days.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    date_add,
    datediff,
    flatten,
    isnotnull,
    lit,
    map_from_entries,
    median,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.functions.money import to_dollars
from tillroll.operators.summaries import aggregate_totals
from tillroll.sources.scratch import stage

# Durations in days. All are whole weeks to keep weekdays aligned.
_DAYS_PER_WEEK = 7
_SEASONAL_PERIOD_DAYS = 52 * _DAYS_PER_WEEK
_LEVEL_WINDOW_DAYS = 4 * _DAYS_PER_WEEK
_SHARE_HALF_LIFE = 4 * _DAYS_PER_WEEK
_CHAIN_HALF_LIFE = 26 * _DAYS_PER_WEEK

_WEEKS_PER_YEAR = 365.2425 / _DAYS_PER_WEEK


def forecast_store_revenue(
    sales_df: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily store revenue for `horizon_days` after `cutoff`, from sales up to `cutoff`.

    Stores with no sales by the cutoff are excluded. Alongside `forecast_revenue`, the result has
    `actual_revenue` (0 on days without sales) and `naive_revenue`, a seasonal naive baseline that
    repeats the last week of history.
    """
    if not 1 <= horizon_days <= _SEASONAL_PERIOD_DAYS - _DAYS_PER_WEEK:
        raise ValueError(
            f"The forecast can reach from 1 to {_SEASONAL_PERIOD_DAYS - _DAYS_PER_WEEK} days ahead"
        )
    daily_sales_df = stage(_aggregate_daily_store_sales(sales_df, cutoff, horizon_days))
    chain_revenue = forecast_chain_revenue(
        *_collect_chain_history(daily_sales_df), horizon_days
    )
    profiles_df = _build_store_profiles(daily_sales_df)
    store_share = zeroifnull(
        try_divide("scale", profiles_df.agg(F.sum("scale")).scalar())
    )

    def lookup_revenue(day_offset: Column) -> Column:
        return zeroifnull(try_element_at("revenue_by_day", day_offset))

    step = col("ahead")
    chain_forecast = posexplode(lit(chain_revenue.tolist())).alias(
        "ahead", "chain_revenue"
    )
    return profiles_df.select("*", chain_forecast).select(
        "store_id",
        date_add(lit(cutoff), step + 1).alias("forecast_date"),
        lookup_revenue(step + 1).alias("actual_revenue"),
        lookup_revenue(step % _DAYS_PER_WEEK + 1 - _DAYS_PER_WEEK).alias(
            "naive_revenue"
        ),
        F.round(col("chain_revenue") * store_share, 2).alias("forecast_revenue"),
    )


def forecast_chain_revenue(
    sale_counts: np.ndarray, revenue: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Forecast chain-wide daily revenue from history arrays of shape (weeks, 7).

    Weeks without sales are treated as closures, that is, as missing data rather than zero demand.
    """
    has_sales = sale_counts.any(axis=1)
    if not has_sales.any():
        return np.zeros(horizon_days)
    active_weeks = np.flatnonzero(has_sales)
    weights = 0.5 ** (
        (active_weeks[-1] - active_weeks) * _DAYS_PER_WEEK / _CHAIN_HALF_LIFE
    )
    avg_sale_values = revenue[has_sales].sum(axis=1) / sale_counts[has_sales].sum(
        axis=1
    )
    sale_value = np.quantile(
        avg_sale_values, 0.5, weights=weights, method="inverted_cdf"
    )
    weekday_counts = weights @ sale_counts[has_sales]
    daily_counts = np.where(has_sales[:, None], sale_counts, np.nan).ravel()
    level = _nanmean_or_zero(daily_counts[-_LEVEL_WINDOW_DAYS:])
    weekday_factors = np.resize(weekday_counts / weekday_counts.mean(), horizon_days)
    return (
        level
        * _compute_seasonal_factors(daily_counts, horizon_days)
        * weekday_factors
        * sale_value
    )


def _aggregate_daily_store_sales(
    sales_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate sale count and revenue by store and `day`, the offset in days from the cutoff."""
    day_offset = datediff("transaction_date", lit(cutoff))
    filtered_df = sales_df.filter(isnotnull("store_id") & (day_offset <= horizon_days))
    return aggregate_totals(filtered_df, "store_id", day_offset.alias("day")).select(
        "store_id", "day", "sale_count", to_dollars(col("cents")).alias("revenue")
    )


def _build_store_profiles(daily_sales_df: DataFrame) -> DataFrame:
    """Compute each store's `scale` and its daily revenue around the cutoff.

    `scale` is the recency-weighted sale count multiplied by the typical sale value.
    """
    day_offset = col("day")

    def sum_through_cutoff(value: Column) -> Column:
        return F.sum(when(day_offset <= 0, value))

    weekly_df = daily_sales_df.groupBy(
        "store_id", ceil(day_offset / _DAYS_PER_WEEK).alias("week")
    ).agg(
        sum_through_cutoff(
            col("sale_count") * F.pow(2.0, day_offset / _SHARE_HALF_LIFE)
        ).alias("weight"),
        (
            sum_through_cutoff(col("revenue")) / sum_through_cutoff(col("sale_count"))
        ).alias("sale_value"),
        collect_list(
            when(day_offset > -_DAYS_PER_WEEK, struct("day", "revenue"))
        ).alias("shown"),
    )
    # Aggregation state is bounded: one median input per week and one map entry per retained day.
    profiles_df = weekly_df.groupBy("store_id").agg(
        (F.sum("weight") * median("sale_value")).alias("scale"),
        map_from_entries(flatten(collect_list("shown"))).alias("revenue_by_day"),
        F.min("week").alias("first_week"),
    )
    return profiles_df.filter(col("first_week") <= 0)


def _collect_chain_history(daily_sales_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect chain-wide sale counts and revenue as (weeks, 7) arrays ending at the cutoff."""
    totals_df = (
        daily_sales_df.filter(col("day") <= 0)
        .groupBy("day")
        .sum("sale_count", "revenue")
    )
    day_offsets, *metrics = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    history = np.zeros(
        (2, (-day_offsets.min(initial=0) // _DAYS_PER_WEEK + 1) * _DAYS_PER_WEEK)
    )
    history[:, day_offsets - 1] = metrics
    return tuple(history.reshape(2, -1, _DAYS_PER_WEEK))


def _compute_seasonal_factors(
    daily_counts: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Estimate each forecast day's ratio to the pre-cutoff sales level from prior years.

    Only years with sales in both periods contribute. The factor is 1 if there are none.
    """
    years = np.arange(1, len(daily_counts) // _SEASONAL_PERIOD_DAYS + 1)
    lag_days = np.round(years * _WEEKS_PER_YEAR).astype(int) * _DAYS_PER_WEEK
    padded = np.concatenate(
        [np.full(lag_days.max(initial=0) + _LEVEL_WINDOW_DAYS, np.nan), daily_counts]
    )
    prior_cutoffs = (len(padded) - lag_days)[:, None]
    mean_before = _nanmean_or_zero(
        padded[prior_cutoffs + np.arange(-_LEVEL_WINDOW_DAYS, 0)]
    )[:, None]
    window_offsets = (
        np.arange(horizon_days)[:, None]
        + np.arange(_DAYS_PER_WEEK)
        - _DAYS_PER_WEEK // 2
    )
    mean_after = _nanmean_or_zero(padded[prior_cutoffs[:, None] + window_offsets])
    weights = ((mean_before > 0) & (mean_after > 0)) * 0.5 ** (
        lag_days[:, None] / _CHAIN_HALF_LIFE
    )
    baseline = (weights * mean_before).sum(axis=0)
    observed = (weights * mean_after).sum(axis=0)
    return np.divide(observed, baseline, out=np.ones(horizon_days), where=baseline > 0)


def _nanmean_or_zero(values: np.ndarray) -> np.ndarray:
    """Return the mean along the last axis, ignoring NaN, or 0 if no values remain."""
    return np.nansum(values, axis=-1) / np.maximum(np.isfinite(values).sum(axis=-1), 1)
