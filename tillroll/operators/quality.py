"""Data quality checks on raw sales. Failures are reported as rows, never raised."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    datediff,
    element_at,
    greatest,
    isnull,
    lit,
    trim,
    when,
)

from tillroll.functions.dates import (
    ISO_DATE,
    is_invalid_date,
    strict_date,
    to_utc_date,
    truncate_to_utc_hour,
)
from tillroll.functions.rows import explode_structs, build_struct
from tillroll.operators.cleaning import is_valid
from tillroll.schema import SALE_COLUMNS

MIN_RECORDS = "min_records"
NULL_PERCENTAGE = "null_percentage"
DATE_FORMAT = "date_format"
CHECKS = (MIN_RECORDS, NULL_PERCENTAGE, DATE_FORMAT)

# The regions in which the chain has stores.
ALLOWED_REGIONS = ("North", "South", "East", "West")


@dataclass(frozen=True)
class QualityThresholds:
    """Data quality thresholds and the expected date format for raw sales."""

    min_records: int = 10
    max_null_percentage: float = 5
    date_format: str = ISO_DATE


def run_checks(
    raw: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    checks: Collection[str] = CHECKS,
) -> DataFrame:
    """Return the observed value, threshold and pass/fail status for each check and column.

    All checks run in a single scan that reads only the columns required by `checks`.
    """

    def build_result(
        check: str, column: str | None, observed: Column, threshold: float
    ) -> Column:
        return build_struct(
            check_name=check,
            column_name=lit(column).cast("string"),
            observed=observed.cast("double"),
            threshold=float(threshold),
            passed=(
                observed >= threshold if check == MIN_RECORDS else observed <= threshold
            ),
        )

    results = []
    if MIN_RECORDS in checks:
        results.append(
            build_result(MIN_RECORDS, None, col("row_count"), thresholds.min_records)
        )
    if NULL_PERCENTAGE in checks:
        for index, name in enumerate(SALE_COLUMNS):
            observed = _percentage(col("nulls")[index])
            results.append(
                build_result(
                    NULL_PERCENTAGE, name, observed, thresholds.max_null_percentage
                )
            )
    if DATE_FORMAT in checks:
        results.append(
            build_result(DATE_FORMAT, "transaction_date", col("bad_dates"), 0)
        )
    return raw.agg(*_build_metric_columns(thresholds)).select(explode_structs(results))


def run_checks_per_delivery(
    feed: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    batch_column: str = "batch_id",
) -> DataFrame:
    """Check each batch against the thresholds and report its column with the most nulls."""
    max_nulls = array_max("nulls")
    position = array_position("nulls", max_nulls).cast("int")
    worst_column = when(max_nulls > 0, element_at(lit(list(SALE_COLUMNS)), position))
    passed = (
        (col("row_count") >= thresholds.min_records)
        & (_percentage(max_nulls) <= thresholds.max_null_percentage)
        & (col("bad_dates") == 0)
    )
    metrics = feed.groupBy(batch_column).agg(*_build_metric_columns(thresholds))
    return metrics.select(
        batch_column,
        "row_count",
        worst_column.alias("worst_column"),
        _percentage(max_nulls).alias("worst_null_percentage"),
        "bad_dates",
        passed.alias("passed"),
    )


def count_negative_values(
    raw: DataFrame, columns: Sequence[str] = ("quantity", "unit_price")
) -> DataFrame:
    """Count negative values per column. A column passes if it has none."""
    counts = raw.agg(*(count_if(col(name) < 0).alias(name) for name in columns))
    return counts.unpivot([], list(columns), "column_name", "negative_rows").withColumn(
        "passed", col("negative_rows") == 0
    )


def find_unexpected_values(
    raw: DataFrame, column: str = "region", allowed: Collection[str] = ALLOWED_REGIONS
) -> DataFrame:
    """Count rows per disallowed value, including null, and flag values that trimming fixes."""

    def is_allowed(value: Column) -> Column:
        return value.isNotNull() & value.isin(*allowed)

    return (
        raw.filter(~is_allowed(col(column)))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .withColumn("fixed_by_cleaning", is_allowed(trim(column)))
    )


def count_hourly_issues(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Count invalid and late-arriving rows per UTC hour received. Supports streaming DataFrames."""
    received_at = col("received_at")
    raw_date = col("transaction_date")
    has_null_key = (
        isnull("transaction_id") | isnull("customer_id") | isnull("product_id")
    )
    delay_days = datediff(to_utc_date(received_at), strict_date(raw_date))
    return feed.groupBy(truncate_to_utc_hour(received_at).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        count_if(has_null_key).alias("missing_keys"),
        count_if(is_invalid_date(raw_date)).alias("bad_dates"),
        count_if(~is_valid()).alias("invalid_amounts"),
        count_if(delay_days > late_after_days).alias("late_rows"),
    )


def _build_metric_columns(thresholds: QualityThresholds) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        array(*(count_if(isnull(name)) for name in SALE_COLUMNS)).alias("nulls"),
        count_if(
            is_invalid_date(col("transaction_date"), thresholds.date_format)
        ).alias("bad_dates"),
    ]


def _percentage(count: Column) -> Column:
    return count * 100.0 / greatest("row_count", lit(1))
