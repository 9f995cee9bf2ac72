"""Data quality checks on raw sales, individual feed deliveries and the published tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import constraints, quality
from tillroll.queries import summaries
from tillroll.queries.cleaning import ENRICHED_SALES_SQL, PARSED_DATE, enrich_sales
from tillroll.schema import SALE_COLUMNS
from tillroll.sources.scratch import stage_result
from tillroll.sources.tables import read_feed, read_raw_sales


def check_min_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw sales meet the minimum row count for publishing. Reads no columns."""
    return quality.run_checks(
        read_raw_sales(spark, data_dir), checks=[quality.MIN_RECORDS]
    )


MIN_RECORDS_CHECK_SQL = """
SELECT 'min_records' AS check_name, NULL::VARCHAR AS column_name, count(*)::DOUBLE AS observed,
    10::DOUBLE AS threshold, observed >= threshold AS passed
FROM raw_sales"""


def check_null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at most 5% of the values in each raw column are null."""
    return quality.run_checks(
        read_raw_sales(spark, data_dir), checks=[quality.NULL_PERCENTAGE]
    )


NULL_PERCENTAGE_CHECKS_SQL = " UNION ALL ".join(f"""
    SELECT 'null_percentage' AS check_name, '{name}' AS column_name,
        100 * (count(*) - count({name})) / greatest(count(*), 1) AS observed,
        5::DOUBLE AS threshold, observed <= threshold AS passed
    FROM raw_sales""" for name in SALE_COLUMNS)


def check_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every non-null raw date is a valid `yyyy-MM-dd` date."""
    return quality.run_checks(
        read_raw_sales(spark, data_dir), checks=[quality.DATE_FORMAT]
    )


DATE_FORMAT_CHECK_SQL = f"""
SELECT 'date_format' AS check_name, 'transaction_date' AS column_name,
    (count(transaction_date) - count({PARSED_DATE}))::DOUBLE AS observed, 0::DOUBLE AS threshold,
    observed = 0 AS passed
FROM raw_sales"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row count, null percentage and date format checks on raw sales in a single pass."""
    return quality.run_checks(read_raw_sales(spark, data_dir))


QUALITY_CHECKS_SQL = f"""
{MIN_RECORDS_CHECK_SQL}
UNION ALL {NULL_PERCENTAGE_CHECKS_SQL}
UNION ALL {DATE_FORMAT_CHECK_SQL}"""


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks per feed delivery so that failing deliveries can be blocked."""
    return quality.run_checks_per_delivery(read_feed(spark, data_dir))


_NULL_COUNTS = ", ".join(f"count(*) - count({name})" for name in SALE_COLUMNS)
DELIVERY_CHECKS_SQL = f"""
SELECT batch_id, row_count,
    CASE WHEN list_max(missing) > 0
        THEN {list(SALE_COLUMNS)}[list_position(missing, list_max(missing))] END AS worst_column,
    100 * list_max(missing) / row_count AS worst_null_percentage, bad_dates,
    row_count >= 10 AND worst_null_percentage <= 5 AND bad_dates = 0 AS passed
FROM (
    SELECT batch_id, count(*) AS row_count, [{_NULL_COUNTS}] AS missing,
        count(transaction_date) - count({PARSED_DATE}) AS bad_dates
    FROM sales_feed GROUP BY batch_id)"""


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative quantities and negative prices in the raw sales."""
    return quality.count_negative_values(read_raw_sales(spark, data_dir))


NEGATIVE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} < 0) AS negative_rows,
        negative_rows = 0 AS passed
    FROM raw_sales""" for name in ("quantity", "unit_price"))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw region values that are not in the allowed list, with their row counts."""
    return quality.find_unexpected_values(read_raw_sales(spark, data_dir))


UNEXPECTED_REGIONS_SQL = f"""
SELECT region, count(*) AS row_count,
    coalesce(trim(region, ' ') IN {quality.ALLOWED_REGIONS}, false) AS fixed_by_cleaning
FROM raw_sales WHERE region IS NULL OR region NOT IN {quality.ALLOWED_REGIONS} GROUP BY region"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, length and range constraint violations in the fact and summary tables."""
    return stage_result(
        spark, lambda: constraints.count_all_violations(enrich_sales(spark, data_dir))
    )


# For each serving table: its source query, required columns (primary key first), maximum string
# lengths, and exclusive upper bounds for monetary columns.
TABLE_RULES = {
    "sales_transactions": (
        ENRICHED_SALES_SQL,
        ["transaction_id", "customer_id", "product_id"],
        constraints.MAX_LENGTHS,
        {"unit_price": 1e8, "total_amount": 1e10},
    ),
    "agg_sales_by_category": (
        summaries.SALES_BY_CATEGORY_SQL,
        ["category"],
        {"category": 100},
        {"total_revenue": 1e13, "avg_transaction_value": 1e8, "avg_unit_price": 1e8},
    ),
    "agg_sales_by_region": (
        summaries.SALES_BY_REGION_SQL,
        ["region"],
        {"region": 50},
        {"total_revenue": 1e13, "avg_transaction_value": 1e8},
    ),
    "agg_sales_by_payment": (
        summaries.SALES_BY_PAYMENT_SQL,
        ["payment_method"],
        {"payment_method": 50},
        {"total_revenue": 1e13, "avg_transaction_value": 1e8},
    ),
    "agg_daily_sales": (
        summaries.DAILY_SALES_SQL,
        ["transaction_date"],
        {},
        {"daily_revenue": 1e13, "avg_transaction_value": 1e8},
    ),
    "agg_customer_summary": (
        summaries.CUSTOMER_SUMMARY_SQL,
        ["customer_id"],
        {"customer_id": 50},
        {"total_spent": 1e13, "avg_purchase_value": 1e8},
    ),
    "agg_product_performance": (
        summaries.PRODUCT_PERFORMANCE_SQL,
        ["product_id"],
        {"product_id": 50, "product_name": 255, "category": 100},
        {"total_revenue": 1e13, "avg_selling_price": 1e8},
    ),
    "agg_store_performance": (
        summaries.STORE_PERFORMANCE_SQL,
        ["store_id"],
        {"store_id": 50, "region": 50},
        {"total_revenue": 1e13, "avg_transaction_value": 1e8},
    ),
}


def build_failure_conditions(table: str) -> dict[tuple[str, str], str]:
    """Map each (check, column) pair of a serving table to a SQL predicate matching failing rows."""
    _, required_columns, max_lengths, upper_bounds = TABLE_RULES[table]
    return (
        {("not_null", name): f"{name} IS NULL" for name in required_columns}
        | {
            ("max_length", name): f"length({name}) > {limit}"
            for name, limit in max_lengths.items()
        }
        | {
            ("max_value", name): f"round({name}, 2) >= {limit}"
            for name, limit in upper_bounds.items()
        }
    )


def _build_violations_sql(table: str) -> str:
    source_sql, (key, *_), _, _ = TABLE_RULES[table]
    conditions = build_failure_conditions(table) | {("unique", key): "key_count > 1"}
    failure_exprs = ", ".join(
        f"CASE WHEN {condition} THEN ['{check}', '{column}'] END"
        for (check, column), condition in conditions.items()
    )
    return f"""
    SELECT '{table}' AS table_name, failed[1] AS check_name, failed[2] AS column_name,
        count(*) AS bad_rows
    FROM (
        SELECT unnest([{failure_exprs}]) AS failed
        FROM (SELECT *, count({key}) OVER (PARTITION BY {key}) AS key_count FROM ({source_sql})))
    WHERE failed IS NOT NULL GROUP BY ALL"""


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(map(_build_violations_sql, TABLE_RULES))
