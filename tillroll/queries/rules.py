"""Queries that isolate one cleaning or enrichment rule, for tracing a value back to its rule."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.queries.cleaning import (
    ENRICHED_SALES_SQL,
    IS_VALID,
    PARSED_DATE,
    enrich_sales,
)
from tillroll.schema import TRANSACTION_ID
from tillroll.sources.tables import read_raw_sales


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the raw descriptive text columns."""
    trimmed_df = cleaning.trim_text(read_raw_sales(spark, data_dir))
    return trimmed_df.select(TRANSACTION_ID, *cleaning.TRIMMED_COLUMNS)


TRIMMED_TEXT_SQL = """
SELECT transaction_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
    trim(region, ' ') AS region, trim(payment_method, ' ') AS payment_method
FROM raw_sales"""


def capitalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the first character of each raw row's category."""
    capitalized_df = cleaning.capitalize_category(read_raw_sales(spark, data_dir))
    return capitalized_df.select(TRANSACTION_ID, "category")


CAPITALIZED_CATEGORIES_SQL = """
SELECT transaction_id, upper(category[1]) || category[2:] AS category FROM raw_sales"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's date, returning null unless it is a valid `yyyy-MM-dd` date."""
    parsed_df = cleaning.parse_dates(read_raw_sales(spark, data_dir))
    return parsed_df.select(TRANSACTION_ID, "transaction_date")


PARSED_DATES_SQL = (
    f"SELECT transaction_id, {PARSED_DATE} AS transaction_date FROM raw_sales"
)


def default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's category, filling nulls with `Unknown`."""
    return _read_sales_with_defaults(spark, data_dir).select(TRANSACTION_ID, "category")


DEFAULTED_CATEGORIES_SQL = """
SELECT transaction_id, coalesce(category, 'Unknown') AS category FROM raw_sales"""


def default_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's quantity, filling nulls with 1."""
    return _read_sales_with_defaults(spark, data_dir).select(TRANSACTION_ID, "quantity")


DEFAULTED_QUANTITIES_SQL = (
    "SELECT transaction_id, coalesce(quantity, 1) AS quantity FROM raw_sales"
)


def default_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's unit price, filling nulls with 0."""
    return _read_sales_with_defaults(spark, data_dir).select(
        TRANSACTION_ID, "unit_price"
    )


DEFAULTED_PRICES_SQL = (
    "SELECT transaction_id, coalesce(unit_price, 0) AS unit_price FROM raw_sales"
)


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose quantity and price are valid or will get a valid default."""
    valid_df = cleaning.drop_invalid(read_raw_sales(spark, data_dir))
    return valid_df.select(TRANSACTION_ID, "quantity", "unit_price")


VALID_AMOUNTS_SQL = (
    f"SELECT transaction_id, quantity, unit_price FROM raw_sales WHERE {IS_VALID}"
)


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned sale's quantity times unit price, rounded half-up to cents."""
    return enrich_sales(spark, data_dir).select(TRANSACTION_ID, "total_amount")


TOTAL_AMOUNTS_SQL = f"SELECT transaction_id, total_amount FROM ({ENRICHED_SALES_SQL})"


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month partition values for each cleaned sale."""
    return enrich_sales(spark, data_dir).select(TRANSACTION_ID, "year", "month")


YEARS_AND_MONTHS_SQL = f"SELECT transaction_id, year, month FROM ({ENRICHED_SALES_SQL})"


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned sale's day of week, from 1 (Sunday) to 7 (Saturday)."""
    return enrich_sales(spark, data_dir).select(TRANSACTION_ID, "day_of_week")


WEEKDAY_NUMBERS_SQL = f"SELECT transaction_id, day_of_week FROM ({ENRICHED_SALES_SQL})"


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English weekday name for each cleaned sale."""
    return enrich_sales(spark, data_dir).select(TRANSACTION_ID, "day_name")


WEEKDAY_NAMES_SQL = f"SELECT transaction_id, day_name FROM ({ENRICHED_SALES_SQL})"


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each cleaned sale into a tier by unit price, from `Budget` to `Luxury`."""
    return enrich_sales(spark, data_dir).select(TRANSACTION_ID, "price_tier")


PRICE_TIERS_SQL = f"SELECT transaction_id, price_tier FROM ({ENRICHED_SALES_SQL})"


def transaction_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each cleaned sale by total amount as `Small`, `Medium` or `Large`."""
    return enrich_sales(spark, data_dir).select(TRANSACTION_ID, "transaction_size")


TRANSACTION_SIZES_SQL = (
    f"SELECT transaction_id, transaction_size FROM ({ENRICHED_SALES_SQL})"
)


def _read_sales_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(read_raw_sales(spark, data_dir))
