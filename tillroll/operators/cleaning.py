"""Cleaning of raw sales into one valid, standardized row per transaction.

Each rule is a separate function for use with `DataFrame.transform`; `clean` applies them all.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trim

from tillroll.functions.dates import ISO_DATE, strict_date
from tillroll.functions.rows import build_asc_sort_keys
from tillroll.functions.text import capitalize_first
from tillroll.operators.joins import union_all
from tillroll.operators.ranking import first_per_key
from tillroll.schema import SALE_COLUMNS, TRANSACTION_ID

UNKNOWN_CATEGORY = "Unknown"

# Text columns to trim. IDs are always compared as is.
TRIMMED_COLUMNS = ("product_name", "category", "region", "payment_method")

# Default values used to fill nulls.
DEFAULTS = {"category": UNKNOWN_CATEGORY, "quantity": 1, "unit_price": 0.0}

# Deduplication keeps the row that sorts first by these columns, so the result is deterministic
# regardless of input order or partitioning.
DEDUP_ORDER_COLUMNS = tuple(name for name in SALE_COLUMNS if name != TRANSACTION_ID)


def deduplicate(
    raw_df: DataFrame, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first whole row by `order_by` for each transaction ID. Null IDs form one group."""
    return first_per_key(
        raw_df, TRANSACTION_ID, order_by or build_asc_sort_keys(DEDUP_ORDER_COLUMNS)
    )


def combine_batches(*batches: DataFrame) -> DataFrame:
    """Union and deduplicate batches of raw sales. No batch takes precedence."""
    return deduplicate(
        union_all(batch_df.select(*SALE_COLUMNS) for batch_df in batches)
    )


def trim_text(sales: DataFrame, columns: Iterable[str] = TRIMMED_COLUMNS) -> DataFrame:
    """Remove leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return sales.withColumns({name: trim(name) for name in columns})


def capitalize_category(sales: DataFrame) -> DataFrame:
    """Upper-case the first character of the category."""
    return sales.withColumn("category", capitalize_first(col("category")))


def parse_dates(sales: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Parse `transaction_date` as a date. Rows that fail to parse are kept with a null date."""
    return sales.withColumn(
        "transaction_date", strict_date(col("transaction_date"), date_format)
    )


def fill_defaults(
    sales: DataFrame, defaults: Mapping[str, object] = DEFAULTS
) -> DataFrame:
    """Fill nulls with defaults. Unlike `fillna`, this leaves NaN for `drop_invalid` to reject."""
    return sales.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def has_bad_quantity() -> Column:
    """Check for a zero or negative quantity. False for nulls, which get a default instead."""
    return isnotnull("quantity") & (col("quantity") <= 0)


def has_bad_price() -> Column:
    """Check for a negative, infinite or NaN price. False for nulls, which get a default instead."""
    price = col("unit_price")
    # Spark orders NaN above infinity.
    return price.isNotNull() & ((price < 0) | (price >= float("inf")))


def is_valid() -> Column:
    """Check that a raw or cleaned row has a valid quantity and price."""
    return ~(has_bad_quantity() | has_bad_price())


def drop_invalid(sales: DataFrame) -> DataFrame:
    """Drop rows with an invalid quantity or price."""
    return sales.filter(is_valid())


def standardize(raw_df: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Apply all row-level cleaning rules. Also supports streaming DataFrames."""
    return (
        raw_df.transform(drop_invalid)
        .transform(trim_text)
        .transform(capitalize_category)
        .transform(parse_dates, date_format)
        .transform(fill_defaults)
    )


def clean(raw_df: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Deduplicate, then standardize.

    If deduplication keeps an invalid row, the transaction is dropped even if another duplicate was
    valid; `diagnostics.find_duplicate_conflicts` reports those cases.
    """
    return standardize(deduplicate(raw_df.select(*SALE_COLUMNS)), date_format)
