"""Cleaning diagnostics for raw sales: rejected rows, repairs and conflicting duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    spark_partition_id,
    trim,
    when,
    xxhash64,
)

from tillroll.functions.dates import ISO_DATE, is_invalid_date
from tillroll.functions.rows import (
    explode_structs,
    build_asc_sort_keys,
    build_composite_sort_key,
    build_struct,
)
from tillroll.functions.text import capitalize_first
from tillroll.operators import cleaning
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import mark_first
from tillroll.schema import SALE_COLUMNS, TRANSACTION_ID
from tillroll.sources.scratch import stage


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, unchanged, with a `reason` column.

    Rows removed by deduplication are labeled `duplicate`. The row retained for a transaction may
    still be rejected as `bad_quantity` or `bad_price`, in that order of precedence.
    """
    candidates = _flag_possible_duplicates(raw).filter(
        col("may_repeat") | ~cleaning.is_valid()
    )
    flagged = mark_first(
        candidates, [TRANSACTION_ID], build_asc_sort_keys(cleaning.DEDUP_ORDER_COLUMNS)
    )
    reason = (
        when(~col("is_first"), "duplicate")
        .when(cleaning.has_bad_quantity(), "bad_quantity")
        .when(cleaning.has_bad_price(), "bad_price")
    )
    return flagged.select(*SALE_COLUMNS, reason.alias("reason")).filter(
        isnotnull("reason")
    )


def count_repairs(raw: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Count the retained sales modified by each cleaning rule."""
    category = trim("category")
    repairs = {
        f"trim_{name}": trim(name) != col(name) for name in cleaning.TRIMMED_COLUMNS
    }
    repairs |= {
        "capitalize_category": capitalize_first(category) != category,
        "default_category": isnull("category"),
        "default_quantity": isnull("quantity"),
        "default_price": isnull("unit_price"),
        "drop_bad_date": is_invalid_date(col("transaction_date"), date_format),
    }
    valid_sales = cleaning.drop_invalid(cleaning.deduplicate(raw))
    counts = valid_sales.agg(
        *(count_if(condition).alias(name) for name, condition in repairs.items())
    )
    return counts.select(
        explode_structs(
            build_struct(repair=name, rows_changed=col(name)) for name in repairs
        )
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return transactions with conflicting duplicates, listing the columns that differ.

    `loses_valid_copy` flags transactions that cleaning drops despite having a valid duplicate.
    """

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    differing_columns = (
        when(has_conflict(name), name) for name in cleaning.DEDUP_ORDER_COLUMNS
    )
    is_valid = cleaning.is_valid()
    retained_is_valid = min_by(
        is_valid, build_composite_sort_key(cleaning.DEDUP_ORDER_COLUMNS)
    )
    candidates = _flag_possible_duplicates(raw).filter("may_repeat")
    versions = candidates.groupBy(*SALE_COLUMNS).agg(count("*").alias("copies"))
    return (
        versions.groupBy(TRANSACTION_ID)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
            (bool_or(is_valid) & ~retained_is_valid).alias("loses_valid_copy"),
        )
        .filter(col("versions") > 1)
    )


def _flag_possible_duplicates(raw: DataFrame) -> DataFrame:
    """Add `may_repeat`, which is false only if the row's transaction ID is definitely unique.

    Counting ID hashes is cheap and lets most rows skip the expensive duplicate comparison.
    """
    hashed = raw.withColumn("id_hash", xxhash64(TRANSACTION_ID))
    duplicate_hashes = stage(hashed.groupBy("id_hash").count().filter(col("count") > 1))
    # Salt by input partition ID, since no column distinguishes exact duplicates.
    tagged = hashed.withColumn("source", spark_partition_id())
    joined = salted_join(
        tagged, duplicate_hashes, ["id_hash"], "count", spread_by=["source"], how="left"
    )
    return joined.select(*raw.columns, isnotnull("count").alias("may_repeat"))
