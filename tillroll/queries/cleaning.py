"""Queries that conform, clean and enrich raw sales, and audit the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, diagnostics
from tillroll.operators.conform import conform
from tillroll.operators.enrichment import enrich
from tillroll.plans.quarantine import quarantine_rejected_rows
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_export, read_feed, read_raw_sales

# SQL fragments shared by several queries.
DEDUP_ROW_NUMBER = """row_number() OVER (PARTITION BY transaction_id ORDER BY
    customer_id NULLS LAST, product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST,
    quantity NULLS LAST, unit_price NULLS LAST, transaction_date NULLS LAST, store_id NULLS LAST,
    region NULLS LAST, payment_method NULLS LAST)"""
PARSED_DATE = """CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND transaction_date >= '0001' THEN try_cast(transaction_date AS DATE) END"""
IS_VALID = """(coalesce(quantity, 1) > 0
    AND coalesce(isfinite(unit_price) AND unit_price >= 0, true))"""


def build_standardize_sql(source_sql: str) -> str:
    """Build SQL that applies the row-level cleaning rules to the result of `source_sql`."""
    return f"""
    SELECT transaction_id, customer_id, product_id, trim(product_name, ' ') AS product_name,
        coalesce(upper(trim(category, ' ')[1]) || trim(category, ' ')[2:], 'Unknown') AS category,
        coalesce(quantity, 1) AS quantity, coalesce(unit_price, 0) AS unit_price,
        {PARSED_DATE} AS transaction_date, store_id, trim(region, ' ') AS region,
        trim(payment_method, ' ') AS payment_method
    FROM ({source_sql}) WHERE {IS_VALID}"""


def build_enrich_sql(source_sql: str) -> str:
    """Build SQL that standardizes and then enriches the result of `source_sql`."""
    return f"""
    SELECT *, round(quantity * unit_price::VARCHAR::DECIMAL(28, 12), 2)::DOUBLE AS total_amount,
        year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
        dayofweek(transaction_date)::INT + 1 AS day_of_week, dayname(transaction_date) AS day_name,
        CASE WHEN unit_price >= 500 THEN 'Luxury' WHEN unit_price >= 200 THEN 'Premium'
            WHEN unit_price >= 50 THEN 'Mid-Range' ELSE 'Budget' END AS price_tier,
        CASE WHEN total_amount >= 500 THEN 'Large' WHEN total_amount >= 100 THEN 'Medium'
            ELSE 'Small' END AS transaction_size
    FROM ({build_standardize_sql(source_sql)})"""


def build_sales_cte(enriched_sql: str) -> str:
    """Build a `sales` CTE from `enriched_sql`, adding an exact integer `cents` column."""
    return f"""WITH sales AS MATERIALIZED (
    SELECT *, round(total_amount * 100)::HUGEINT AS cents FROM ({enriched_sql}))"""


def conform_sales_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform another point-of-sale system's all-string export to the sales schema."""
    return conform(read_export(spark, data_dir))


CONFORMED_EXPORT_SQL = r"""
SELECT transaction_id, customer_id, product_id, product_name, category,
    try_cast(regexp_extract(quantity, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS quantity,
    try_cast(regexp_extract(unit_price,
        '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)[\s\v]*$', 1) AS DOUBLE)
        AS unit_price,
    transaction_date, store_id, region, NULL::VARCHAR AS payment_method
FROM sales_export"""


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales, keeping one unmodified row per transaction ID."""
    return cleaning.deduplicate(read_raw_sales(spark, data_dir))


DEDUPLICATED_SALES_SQL = f"SELECT * FROM raw_sales QUALIFY {DEDUP_ROW_NUMBER} = 1"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw sales with the feed records, keeping one unmodified row per transaction."""
    return cleaning.combine_batches(
        read_raw_sales(spark, data_dir), read_feed(spark, data_dir)
    )


COMBINED_BATCHES_SQL = f"""
SELECT * FROM (
    FROM raw_sales
    UNION ALL BY NAME SELECT * EXCLUDE (feed_id, batch_id, received_at) FROM sales_feed)
QUALIFY {DEDUP_ROW_NUMBER} = 1"""


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales, drop invalid rows, normalize text, parse dates and fill defaults."""
    return cleaning.clean(read_raw_sales(spark, data_dir))


CLEAN_SALES_SQL = build_standardize_sql(DEDUPLICATED_SALES_SQL)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add total amount, calendar fields, price tier and transaction size to the cleaned sales."""
    return enrich(clean_sales(spark, data_dir))


ENRICHED_SALES_SQL = build_enrich_sql(DEDUPLICATED_SALES_SQL)
WITH_SALES = build_sales_cte(ENRICHED_SALES_SQL)


def filter_expression(
    spark: SparkSession,
    data_dir: str,
    condition: str = "price_tier = 'Luxury' AND quantity >= 3",
) -> DataFrame:
    """Filter the enriched sales by a SQL predicate, which may reference any column."""
    return enrich_sales(spark, data_dir).filter(condition)


BULK_LUXURY_SALES_SQL = f"""
SELECT * FROM ({ENRICHED_SALES_SQL}) WHERE unit_price >= 500 AND quantity >= 3"""


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows dropped by cleaning, with their rejection reasons."""
    return quarantine_rejected_rows(
        read_raw_sales(spark, data_dir), new_scratch_path(spark, "rejected")
    )


REJECTED_SALES_SQL = f"""
SELECT * EXCLUDE (copy_number),
    CASE WHEN copy_number > 1 THEN 'duplicate' WHEN quantity <= 0 THEN 'bad_quantity'
        ELSE 'bad_price' END AS reason
FROM (SELECT *, {DEDUP_ROW_NUMBER} AS copy_number FROM raw_sales)
WHERE copy_number > 1 OR NOT {IS_VALID}"""


def cleaning_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published sales modified by each cleaning rule."""
    return diagnostics.count_repairs(read_raw_sales(spark, data_dir))


REPAIR_COUNTS_SQL = f"""
SELECT repair, rows_changed FROM (
    SELECT count(*) FILTER (regexp_matches(product_name, '^ | $')) AS trim_product_name,
        count(*) FILTER (regexp_matches(category, '^ | $')) AS trim_category,
        count(*) FILTER (regexp_matches(region, '^ | $')) AS trim_region,
        count(*) FILTER (regexp_matches(payment_method, '^ | $')) AS trim_payment_method,
        count(*) FILTER (upper(trim(category, ' ')[1]) <> trim(category, ' ')[1])
            AS capitalize_category,
        count(*) - count(category) AS default_category,
        count(*) - count(quantity) AS default_quantity,
        count(*) - count(unit_price) AS default_price,
        count(transaction_date) - count({PARSED_DATE}) AS drop_bad_date
    FROM ({DEDUPLICATED_SALES_SQL}) WHERE {IS_VALID})
UNPIVOT (rows_changed FOR repair IN (COLUMNS(*)))"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates and flag cases where an invalid row is kept over a valid one."""
    return diagnostics.find_duplicate_conflicts(read_raw_sales(spark, data_dir))


_VARYING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in cleaning.DEDUP_ORDER_COLUMNS
)
DUPLICATE_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT whole_row) AS versions,
    concat_ws(',', {_VARYING_COLUMNS}) AS differing_columns,
    bool_or({IS_VALID}) AND NOT bool_or({IS_VALID} AND copy_number = 1) AS loses_valid_copy
FROM (SELECT *, raw_sales AS whole_row, {DEDUP_ROW_NUMBER} AS copy_number FROM raw_sales)
GROUP BY transaction_id HAVING versions > 1"""
