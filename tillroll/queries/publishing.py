"""Queries that publish raw sales to a new lake and compute metrics from the written data."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillroll.functions.money import to_dollars
from tillroll.functions.rows import explode_structs, build_struct
from tillroll.operators.constraints import SERVING_TABLES
from tillroll.operators.joins import join_null_safe, union_all
from tillroll.operators.summaries import CUSTOMER_SUMMARY, aggregate_totals
from tillroll.plans import batch, erasure
from tillroll.plans.settings import RunOptions, load_settings
from tillroll.queries import summaries
from tillroll.queries.cleaning import (
    CLEAN_SALES_SQL,
    ENRICHED_SALES_SQL,
    WITH_SALES,
    enrich_sales,
    build_sales_cte,
)
from tillroll.sources.database import ENVIRONMENT_VARIABLES, Database
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_raw_sales

HEADLINE_SETTINGS = Path(__file__).with_name("headline_summaries.toml")

OUTPUT_MEASURES_SCHEMA = "output_name string, row_count bigint, revenue double"

# Default customer IDs for `erase_customers`.
ERASURE_REQUESTS = (
    "CUST000000029",
    "CUST000000074",
    "CUST000000088",
    "CUST000000177",
    "CUST000000179",
)


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake.at(spark, new_scratch_path(spark, "lake"))


def get_target_database(spark: SparkSession) -> Database:
    """Return the database set in the environment, or an in-memory fallback in local mode only."""
    if any(
        os.environ.get(ENVIRONMENT_VARIABLES[setting]) for setting in ("url", "host")
    ):
        return Database.from_environment()
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Name a database in the environment; executors cannot share memory"
        )
    return Database.in_memory()


def create_lake_with_fact(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake containing only the fact table of enriched sales."""
    lake = create_lake(spark)
    lake.fact.overwrite(enrich_sales(spark, data_dir))
    return lake


def create_lake_with_all_outputs(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the fact table and all summaries, even if quality checks fail."""
    lake = create_lake(spark)
    batch.publish(read_raw_sales(spark, data_dir), lake, RunOptions(fail_on=()))
    return lake


def create_empty_result(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, for runs that reject their input."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def publish_partitioned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and return row count, totals and date range per year/month partition."""
    return aggregate_totals(
        create_lake_with_fact(spark, data_dir).fact.read(), "year", "month"
    ).select(
        "year",
        "month",
        col("sale_count").alias("row_count"),
        "units",
        to_dollars(col("cents")).alias("revenue"),
        "first_date",
        "last_date",
    )


PARTITION_TOTALS_SQL = f"""{WITH_SALES}
SELECT year, month, count(*) AS row_count, {summaries.UNITS} AS units,
    {summaries.REVENUE} AS revenue, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM sales GROUP BY ALL"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, logging and returning the extracted, cleaned and written row counts."""
    raw_df = read_raw_sales(spark, data_dir)
    lake = create_lake(spark)
    extracted_count, _ = batch.enforce_quality_checks(raw_df, RunOptions(fail_on=()))
    cleaned_count, _ = batch.publish_fact(raw_df, lake)
    counts = {
        "extracted": extracted_count,
        "cleaned": cleaned_count,
        "written": col("count"),
    }
    stages = (
        build_struct(stage=name, row_count=lit(n).cast("bigint"))
        for name, n in counts.items()
    )
    return lake.fact.read().groupBy().count().select(explode_structs(stages))


STAGE_COUNTS_SQL = f"""
SELECT 'extracted' AS stage, count(*) AS row_count FROM raw_sales
UNION ALL SELECT unnest(['cleaned', 'written']), count(*) FROM ({CLEAN_SALES_SQL})"""


def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the typed raw sales and return each output's row count and revenue."""
    lake = create_lake(spark)
    try:
        batch.publish(read_raw_sales(spark, data_dir), lake)
    except batch.QualityError:
        return create_empty_result(spark, OUTPUT_MEASURES_SCHEMA)
    return batch.measure_outputs(lake)


OUTPUT_MEASURES_SQL = " UNION ALL ".join(f"""
    SELECT '{table.output}' AS output_name, count(*) AS row_count,
        coalesce(sum(round({table.revenue} * 100)::HUGEINT), 0) / 100 AS revenue
    FROM ({summaries.SUMMARY_SQL_BY_NAME.get(table.output, ENRICHED_SALES_SQL)})
    HAVING (SELECT count(*) FROM raw_sales) >= 10""" for table in SERVING_TABLES)


def sales_etl_configured_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with `headline_summaries.toml` and return the enabled summaries' rows."""
    lake = create_lake(spark)
    settings = load_settings(
        HEADLINE_SETTINGS, {"DATA_DIR": data_dir, "OUTPUT_DIR": lake.root}
    )
    try:
        batch.run(spark, settings)
    except batch.QualityError:
        metrics_ddl = "total_transactions bigint, total_revenue double"
        return create_empty_result(
            spark, f"summary string, group_key string, {metrics_ddl}"
        )
    return union_all(
        lake.read(summary).select(
            lit(summary.name).alias("summary"),
            col(summary.keys[0]).alias("group_key"),
            "total_transactions",
            "total_revenue",
        )
        for summary in settings.options.summaries
    )


HEADLINE_SUMMARIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS summary, #1 AS group_key, total_transactions, total_revenue
    FROM ({summaries.SUMMARY_SQL_BY_NAME[name]}) WHERE (SELECT count(*) FROM raw_sales) >= 10"""
    for name in ("sales_by_category", "sales_by_region", "sales_by_payment")
)


def erase_customers(
    spark: SparkSession, data_dir: str, customer_ids: tuple[str, ...] = ERASURE_REQUESTS
) -> DataFrame:
    """Erase the given customers and return the stored customer summary with fact row counts."""
    lake = create_lake_with_all_outputs(spark, data_dir)
    erasure.erase_customers(lake, customer_ids)
    fact_counts_df = (
        lake.fact.read().groupBy("customer_id").agg(count("*").alias("fact_rows"))
    )
    return join_null_safe(
        lake.read(CUSTOMER_SUMMARY), fact_counts_df, ["customer_id"], "left"
    )


_ANONYMISED_SALES = f"""
SELECT * REPLACE (
    if(regexp_matches(customer_id, '(?i)({"|".join(ERASURE_REQUESTS)})([^0-9]|$)'),
        'CUST000000000', customer_id) AS customer_id)
FROM ({ENRICHED_SALES_SQL})"""

CUSTOMERS_AFTER_ERASURE_SQL = f"""{build_sales_cte(_ANONYMISED_SALES)}
SELECT summary.*, fact_rows FROM ({summaries.BY_CUSTOMER}) AS summary
JOIN (SELECT customer_id AS id, count(*) AS fact_rows FROM sales GROUP BY ALL)
    ON customer_id IS NOT DISTINCT FROM id"""
