"""Queries that run each streaming job over all available feed data and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.summaries import CUSTOMER_SUMMARY, DAILY_SALES
from tillroll.queries.cleaning import (
    IS_VALID,
    PARSED_DATE,
    build_enrich_sql,
    build_sales_cte,
)
from tillroll.queries.incremental import LATEST_VERSIONS
from tillroll.queries.publishing import create_lake_with_fact, create_lake
from tillroll.queries.summaries import BY_CUSTOMER, BY_DAY
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import get_feed_glob
from tillroll.sources.versions import SnapshotTable
from tillroll.streaming.appends import start_fact_appends, start_running_summary
from tillroll.streaming.monitor import start_quality_monitor
from tillroll.streaming.revisions import start_revised_summary
from tillroll.streaming.runner import stream_feed
from tillroll.streaming.totals import RunningSummary
from tillroll.streaming.upserts import start_upserts


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by appending each transaction's first record, cleaned and enriched."""
    fact = create_lake(spark).fact
    start_fact_appends(
        _read_feed_stream(spark, data_dir), fact, _new_checkpoint_path(spark)
    ).awaitTermination()
    return fact.read()


FIRST_ARRIVALS_SQL = build_enrich_sql("""
SELECT * FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed_id) = 1""")


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per customer from each transaction's first feed record."""
    table = RunningSummary(
        spark, new_scratch_path(spark, "customers"), CUSTOMER_SUMMARY
    )
    start_running_summary(
        _read_feed_stream(spark, data_dir), table, _new_checkpoint_path(spark)
    ).awaitTermination()
    return table.read()


RUNNING_CUSTOMER_SUMMARY_SQL = build_sales_cte(FIRST_ARRIVALS_SQL) + BY_CUSTOMER


def stream_upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table from raw sales, then upsert each transaction's latest feed record."""
    lake = create_lake_with_fact(spark, data_dir)
    start_upserts(
        _read_feed_stream(spark, data_dir), lake, [], _new_checkpoint_path(spark)
    ).awaitTermination()
    return lake.fact.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed totals, updating earlier days for late, corrected and voided sales."""
    table = RunningSummary(spark, new_scratch_path(spark, "days"), DAILY_SALES)
    start_revised_summary(
        _read_feed_stream(spark, data_dir), table, _new_checkpoint_path(spark)
    ).awaitTermination()
    return table.read()


REVISED_DAILY_SALES_SQL = build_sales_cte(build_enrich_sql(LATEST_VERSIONS)) + BY_DAY


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, invalid dates, invalid amounts and late-arriving sales per hour."""
    table = SnapshotTable(spark, new_scratch_path(spark, "hours"))
    start_quality_monitor(
        _read_feed_stream(spark, data_dir), table, _new_checkpoint_path(spark)
    ).awaitTermination()
    return table.read()


HOURLY_ISSUES_SQL = f"""
SELECT date_trunc('hour', received) AS hour_start, count(*) AS row_count,
    count(*) - count(transaction_id || customer_id || product_id) AS missing_keys,
    count(transaction_date) - count(sold) AS bad_dates,
    count(*) FILTER (NOT {IS_VALID}) AS invalid_amounts,
    count(*) FILTER (received::DATE - sold > 7) AS late_rows
FROM (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received, {PARSED_DATE} AS sold
    FROM sales_feed)
GROUP BY ALL"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, get_feed_glob(data_dir))


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "checkpoint")
