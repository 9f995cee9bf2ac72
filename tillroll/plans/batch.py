"""Batch job that validates raw sales, then publishes the fact table, summaries and a report.

Each step reads the previous step's stored output, so nothing is cached and losing an executor
recomputes at most one step. Outputs are fully overwritten, so a failed run is safe to rerun.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit, zeroifnull

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import ISO_DATE
from tillroll.functions.money import sum_cents, to_dollars
from tillroll.operators import quality
from tillroll.operators.cleaning import clean
from tillroll.operators.conform import conform
from tillroll.operators.constraints import SERVING_TABLES, ServingTable
from tillroll.operators.enrichment import enrich
from tillroll.operators.joins import union_all
from tillroll.operators.summaries import SUMMARIES, Summary, summarize
from tillroll.plans import report
from tillroll.plans.settings import RunOptions, Settings
from tillroll.sources.csv_files import read_sales_csv
from tillroll.sources.lake import FAILED, RUNNING, SUCCESS, Lake
from tillroll.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when the input fails a blocking quality check, before anything is written."""


@dataclass(frozen=True)
class RunResult:
    """The metrics and results of a successful run. A failed run raises instead."""

    status: str
    records_extracted: int
    records_processed: int
    duration_seconds: float
    summaries: tuple[str, ...]
    verdicts: tuple[Row, ...]
    report: str


def run(spark: SparkSession, settings: Settings) -> RunResult:
    """Run the job end to end using the paths in `settings`. Errors are logged and re-raised."""
    lake = Lake.at(
        spark, settings.output_path, settings.fact_path, settings.summaries_path
    )
    try:
        return publish(extract(spark, settings), lake, settings.options)
    except Exception as error:
        log.error("The run on %s failed: %s", settings.input_path, error)
        raise


def extract(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read raw sales from the configured input, conformed to the declared schema."""
    if settings.input_format == "csv":
        return read_sales_csv(spark, settings.input_path)
    return conform(spark.read.parquet(settings.input_path))


def publish(
    raw_df: DataFrame, lake: Lake, options: RunOptions = RunOptions()
) -> RunResult:
    """Run the job on raw sales. `Lake.status` is `success` only once all outputs are written."""
    start_time = time.monotonic()
    extracted_count, check_results = enforce_quality_checks(raw_df, options)
    lake.set_status(RUNNING)
    try:
        _, written_count = publish_fact(raw_df, lake, options.limits.date_format)
        report_text = _publish_summaries(lake, options.summaries)
        if options.database:
            for table in _get_serving_tables(options.summaries):
                table_name = options.table_names[table.output]
                options.database.replace_table(table_name, lake.read(table.summary))
    except Exception:
        lake.set_status(FAILED)
        raise
    lake.set_status(SUCCESS)
    duration = time.monotonic() - start_time
    log.info(
        "Published %d sales to %s in %.1f seconds", written_count, lake.root, duration
    )
    return RunResult(
        status=SUCCESS,
        records_extracted=extracted_count,
        records_processed=written_count,
        duration_seconds=duration,
        summaries=tuple(summary.name for summary in options.summaries),
        verdicts=check_results,
        report=report_text,
    )


def enforce_quality_checks(
    raw_df: DataFrame, options: RunOptions
) -> tuple[int, tuple[Row, ...]]:
    """Log and return the raw row count and check results; raise if a blocking check fails."""
    checks = {quality.MIN_RECORDS, *options.checks, *options.fail_on}
    check_results = tuple(quality.run_checks(raw_df, options.limits, checks).collect())
    extracted_count = next(
        int(row.observed)
        for row in check_results
        if row.check_name == quality.MIN_RECORDS
    )
    log.info("Extracted %d rows", extracted_count)
    for result in check_results:
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "%s",
            _format_check_result(result),
        )
    blocking_failures = [
        row
        for row in check_results
        if not row.passed and row.check_name in options.fail_on
    ]
    if blocking_failures:
        raise QualityError("; ".join(map(_format_check_result, blocking_failures)))
    return extracted_count, check_results


def publish_fact(
    raw_df: DataFrame, lake: Lake, date_format: str = ISO_DATE
) -> tuple[int, int]:
    """Clean, enrich and write raw sales; return the cleaned and written row counts."""
    with scratch_scope(lake.spark):
        cleaned_count = lake.fact.overwrite(enrich(clean(raw_df, date_format)))
    log.info("Cleaned to %d rows", cleaned_count)
    written_count = lake.fact.read().count()
    log.info("Wrote %d rows to %s", written_count, lake.fact_path)
    if written_count != cleaned_count:
        raise RuntimeError(
            f"{lake.fact_path} holds {written_count} rows instead of {cleaned_count}"
        )
    return cleaned_count, written_count


def measure_outputs(lake: Lake, summaries: Sequence[Summary] = SUMMARIES) -> DataFrame:
    """Return row count and revenue for the fact table and each summary. Revenues should match."""
    revenue = to_dollars(zeroifnull(sum_cents())).alias("revenue")
    return union_all(
        lake.read(table.summary)
        .withColumnRenamed(table.revenue, "total_amount")
        .agg(
            lit(table.output).alias("output_name"),
            count("*").alias("row_count"),
            revenue,
        )
        for table in _get_serving_tables(summaries)
    )


def measure_database(spark: SparkSession, options: RunOptions) -> DataFrame:
    """Return row count and revenue for each serving table, aggregated in the database."""

    def query_table_metrics(table: ServingTable) -> DataFrame:
        table_name = options.table_names[table.output]
        query = (
            "SELECT COUNT(*) AS row_count, "
            f'SUM(CAST(FLOOR("{table.revenue}" * 100 + 0.5) AS DECIMAL(31, 0))) AS cents '
            f"FROM {options.database.qualified(table_name)}"
        )
        return options.database.query(spark, query).select(
            lit(table_name).alias("table_name"),
            zeroifnull("row_count").cast("bigint").alias("row_count"),
            to_dollars(zeroifnull("cents")).alias("revenue"),
        )

    return union_all(map(query_table_metrics, _get_serving_tables(options.summaries)))


def _get_serving_tables(summaries: Sequence[Summary]) -> list[ServingTable]:
    return [table for table in SERVING_TABLES if table.summary in (None, *summaries)]


def _publish_summaries(lake: Lake, summaries: Sequence[Summary]) -> str:
    """Write the summaries of the stored fact table and return the report text."""
    with scratch_scope(lake.spark):
        summary_dfs = summarize(
            lake.fact.read(), [*summaries, *report.REPORTED_SUMMARIES]
        )
        run_concurrently(
            lake.spark,
            summaries,
            lambda summary: lake.write_summary(summary, summary_dfs[summary.name]),
        )
        return report.render(report.build_report_lines(summary_dfs))


def _format_check_result(result: Row) -> str:
    check_label = " of ".join(filter(None, (result.check_name, result.column_name)))
    outcome = "passed" if result.passed else "failed"
    return f"Check {check_label} {outcome}: {result.observed:.12g} against {result.threshold:.12g}"
