"""The command line: one command for each job. Spark's own settings come from `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.constraints import SERVING_TABLES
from tillroll.operators.summaries import (
    CUSTOMER_SUMMARY,
    DAILY_SALES,
    SUMMARIES,
    get_summaries_by_name,
)
from tillroll.plans import batch, erasure, merge, quarantine, releases, serving, upkeep
from tillroll.plans.settings import INPUT_FORMATS, Settings, load_settings
from tillroll.schema import FEED_SCHEMA
from tillroll.sources import csv_files
from tillroll.sources.database import Database
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.versions import SnapshotTable, list_versions
from tillroll.streaming import appends, ingest, monitor, revisions, upserts
from tillroll.streaming.runner import stream_feed
from tillroll.streaming.totals import RunningSummary

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAMING_JOBS = ("raw", "append", "customers", "daily", "upsert", "quality")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0, or 1 after logging an error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(options.log_level)
    borrowed = SparkSession.getActiveSession()
    spark = (
        borrowed
        or SparkSession.builder.appName(f"tillroll {options.name}").getOrCreate()
    )
    try:
        with scratch_scope(spark):
            options.command(spark, options)
    except Exception:
        log.exception("The command %s failed", options.name)
        return 1
    finally:
        if not borrowed:
            spark.stop()
    return 0


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean raw sales, publish the fact and its summaries, and print the report."""
    if options.settings:
        settings = load_settings(options.settings)
    else:
        settings = Settings(options.input, options.output, options.format)
    if options.database:
        with_database = replace(settings.options, database=Database.from_environment())
        settings = replace(settings, options=with_database)
    if options.atomic:
        raw = batch.extract(spark, settings)
        _, result = releases.publish_release(
            raw, settings.output_path, settings.options
        )
    else:
        result = batch.run(spark, settings)
    print(result.report)


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the CSV files that are not read, or have a wrong header, too few or malformed lines."""
    files = csv_files.audit_files(spark, options.input)
    faulty = files.filter("NOT header_ok OR NOT enough_records OR malformed_lines > 0")
    if options.output:
        files.write.parquet(options.output)
    else:
        _show(faulty.orderBy("header_ok", "enough_records", "file_name"), options.rows)


def screen(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split CSV files into typed raw sales and a quarantine of malformed lines."""
    malformed = quarantine.quarantine_malformed_lines(
        spark, options.input, options.output, options.quarantine
    )
    log.info("Set aside %d lines", malformed.count())


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet feed of new, corrected and voided sales into the published outputs."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(options.input)
    lake = Lake.at(spark, options.output)
    summaries = get_summaries_by_name(options.summaries)
    if options.hold_back:
        merge.merge_passing_deliveries(feed, lake, options.hold_back, summaries)
    else:
        merge.merge_feed(feed, lake, summaries)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep an output current from arriving CSV files (raw) or feed files (all other jobs)."""
    target = options.output
    timing = {"checkpoint": options.checkpoint, "every": options.every}
    read = csv_files.stream_sales_csv if options.job == "raw" else stream_feed
    rows = read(spark, options.input, files_per_batch=options.files_per_batch)
    match options.job:
        case "raw":
            query = ingest.start_raw_ingest(rows, target, **timing)
        case "append":
            query = appends.start_fact_appends(
                rows, _open_writable_lake(spark, target).fact, **timing
            )
        case "customers":
            table = RunningSummary(spark, target, CUSTOMER_SUMMARY)
            query = appends.start_running_summary(rows, table, **timing)
        case "daily":
            table = RunningSummary(spark, target, DAILY_SALES)
            query = revisions.start_revised_summary(rows, table, **timing)
        case "upsert":
            summaries = get_summaries_by_name(options.summaries)
            query = upserts.start_upserts(
                rows, Lake.at(spark, target), summaries, **timing
            )
        case "quality":
            query = monitor.start_quality_monitor(
                rows, SnapshotTable(spark, target), **timing
            )
    query.awaitTermination()


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the groups in which each published summary differs from the published fact."""
    lake = _open_published_lake(spark, options.input)
    upkeep.reconcile(lake, list(filter(lake.was_written, SUMMARIES))).show(
        truncate=False
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the months of the fact in which appends have left many small files."""
    upkeep.compact(_open_writable_lake(spark, options.output).fact)


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove customers' ids from the published outputs, and keep their sales as anonymous ones."""
    erasure.erase_customers(Lake.at(spark, options.output), options.customers)


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill the typed serving tables from published outputs, setting aside rows that do not fit."""
    database = Database.from_environment() if options.database else None
    lake = _open_published_lake(spark, options.input)
    rejected = serving.publish_tables(lake, options.output, options.schema, database)
    serving.measure_tables(rejected, options.schema).show(truncate=False)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a SQL query over published outputs, named sales_transactions and agg_<summary>."""
    lake = _open_published_lake(spark, options.input)
    stored = [
        each
        for each in SERVING_TABLES
        if not each.summary or lake.was_written(each.summary)
    ]
    answer = serving.run_query(lake, options.statement, stored)
    if options.output:
        log.info("Stored %d rows", serving.export(lake, answer, options.output).count())
    else:
        _show(answer, options.rows)


def lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the published sales with the given transaction ids, and say which are not there."""
    sales = serving.look_up(
        _open_published_lake(spark, options.input), options.transactions
    )
    _show(sales, len(options.transactions))


def _show(rows: DataFrame, count: int) -> None:
    rows.show(count, truncate=False)


def _open_published_lake(spark: SparkSession, root: str) -> Lake:
    """The outputs under `root`: its current release, if it holds releases."""
    if list_versions(spark, root):
        return releases.open_release(spark, root)
    lake = Lake.at(spark, root)
    lake.require_whole()
    return lake


def _open_writable_lake(spark: SparkSession, root: str) -> Lake:
    lake = Lake.at(spark, root)
    lake.prepare_for_changes()
    return lake


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Sales analytics on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(dest="name", required=True)

    def add(command: Command, **paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.description = command.__doc__
        sub.set_defaults(command=command)
        for name, meaning in paths.items():
            sub.add_argument(f"--{name}", required=True, help=meaning)
        return sub

    running = add(run)
    source = running.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--settings", help="a TOML, JSON or YAML file with paths and options"
    )
    source.add_argument("--input", help="a file or folder of raw sales")
    running.add_argument(
        "--output", help="the folder to publish to; needed with --input"
    )
    running.add_argument(
        "--format", default="csv", choices=INPUT_FORMATS, help="of --input"
    )
    running.add_argument(
        "--atomic", action="store_true", help="switch all outputs at once"
    )

    auditing = add(audit, input="a file or folder of sales CSV")
    add(
        screen,
        input="a file or folder of sales CSV",
        output="the folder for accepted rows",
        quarantine="the folder for malformed lines",
    )
    updating = add(update, input="the feed", output="the folder of an earlier run")
    updating.add_argument(
        "--hold-back", help="a folder for deliveries that fail the quality gate"
    )

    streaming = add(
        stream,
        input="the folder in which files arrive",
        output="the folder to keep current",
        checkpoint="a shared folder in which the stream keeps its progress",
    )
    streaming.add_argument("job", choices=STREAMING_JOBS)
    streaming.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    streaming.add_argument(
        "--files-per-batch", type=int, help="by default all that have arrived"
    )

    add(reconcile, input="the folder of an earlier run")
    add(compact, output="the folder that a stream appends to")
    add(erase, output="the folder of an earlier run").add_argument(
        "customers", nargs="+"
    )
    add(lookup, input="the folder of an earlier run").add_argument(
        "transactions", nargs="+"
    )

    filling = add(
        serve, input="the folder of an earlier run", output="the tables' folder"
    )
    filling.add_argument(
        "--schema", default=serving.SERVING_SCHEMA, help="in Spark's catalog"
    )

    asking = add(sql, input="the folder of an earlier run")
    asking.add_argument("statement")

    every_summary = [summary.name for summary in SUMMARIES]
    for sub in (updating, streaming):
        sub.add_argument(
            "--summaries", nargs="*", default=every_summary, help="to keep current"
        )
    for sub in (running, filling):
        sub.add_argument(
            "--database",
            action="store_true",
            help="also load the database in the environment",
        )
    for sub in (auditing, asking):
        sub.add_argument("--rows", type=int, default=100, help="how many rows to print")
        sub.add_argument(
            "--output", help="a folder for the whole result as Parquet, instead"
        )
    return parser
