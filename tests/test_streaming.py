"""Tests that streaming results do not depend on batch boundaries, failures or restarts."""

import os
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from tests.failures import stopped_at
from tests.samples import (
    to_arrow_table,
    create_fact_df,
    make_edge_case_feed,
    make_edge_case_sales,
    make_sale,
    write_tables,
)
from tillroll.operators.summaries import (
    CUSTOMER_SUMMARY,
    DAILY_SALES,
    PRODUCT_PERFORMANCE,
)
from tillroll.queries import streams
from tillroll.schema import FEED_SCHEMA
from tillroll.sources import versions
from tillroll.sources.lake import FactTable, Lake
from tillroll.sources.versions import SegmentedTable, SnapshotTable
from tillroll.streaming.appends import start_fact_appends, start_running_summary
from tillroll.streaming.ingest import start_raw_ingest
from tillroll.streaming.monitor import start_quality_monitor
from tillroll.streaming.revisions import start_revised_summary
from tillroll.streaming.runner import stream_feed
from tillroll.streaming.totals import RunningSummary
from tillroll.streaming.upserts import start_upserts

RAW_SALES = make_edge_case_sales(100, seed=8, ids=120)
FEED = make_edge_case_feed(250, seed=9, ids=120)
FEED_BATCHES = [FEED[start : start + 50] for start in range(0, len(FEED), 50)]
SECONDS_PER_YEAR = 365 * 24 * 3600


class FeedSimulator:
    """Simulates a file source by writing batches of `FEED` to a directory on demand."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir / "feed"
        self.checkpoint = str(base_dir / "checkpoint")
        self.output = str(base_dir / "output")
        self.data_dir = write_tables(base_dir, RAW_SALES, FEED, [])
        self.folder.mkdir()

    def land(self, *batch_indices: int, age: int = 0):
        """Write the given batches in order and return a stream with one file per micro-batch."""
        for batch_index in batch_indices:
            mtime_offset = len(list(self.folder.iterdir())) - age
            path = self.folder / f"{batch_index}.parquet"
            pq.write_table(to_arrow_table(FEED_BATCHES[batch_index], FEED_SCHEMA), path)
            os.utime(path, (1_700_000_000 + mtime_offset,) * 2)
        return stream_feed(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def arrivals(spark, tmp_path):
    return FeedSimulator(spark, tmp_path)


def test_each_transaction_is_appended_exactly_once(spark, arrivals):
    fact = FactTable(spark, arrivals.output)

    def run_stream(*batch_indices):
        start_fact_appends(
            arrivals.land(*batch_indices), fact, arrivals.checkpoint
        ).awaitTermination()

    with stopped_at(FactTable, "append", after=True):
        run_stream(0)
    run_stream(1, 2)
    with stopped_at(FactTable, "append", after=True):
        run_stream(3)
    with stopped_at(FactTable, "append"):
        run_stream(4)
    run_stream()
    assert_matches_sql(fact.read(), streams.FIRST_ARRIVALS_SQL, arrivals.data_dir)


def test_append_ignores_task_output_from_killed_job(spark, tmp_path):
    fact = FactTable(spark, str(tmp_path))
    fact.append(create_fact_df(spark, [make_sale("T1")]))
    # Simulate the files left by a writer killed between task commit and job commit.
    committed_task_dir = tmp_path / "_temporary/0/task_1_0001_m_000000"
    shutil.copytree(tmp_path / "year=2024", committed_task_dir / "year=2024")
    fact.append(create_fact_df(spark, [make_sale("T2")]))
    assert sorted(row.transaction_id for row in fact.read().collect()) == ["T1", "T2"]


def test_running_totals_count_each_sale_exactly_once(spark, arrivals):
    table = RunningSummary(spark, arrivals.output, CUSTOMER_SUMMARY)

    def run_stream(*batch_indices):
        start_running_summary(
            arrivals.land(*batch_indices), table, arrivals.checkpoint
        ).awaitTermination()

    run_stream(0, 1)
    with stopped_at(SegmentedTable, "write", after=True):
        run_stream(2)
    with stopped_at(versions, "commit_version"):
        run_stream(3)
    run_stream(4)
    assert_matches_sql(
        table.read(), streams.RUNNING_CUSTOMER_SUMMARY_SQL, arrivals.data_dir
    )
    assert len(list(Path(table.root).iterdir())) <= 2 * len(FEED_BATCHES).bit_length()


def test_daily_totals_reflect_late_corrections(spark, arrivals):
    table = RunningSummary(spark, arrivals.output, DAILY_SALES)

    def run_stream(*batch_indices):
        start_revised_summary(
            arrivals.land(*batch_indices), table, arrivals.checkpoint
        ).awaitTermination()

    run_stream(2, 0)
    with stopped_at(RunningSummary, "add", after=True):
        run_stream(4)
    with stopped_at(RunningSummary, "add"):
        run_stream(3)
    run_stream(1)
    assert_matches_sql(table.read(), streams.REVISED_DAILY_SALES_SQL, arrivals.data_dir)


def test_revised_summary_rejects_first_and_last_date_aggregates(spark, arrivals):
    table = RunningSummary(spark, arrivals.output, CUSTOMER_SUMMARY)
    with pytest.raises(ValueError, match="cannot be subtracted"):
        start_revised_summary(arrivals.land(0), table, arrivals.checkpoint)


def test_upserts_maintain_summaries_in_new_lake(spark, arrivals):
    lake = Lake.at(spark, arrivals.output)

    def run_stream(*batch_indices):
        feed = arrivals.land(*batch_indices)
        start_upserts(feed, lake, [DAILY_SALES], arrivals.checkpoint).awaitTermination()

    run_stream(2, 0)
    with stopped_at(Lake, "write_summary", after=True):
        run_stream(4)
    run_stream(3, 1)
    assert_matches_sql(
        lake.read(DAILY_SALES), streams.REVISED_DAILY_SALES_SQL, arrivals.data_dir
    )


def test_hourly_metrics_include_late_rows(spark, arrivals):
    table = SnapshotTable(spark, arrivals.output)

    def run_stream(*batch_indices, checkpoint=arrivals.checkpoint):
        start_quality_monitor(
            arrivals.land(*batch_indices), table, checkpoint
        ).awaitTermination()

    run_stream(3, 4)
    with stopped_at(SnapshotTable, "write", after=True):
        run_stream(0)
    run_stream(2, 1)
    assert_matches_sql(table.read(), streams.HOURLY_ISSUES_SQL, arrivals.data_dir)
    with pytest.raises(Exception, match="another checkpoint"):
        run_stream(checkpoint=arrivals.checkpoint + "-other")


def test_year_old_file_arriving_after_restart_is_read_exactly_once(spark, arrivals):
    table = SnapshotTable(spark, arrivals.output)
    for batch_indices, age in [((0, 1, 2, 3), 0), ((4,), SECONDS_PER_YEAR), ((), 0)]:
        feed = arrivals.land(*batch_indices, age=age)
        start_quality_monitor(feed, table, arrivals.checkpoint).awaitTermination()
    assert_matches_sql(table.read(), streams.HOURLY_ISSUES_SQL, arrivals.data_dir)


def test_state_store_uses_disk_without_changing_session_conf(spark, arrivals):
    original_conf = spark.conf.getAll
    fact = FactTable(spark, arrivals.output)
    query = start_fact_appends(
        arrivals.land(0), fact, arrivals.checkpoint, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert any(Path(arrivals.checkpoint).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
