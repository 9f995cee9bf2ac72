"""Tests for merging a feed into stored outputs: changed and unchanged data, and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.failures import stopped_at
from tests.samples import get_parquet_mtimes, create_fact_df, make_feed_row, make_sale
from tillroll.operators.summaries import CUSTOMER_SUMMARY, DAILY_SALES, aggregate_totals
from tillroll.plans import upkeep
from tillroll.sources.lake import FactTable, Lake
from tillroll.sources.scratch import stage

EXISTING_SALES = {
    "resent": make_sale("resent", transaction_date="2024-01-10", customer_id="steady"),
    "moved": make_sale("moved", transaction_date="2024-02-10", customer_id="left"),
    "neighbour": make_sale(
        "neighbour", transaction_date="2024-02-11", customer_id=None
    ),
    "voided": make_sale("voided", transaction_date="2024-03-10", customer_id=None),
    "dated": make_sale("dated", transaction_date=None, region="South"),
    None: make_sale(None, transaction_date="2024-02-12"),
}
MOVED_SALE = make_sale(
    "moved", transaction_date="2024-04-10", customer_id="joined", product_name=None
)
NEWLY_DATED_SALE = make_sale("dated", transaction_date="2024-04-11")
NEW_SALE = make_sale("new", transaction_date="2025-01-01", customer_id="steady")
FEED = [
    make_feed_row(1, EXISTING_SALES["resent"]),
    make_feed_row(2, MOVED_SALE, minute=30),
    make_feed_row(3, MOVED_SALE | {"quantity": 9}, minute=20),
    make_feed_row(4, EXISTING_SALES["voided"] | {"quantity": 5}, minute=40),
    make_feed_row(5, EXISTING_SALES["voided"] | {"quantity": 0}, minute=40),
    make_feed_row(6, NEWLY_DATED_SALE),
    make_feed_row(7, NEW_SALE),
    make_feed_row(8, make_sale(None, quantity=7)),
    make_feed_row(9, make_sale("never stored", unit_price=-1.0)),
]
EXPECTED_MERGED_SALES = [
    EXISTING_SALES["resent"],
    EXISTING_SALES["neighbour"],
    EXISTING_SALES[None],
    MOVED_SALE,
    NEWLY_DATED_SALE,
    NEW_SALE,
]


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    lake.fact.overwrite(create_fact_df(spark, EXISTING_SALES.values()))
    lake.write_totals(
        CUSTOMER_SUMMARY, aggregate_totals(lake.fact.read(), "customer_id")
    )
    return lake


def get_fact_file_mtimes(lake):
    return get_parquet_mtimes(lake.fact_path, below="year=*/month=*")


def assert_merged(lake, summaries=(CUSTOMER_SUMMARY,)):
    expected_df = stage(create_fact_df(lake.spark, EXPECTED_MERGED_SALES))
    assert_same_rows(lake.fact.read(), expected_df)
    for summary in summaries:
        assert_same_rows(lake.read(summary), summary.unordered(expected_df))


def test_compaction_merges_small_files_and_preserves_rows(spark, lake):
    for i in range(3):
        lake.fact.append(
            create_fact_df(spark, [make_sale(f"late {i}", transaction_date=None)])
        )
    expected_df = stage(lake.fact.read())
    assert upkeep.compact(lake.fact) == {(None, None)}
    assert_same_rows(lake.fact.read(), expected_df)
    assert len(get_fact_file_mtimes(lake)) == 4


def test_interrupted_compaction_can_be_retried_and_keeps_summaries_current(spark, lake):
    for i in range(2):
        lake.fact.append(create_fact_df(spark, [make_sale(f"late {i}")]))
    expected_df = stage(lake.fact.read())
    lake.write_summary(DAILY_SALES, DAILY_SALES.unordered(expected_df))
    with stopped_at(FactTable, "_swap_in"):
        upkeep.compact(lake.fact)
    next(Path(lake.fact_path, "year=2024/month=1").glob("*.parquet")).unlink()
    upkeep.compact(lake.fact)
    assert_same_rows(lake.fact.read(), expected_df)
    assert len(get_fact_file_mtimes(lake)) == 4 and lake.is_current(DAILY_SALES)
