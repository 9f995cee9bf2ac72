"""Tests for the batch job: outputs, logging, input validation, restarts and atomic releases."""

import logging
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, to_comparable_rows
from tests.samples import (
    get_parquet_mtimes,
    create_fact_df,
    make_edge_case_sales,
    create_raw_df,
    make_sale,
)
from tillroll.operators.summaries import (
    DAILY_SALES,
    SALES_BY_CATEGORY,
    SALES_BY_REGION,
    SUMMARIES,
)
from tillroll.plans import batch, releases, report
from tillroll.sources.lake import Lake

TEN_SALES = [make_sale(f"T{i}", transaction_date="2019-05-01") for i in range(10)]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def test_publish_writes_fact_table_and_sorted_summaries(
    spark, lake, many_tasks, caplog
):
    rows = make_edge_case_sales(400, seed=6)
    with caplog.at_level(logging.INFO, "tillroll"):
        result = batch.publish(create_raw_df(spark, rows), lake)
    expected_df = create_fact_df(spark, rows)

    assert_same_rows(lake.fact.read(), expected_df)
    partitions = {Path(name).parts[:-1] for name in get_parquet_mtimes(lake.fact_path)}
    assert ("year=2024", "month=1") in partitions
    assert (
        "year=__HIVE_DEFAULT_PARTITION__",
        "month=__HIVE_DEFAULT_PARTITION__",
    ) in partitions
    for summary in SUMMARIES:
        files = sorted(Path(lake.root, "aggregations", summary.name).glob("*.parquet"))
        stored_summary = pa.concat_tables(map(pq.read_table, files))
        assert to_comparable_rows(stored_summary) == to_comparable_rows(
            summary.of(lake.fact.read())
        )
    assert (result.status, lake.status()) == ("success", "success")
    assert (result.records_extracted, result.records_processed) == (
        400,
        expected_df.count(),
    )
    assert {"Extracted 400 rows", f"Cleaned to {expected_df.count()} rows"} < set(
        caplog.messages
    )


def test_outputs_are_empty_when_all_sales_are_invalid(spark, lake):
    result = batch.publish(
        create_raw_df(spark, [row | {"quantity": 0} for row in TEN_SALES]), lake
    )
    assert result.records_processed == 0
    assert [row[1:] for row in to_comparable_rows(batch.measure_outputs(lake))] == [
        (0, 0.0)
    ] * 8


def test_report_renders_expected_text(spark):
    sales_df = create_fact_df(
        spark,
        [make_sale("T1", unit_price=1234.5), make_sale("T2", region=None, quantity=2)],
    )
    text = report.render(
        report.build_report(sales_df), made_at=datetime(2025, 3, 1, 6, tzinfo=UTC)
    )
    assert text.splitlines() == [
        "Sales report, made 2025-03-01 06:00:00+00:00",
        "",
        "All sales",
        "  transactions    revenue  avg value",
        "             2  $1,254.50    $627.25",
        "",
        "Leading categories",
        "  label        transactions  units    revenue  avg value  avg unit price",
        "  Kitchenware             2      3  $1,254.50    $627.25         $622.25",
        "",
        "Regions",
        "  label  transactions  units    revenue  avg value",
        "  North             1      1  $1,234.50  $1,234.50",
        "  -                 1      2     $20.00     $20.00",
        "",
        "Leading products",
        "  label  category     units    revenue",
        "  Mug    Kitchenware      3  $1,254.50",
    ]


def test_large_price_is_summed_and_overflow_leaves_fact_table_intact(spark, lake):
    batch.publish(
        create_raw_df(spark, [*TEN_SALES[1:], make_sale("huge", unit_price=1e20)]), lake
    )
    assert lake.read(SALES_BY_CATEGORY).first()[3:] == (1e20, 1e19, 1e19)
    mtimes_before = get_parquet_mtimes(lake.root)
    with pytest.raises(Exception, match="too large to be summed"):
        batch.publish(
            create_raw_df(spark, [*TEN_SALES, make_sale("absurd", unit_price=1e300)]),
            lake,
        )
    assert get_parquet_mtimes(lake.root) == mtimes_before


def test_bloom_filter_size_adapts_to_small_files(spark, lake):
    lake.fact.overwrite(create_fact_df(spark, [make_sale()]))
    [file] = Path(lake.fact_path).rglob("*.parquet")
    assert file.stat().st_size < 250_000
