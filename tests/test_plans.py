"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, md5

from tests.samples import create_fact_df, make_sale
from tillroll.operators.summaries import CUSTOMER_SUMMARY
from tillroll.queries import analytics, cleaning, models, quality, summaries
from tillroll.queries.publishing import create_lake_with_fact
from tillroll.sources.lake import FactTable


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def lake(spark, small_data):
    return create_lake_with_fact(spark, small_data)


def get_plan_operators(plan_text):
    """Return the plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def get_plan_detail(plan_text, label):
    return " ".join(re.findall(rf"^{label}: (.*)$", plan_text, re.MULTILINE))


def test_enrichment_partially_deduplicates_before_single_shuffle(
    spark, small_data, plan
):
    operators = get_plan_operators(plan(cleaning.enrich_sales(spark, small_data)))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert not any("Python" in name for name in operators)


def test_all_quality_checks_share_one_scan(spark, small_data, plan):
    assert (
        get_plan_operators(plan(quality.quality_gate(spark, small_data))).count("Scan")
        == 1
    )
    assert (
        get_plan_detail(
            plan(quality.check_min_records(spark, small_data)), "ReadSchema"
        )
        == "struct<>"
    )


def test_top_products_avoids_global_sort(spark, small_data, plan):
    plan_text = plan(summaries.top_products(spark, small_data))
    assert (
        "TakeOrderedAndProject" in get_plan_operators(plan_text)
        and "rangepartitioning" not in plan_text
    )


def test_sales_cube_aggregates_before_expand(spark, small_data, plan):
    operators = get_plan_operators(plan(analytics.sales_cube(spark, small_data)))
    assert operators.index("HashAggregate") < operators.index("Expand")


def test_summary_prunes_columns_and_aggregates_before_shuffle(lake, plan):
    plan_text = plan(CUSTOMER_SUMMARY.unordered(lake.fact.read()))
    assert re.findall(r"(\w+):", get_plan_detail(plan_text, "ReadSchema")) == [
        "transaction_id",
        "customer_id",
        "quantity",
        "transaction_date",
        "total_amount",
    ]
    assert get_plan_operators(plan_text).index("HashAggregate") < get_plan_operators(
        plan_text
    ).index("Exchange")


def test_recommendation_join_is_salted(spark, small_data, plan, many_tasks):
    join_keys = get_plan_detail(
        plan(models.product_recommendations(spark, small_data)), r"Left keys \[3\]"
    )
    assert re.search(r"list#\d+, products_before#\d+L, _salt#", join_keys)


def test_large_month_partition_is_written_as_multiple_date_sorted_files(
    spark, tmp_path
):
    template = create_fact_df(spark, [make_sale()]).first().asDict()
    sales = spark.range(0, 40_000, numPartitions=8).withColumns(
        {name: lit(value) for name, value in template.items()}
        | {
            "transaction_id": md5(col("id").cast("string")),
            "transaction_date": expr("make_date(2024, 1, cast(id % 31 + 1 AS int))"),
        }
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        assert FactTable(spark, str(tmp_path)).overwrite(sales) == 40_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = list(tmp_path.glob("year=2024/month=1/*.parquet"))
    assert len(files) >= 4
    for file in files:
        dates = pq.ParquetFile(file).read()["transaction_date"].to_pylist()
        assert dates == sorted(dates)
