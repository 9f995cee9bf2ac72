"""Tests that large-table optimizations reduce work without changing results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tests.comparing import assert_same_rows, to_comparable_rows
from tests.samples import (
    create_fact_df,
    create_feed_df,
    make_edge_case_sales,
    create_raw_df,
    make_feed_row,
    make_sale,
)
from tillroll.operators import dealing, history, key_filter
from tillroll.operators.key_filter import KeyBloomFilter
from tillroll.sources.lake import FactTable


def count_plan_operators(df, operator_name, capsys):
    df.explain("formatted")
    return len(
        re.findall(
            rf"^\(\d+\) {operator_name}\b", capsys.readouterr().out, re.MULTILINE
        )
    )


@pytest.mark.parametrize(
    "words, most_matches", [(2**20, 210), (1, 2102)], ids=["roomy", "full"]
)
def test_key_bloom_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words, most_matches
):
    monkeypatch.setattr(key_filter, "_WORDS", words)
    keys_df = spark.range(2102).selectExpr(
        "if(id < 2100, string(id % 2000), NULL) AS key"
    )
    duplicate_filter = KeyBloomFilter.of(keys_df, "key", more_than=1)
    matched_keys = [
        key for (key,) in to_comparable_rows(duplicate_filter.matching(keys_df))
    ]
    assert {None, *map(str, range(100))} <= set(matched_keys) and len(
        matched_keys
    ) <= most_matches
    assert_same_rows(
        duplicate_filter.matching(keys_df).union(duplicate_filter.others(keys_df)),
        keys_df,
    )


@pytest.mark.parametrize("max_packed_tasks", [3, 2], ids=["packed", "one by one"])
def test_repartition_by_index_routes_rows_unchanged_to_target_partition(
    spark, monkeypatch, max_packed_tasks
):
    monkeypatch.setattr(dealing, "_MAX_PACKED_TASKS", max_packed_tasks)
    monkeypatch.setattr(dealing, "_GATHERED_BYTES", 1)
    # The invalid UTF-8 string is synthetic test data.
    input_df = create_raw_df(spark, make_edge_case_sales(300, seed=3)).withColumn(
        "note", expr("string(x'41ff')")
    )
    expected_partition_id = pmod(xxhash64("transaction_id"), lit(3))
    repartitioned_df = dealing.repartition_by_index(
        input_df, 3, xxhash64("transaction_id")
    )
    assert_same_rows(
        repartitioned_df.withColumns(
            {"note": F.hex("note"), "task": spark_partition_id()}
        ),
        input_df.withColumns({"note": F.hex("note"), "task": expected_partition_id}),
    )


def test_large_month_from_one_input_partition_is_written_by_multiple_tasks(
    spark, tmp_path, as_large
):
    date_expr = expr("make_date(2024, 1, cast(id % 31 + 1 AS int))")
    sales_df = spark.range(0, 4000, numPartitions=1).withColumns(
        {
            name: lit(value)
            for name, value in create_fact_df(spark, [make_sale()])
            .first()
            .asDict()
            .items()
        }
        | {
            "transaction_id": md5(col("id").cast("string")),
            "transaction_date": date_expr,
        }
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        assert FactTable(spark, str(tmp_path)).overwrite(sales_df) == 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = list(map(pq.ParquetFile, tmp_path.glob("year=2024/month=1/*.parquet")))
    assert len(files) == 4
    for file in files:
        stored_dates = file.read()["transaction_date"].to_pylist()
        assert stored_dates == sorted(stored_dates) and len(stored_dates) < 1200
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_audit_trail_uses_one_shuffle_for_short_histories(spark, capsys):
    feed_df = create_feed_df(spark, [make_feed_row(1, make_sale(quantity=2))])
    audit_trail_df = history.build_audit_trail(
        create_fact_df(spark, [make_sale()]).localCheckpoint(), feed_df
    )
    assert count_plan_operators(audit_trail_df, "Exchange", capsys) == 1
