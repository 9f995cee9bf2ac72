"""Tests that partition sizes stay bounded as the table grows."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparing import assert_same_rows, to_comparable_rows
from tillroll.operators import key_filter, ranking


def get_max_partition_rows(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("size", [3000, 30_000])
def test_hash_counts_are_exact_with_bounded_partition_size(spark, monkeypatch, size):
    monkeypatch.setattr(key_filter, "_BUCKET_ROWS", 1000)
    monkeypatch.setattr(key_filter, "_GATHERED_BATCHES", 1)
    ids = spark.range(0, size, numPartitions=2)
    hashes = ids.selectExpr("xxhash64(if(id % 3 = 0, NULL, id % 25000)) AS hash")
    hash_counts = key_filter._count_hashes(hashes, size)
    assert_same_rows(hash_counts, hashes.groupBy("hash").count())
    assert get_max_partition_rows(hash_counts) <= 1000


def test_empty_table_has_no_duplicate_keys(spark):
    assert key_filter.KeyBloomFilter.of(spark.range(0), "id", more_than=1).is_empty()


@pytest.mark.parametrize("size", [3000, 30_000])
def test_running_totals_split_large_group_into_bounded_partitions(
    spark, monkeypatch, size
):
    monkeypatch.setattr(ranking, "_SLICE_ROWS", 1000)
    df = spark.range(size).withColumn("account", lit(None).cast("string"))
    totals = ranking.with_running_totals(
        df, ["account"], [col("id")], {"ids": col("id")}, {"last": col("id")}
    )
    assert sorted(
        to_comparable_rows(
            totals.select("id", "ids_before", "ids_overall", "last_before")
        )
    ) == [
        (n, n * (n - 1) // 2, size * (size - 1) // 2, n - 1 if n else None)
        for n in range(size)
    ]
    assert get_max_partition_rows(totals) <= 2000
