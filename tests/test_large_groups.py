"""Tests that operators for skewed keys, large baskets and long chains match brute-force results."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tests.comparing import assert_same_rows, to_comparable_rows
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import Baskets
from tillroll.operators.joins import fits_broadcast, join_null_safe, salted_join
from tillroll.operators.ranking import mark_first, with_position, with_running_totals

pytestmark = pytest.mark.usefixtures("many_tasks")

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Skewed data: half the rows share one key, a sixth have a null key, and some values are null."""
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 <> 0 THEN id % 101 END AS key",
        "nullif(pmod(hash(id), 20), 0) AS value",
    )


def get_max_partition_rows(df):
    partition_ids = [
        row[0] for row in to_comparable_rows(df.select(spark_partition_id(), "*"))
    ]
    return max(Counter(partition_ids).values())


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_functions(spark, skewed, keys):
    order_by = [desc("value"), asc("id")]
    value_col = col("value")
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value_col).over(preceding_window)),
        zeroifnull(F.sum(value_col).over(group_window)),
        F.max("id").over(preceding_window),
    )
    totals_df = with_running_totals(
        skewed, keys, order_by, {"value": value_col}, {"id": col("id")}
    )
    assert_same_rows(totals_df, expected_df)


def test_hot_key_rows_are_numbered_across_multiple_partitions(skewed):
    numbered_df = with_position(skewed, ["key"], [asc("id")])
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.key == 50]
    assert sorted(row.position for row in hot_key_rows) == list(
        range(1, len(hot_key_rows) + 1)
    )
    assert len({row.task for row in hot_key_rows}) >= 3


def test_marks_only_the_first_row_of_each_group(skewed):
    order_by = [asc_nulls_last("value")]
    duplicates_df = skewed.drop("id")
    is_first = row_number().over(Window.partitionBy("key").orderBy(*order_by)) == 1
    assert_same_rows(
        mark_first(duplicates_df, ["key"], order_by),
        duplicates_df.select("*", is_first),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(skewed, how):
    non_null_df = skewed.dropna(subset="key")
    lookup_df = non_null_df.filter("key >= 10").groupBy("key").count()
    salted_df = salted_join(non_null_df, lookup_df, ["key"], "count", ["id"], how)
    unsalted_df = non_null_df.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert get_max_partition_rows(salted_df) < get_max_partition_rows(unsalted_df) * 0.6


def test_salted_join_distributes_hot_key_missing_from_lookup(spark, skewed):
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS name")
    salted_df = salted_join(skewed, lookup_df, ["key"], None, ["id"], "left")
    unsalted_df = skewed.join(lookup_df, "key", "left")
    assert_same_rows(salted_df, unsalted_df)
    assert get_max_partition_rows(salted_df) < get_max_partition_rows(unsalted_df) * 0.6


def test_null_safe_join_matches_null_keys(spark):
    left_df, right_df = (
        spark.sql(f"SELECT explode(array({key}, NULL)) AS key") for key in (1, 2)
    )
    assert to_comparable_rows(join_null_safe(left_df, right_df, ["key"])) == [(None,)]
    assert to_comparable_rows(join_null_safe(left_df, right_df, ["key"], "anti")) == [
        (1,)
    ]


def test_fits_broadcast_respects_spark_config_and_byte_limit(spark):
    assert not fits_broadcast(spark.range(1))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert fits_broadcast(spark.range(10), limit_bytes=2000)
    assert not fits_broadcast(spark.range(100), limit_bytes=2000)
    assert not fits_broadcast(
        spark.sql("SELECT repeat('x', 3000) AS long"), limit_bytes=2000
    )


def create_baskets_df(spark, baskets):
    rows = [
        {"basket": basket_id, "item": item}
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize(
    "max_size, min_baskets, subset_budget",
    [(4, 3, 10**6), (4, 3, 5), (2, 3, 0), (3, 1, 4), (3, 40, 1), (2, 70, 1)],
    ids=[
        "all ordinary",
        "mixed",
        "all oversized",
        "every set",
        "many spared",
        "most spared",
    ],
)
def test_frequent_itemsets_match_brute_force_enumeration(
    spark, max_size, min_baskets, subset_budget
):
    rng = random.Random(max_size + min_baskets)
    sizes = [rng.choice([1, 2, 3, 5, 8, 12]) for _ in range(300)] + [60, 60]
    baskets = [
        [int(rng.paretovariate(0.7)) % 25 for _ in range(size)] for size in sizes
    ]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, max_size + 1)
        for subset in itertools.combinations(sorted(set(basket)), size)
    )
    prepared_baskets = Baskets.of(
        create_baskets_df(spark, baskets), max_size, subset_budget
    )
    expected = sorted(
        entry for entry in support_counts.items() if entry[1] >= min_baskets
    )
    assert any(len(items) == max_size for items, _ in expected)
    assert prepared_baskets.count == len(baskets)
    assert (
        sorted(to_comparable_rows(prepared_baskets.frequent_sets(min_baskets)))
        == expected
    )


def test_oversized_baskets_count_toward_support_without_pair_enumeration(spark):
    baskets = [range(50_000), range(50_000), [1, 2, 3, 4], [7, 8], [9, -1]]
    support_counts = dict(
        to_comparable_rows(
            Baskets.of(create_baskets_df(spark, baskets), max_size=4).frequent_sets(3)
        )
    )
    subsets = [
        subset
        for size in (2, 3, 4)
        for subset in itertools.combinations([1, 2, 3, 4], size)
    ]
    assert support_counts == dict.fromkeys([*subsets, (7, 8)], 3)


def test_oversized_baskets_with_little_overlap_skip_pair_enumeration(spark):
    # Each item is in three baskets, two of them oversized. Enumeration would yield two billion pairs.
    oversized_baskets = [
        [(10_000 * i + offset) % 100_000 for offset in range(20_000)] for i in range(10)
    ]
    baskets = [
        *oversized_baskets,
        *([item] for item in range(100_000)),
        [1, 2],
        [5, 50_000],
        [9_999, 10_000],
    ]
    itemsets_df = Baskets.of(
        create_baskets_df(spark, baskets), max_size=2
    ).frequent_sets(3)
    assert to_comparable_rows(itemsets_df) == [((1, 2), 3)]


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(2500, node) for node in range(2000, 2500)]
    sparse_edges = [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)
    ]
    edges = [*chain_edges, *star_edges, *sparse_edges, (1500, 1500), (1, 0)]
    component_by_node = {node: {node} for node in range(4000)}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)

    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    components_df = connected_components(spark.range(4000).toDF("node"), edges_df)
    assert sorted(to_comparable_rows(components_df)) == [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
