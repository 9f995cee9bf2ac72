"""Tests that sketch estimates stay within their documented error bounds."""

import bisect

import pytest

from tests.comparing import to_comparable_rows, run_reference_sql
from tillroll.analytics import sketches
from tillroll.queries import analytics
from tillroll.queries.cleaning import WITH_SALES

parametrize_datasets = pytest.mark.parametrize(
    "data", ["large_data", "odd_data", "empty_data"]
)


@parametrize_datasets
def test_distinct_customers(spark, data, request):
    data_dir = request.getfixturevalue(data)
    reference_sql = f"""{WITH_SALES}
    SELECT category, period, count(*), count(DISTINCT customer_id)
    FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), 'all']) AS period FROM sales)
    WHERE customer_id IS NOT NULL AND year IS NOT NULL GROUP BY category, period"""
    expected = sorted(to_comparable_rows(run_reference_sql(reference_sql, data_dir)))
    actual = sorted(
        to_comparable_rows(analytics.approx_distinct_customers(spark, data_dir))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[3] == pytest.approx(expected_row[3], rel=0.05)


@parametrize_datasets
def test_amount_percentiles(spark, data, request):
    data_dir = request.getfixturevalue(data)
    reference_sql = f"{WITH_SALES} SELECT category, list_sort(list(total_amount)) FROM sales GROUP BY 1"
    amounts_by_category = dict(
        to_comparable_rows(run_reference_sql(reference_sql, data_dir))
    )
    actual = analytics.approx_amount_percentiles(spark, data_dir).collect()
    assert sorted(row.category for row in actual) == sorted(amounts_by_category)
    for row in actual:
        sorted_amounts = amounts_by_category[row.category]
        assert row.sale_count == len(sorted_amounts)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.PERCENTILES.items():
            min_rank = bisect.bisect_left(sorted_amounts, row[name]) + 1
            max_rank = bisect.bisect_right(sorted_amounts, row[name])
            tolerance = 0.001 * len(sorted_amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_amounts)
                <= max_rank + tolerance
            )


def check_popular_products(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        product for product, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.001 * total
        assert abs(estimate - exact_counts[product]) <= 0.0005 * total


@parametrize_datasets
def test_popular_products(spark, data, request):
    data_dir = request.getfixturevalue(data)
    reference_sql = f"""{WITH_SALES}
    SELECT product_id, count(*) FROM sales WHERE product_id IS NOT NULL GROUP BY product_id"""
    estimates = dict(
        to_comparable_rows(analytics.approx_popular_products(spark, data_dir))
    )
    check_popular_products(
        estimates, dict(to_comparable_rows(run_reference_sql(reference_sql, data_dir)))
    )


def test_popular_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = (
        "cast(if(id % 3 = 0, -floor(sqrt(id % 40000)), id) as string) AS product_id"
    )
    sales = spark.range(0, 600_000, numPartitions=8).selectExpr(product_id_expr)
    estimates = dict(to_comparable_rows(sketches.find_popular_products(sales)))
    assert estimates
    check_popular_products(
        estimates, dict(to_comparable_rows(sales.groupBy("product_id").count()))
    )


def test_sketching_many_categories_avoids_sort_based_fallback(spark, monkeypatch):
    def count_fallback_tasks(plan_node):
        metric = plan_node.metrics().get("numTasksFallBacked")
        children = plan_node.children()
        node_fallbacks = metric.get().value() if metric.isDefined() else 0
        return node_fallbacks + sum(
            count_fallback_tasks(children.apply(i)) for i in range(children.size())
        )

    def record_fallbacks(df):
        rows = df.collect()
        fallback_counts.append(
            count_fallback_tasks(df._jdf.queryExecution().executedPlan())
        )
        return session.createDataFrame(rows, df.schema)

    session, fallback_counts = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    original_conf = session.conf.getAll
    monkeypatch.setattr(sketches, "stage", record_fallbacks, raising=False)
    date_exprs = "date'2024-01-10' AS transaction_date", "2024 AS year", "1 AS month"
    ids = session.range(0, 6000, numPartitions=2)
    sales = ids.selectExpr(
        "string(id % 200) AS category", "id % 600 AS customer_id", *date_exprs
    )
    assert sorted(
        to_comparable_rows(
            record_fallbacks(sketches.estimate_distinct_customers(sales))
        )
    ) == sorted(
        (str(category), period, 30, 3)
        for category in range(200)
        for period in ("2024-01", "all")
    )
    assert sum(fallback_counts) == 0
    assert session.conf.getAll == original_conf
