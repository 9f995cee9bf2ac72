"""Tests for query edge cases against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from tests.comparing import to_comparable_rows
from tests.samples import INFINITY, NAN, make_feed_row, make_sale, write_tables
from tillroll.queries import analytics, cleaning, quality, summaries


def sales(columns: str, *rows: tuple) -> list[dict]:
    """Build valid $10 sales with IDs T0, T1, ..., overriding `columns` with each row's values."""
    return [
        make_sale(f"T{i}", **dict(zip(columns.split(), row)))
        for i, row in enumerate(rows)
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, raw, expected, feed=(), columns="*"):
        result = query(spark, write_tables(tmp_path, raw, list(feed), []))
        assert Counter(to_comparable_rows(result.select(*columns.split()))) == Counter(
            expected
        )

    return assert_query_result


def test_union_batches_deduplicates_without_batch_priority(check):
    raw = [
        make_sale("A", quantity=2),
        make_sale("B", unit_price=NAN),
        make_sale(None, customer_id=None),
    ]
    feed_sales = [
        make_sale("A", quantity=3),
        make_sale("a"),
        make_sale("B", unit_price=INFINITY),
    ]
    feed_sales.append(make_sale(None, quantity=-4))
    expected = [("A", 2, 10.0), ("a", 1, 10.0), ("B", 1, INFINITY), (None, -4, 10.0)]
    feed = [make_feed_row(i, row) for i, row in enumerate(feed_sales)]
    check(
        cleaning.union_batches,
        raw,
        expected,
        feed,
        "transaction_id quantity unit_price",
    )


def test_repair_counts_include_only_published_sales(check):
    repaired = make_sale(
        "A", category=" toys", quantity=None, transaction_date="2024-02-30"
    )
    unchanged = make_sale(
        "B", region="North\t", category="$2 bin", transaction_date=None
    )
    raw = [repaired, repaired, unchanged, make_sale("C", quantity=0, category=None)]
    applied_repairs = [
        "trim_category",
        "capitalize_category",
        "default_quantity",
        "drop_bad_date",
    ]
    unused_repairs = "trim_product_name trim_region trim_payment_method default_category default_price"
    expected = [
        *((name, 1) for name in applied_repairs),
        *((name, 0) for name in unused_repairs.split()),
    ]
    check(cleaning.cleaning_repair_counts, raw, expected)


def test_delivery_quality_gate_thresholds_are_inclusive(check):
    null_sale = make_sale(store_id=None, category=None)
    bad_date_sale = make_sale(transaction_date="2024-1-5")
    deliveries = [
        [make_sale()] * 9,
        [make_sale()] * 10,
        [null_sale] + [make_sale()] * 19,
        [null_sale] + [make_sale()] * 15,
    ]
    deliveries.append([bad_date_sale] + [make_sale()] * 9)
    feed = [
        make_feed_row(100 * batch_id + i, row, batch_id=batch_id)
        for batch_id, rows in enumerate(deliveries)
        for i, row in enumerate(rows)
    ]
    expected = [
        (0, 9, None, 0.0, 0, False),
        (1, 10, None, 0.0, 0, True),
        (2, 20, "category", 5.0, 0, True),
        (3, 16, "category", 6.25, 0, False),
        (4, 10, None, 0.0, 1, False),
    ]
    check(quality.delivery_quality_gate, [], expected, feed)


def test_non_negative_check_flags_only_values_below_zero(check):
    raw = sales(
        "quantity unit_price", (0, -0.0), (None, NAN), (1, -INFINITY), (1, -0.01)
    )
    check(
        quality.check_non_negative,
        raw,
        [("quantity", 0, True), ("unit_price", 2, False)],
    )


def test_allowed_values_check_requires_exact_region_match(check):
    regions = [
        "North",
        "South",
        "East",
        "West",
        " East",
        " East",
        "west",
        "West\t",
        None,
    ]
    expected = [
        (" East", 2, True),
        ("west", 1, False),
        ("West\t", 1, False),
        (None, 1, False),
    ]
    check(quality.check_allowed_values, sales("region", *zip(regions)), expected)


def test_key_conflicts_break_main_variant_ties_by_name(check):
    raw = sales("product_name region", ("Mug", "North"), ("Cup", None), (None, None))
    expected = [
        ("product", "P1", 3, "Cup", "Kitchenware", 10.0, 20.0),
        ("store", "S1", 2, None, None, 20.0, 10.0),
    ]
    check(summaries.summary_key_conflicts, raw, expected)


def test_monthly_growth_is_null_after_month_without_sales(check):
    rows = [("2023-03-31", "A", 2), ("2023-12-31", "A", 4), ("2024-01-01", "A", 1)]
    rows += [("2024-01-09", "B", 3), ("2024-03-01", "A", 5)]
    raw = sales("transaction_date category quantity", *rows)
    expected = [
        ("A", 2023, 3, 20.0, 1.0, None, None),
        ("A", 2023, 12, 40.0, 1.0, None, None),
        ("A", 2024, 1, 10.0, 0.25, 0.25, None),
        ("B", 2024, 1, 30.0, 0.75, None, None),
        ("A", 2024, 3, 50.0, 1.0, None, 2.5),
    ]
    check(analytics.monthly_category_growth, raw, expected)


def test_sales_cube_distinguishes_subtotals_from_null_groups(check):
    by_region = [
        (level, *group) for level in (0, 1, 4, 5) for group in [("North", 1), (None, 2)]
    ]
    expected = by_region + [(level, None, 3) for level in (2, 3, 6, 7)]
    raw = sales("region quantity", ("North", 1), (None, 2))
    check(
        analytics.sales_cube,
        raw,
        expected,
        columns="rollup_level region total_units_sold",
    )


def test_tier_lower_bounds_are_inclusive(check):
    raw = sales(
        "quantity unit_price", (1, 49.99), (1, 50.01), (2, 50.0), (1, 300.0), (1, 500.0)
    )
    expected = [
        ("Kitchenware", "Budget", 1, 0, 0, 49.99, 0.04999),
        ("Kitchenware", "Mid-Range", 1, 1, 0, 150.01, 0.15001),
        ("Kitchenware", "Premium", 0, 1, 0, 300.0, 0.3),
        ("Kitchenware", "Luxury", 0, 0, 1, 500.0, 0.5),
    ]
    check(analytics.price_tier_size_mix, raw, expected)


def test_weekday_average_excludes_days_without_sales(check):
    rows = [("2024-01-07", 1.0), ("2024-01-07", 1.0), ("2024-01-28", 0.01), (None, 9.0)]
    raw = sales("transaction_date unit_price", *rows)
    check(
        analytics.weekday_sales_pattern, raw, [("North", 1, "Sunday", 2, 3, 2.01, 1.01)]
    )


def test_rolling_windows_cover_exactly_7_and_28_days(check):
    dates = ["2023-12-31", "2024-01-06", "2024-01-07", "2024-01-27", "2024-01-28"]
    raw = sales("transaction_date quantity", *zip(dates, [1, 2, 4, 8, 16]))
    expected = [
        (10, 10, 10),
        (30, 30, 20),
        (60, 70, 60),
        (80, 150, 140),
        (240, 300, 300),
    ]
    columns = "revenue_7d revenue_28d revenue_ytd"
    check(analytics.store_rolling_revenue, raw, expected, columns=columns)


def test_tied_stores_share_a_rank(check):
    stores = [
        ("A", None, 2),
        ("B", None, 2),
        ("C", None, 1),
        ("A", "East", 1),
        (None, None, 9),
    ]
    expected = [
        (None, "A", 20, 1, 0.4),
        (None, "B", 20, 1, 0.4),
        (None, "C", 10, 3, 0.2),
    ]
    raw = sales("store_id region quantity", *stores)
    check(analytics.store_rank_in_region, raw, [*expected, ("East", "A", 10, 1, 1.0)])


def test_top_products_breaks_ties_by_lowest_product_id(check):
    raw = sales("product_id quantity", *zip("zyxwaB", [5, 4, 3, 2, 1, 1]), (None, 9))
    expected = list(enumerate("zyxwB", 1))
    check(
        analytics.top_products_per_region_month,
        raw,
        expected,
        columns="position product_id",
    )


def test_abc_classes_end_at_exactly_80_and_95_percent(check):
    raw = sales(
        "product_id quantity", ("a", 79), ("b", 1), ("a", 1), ("c", 15), ("d", 4)
    )
    expected = [("a", 0.8, "A"), ("c", 0.95, "B"), ("d", 0.99, "C"), ("b", 1.0, "C")]
    columns = "product_id cumulative_share abc_class"
    check(analytics.product_abc_classes, raw, expected, columns=columns)


def test_price_exactly_ten_times_median_is_not_an_outlier(check):
    p1_rows = [("P1", price) for price in (0.0, 0.06, 0.07, 0.7, 0.8, 7.0, 7.01)]
    raw = sales("product_id unit_price", *p1_rows, *[("P2", 1.0)] * 3, ("P2", 99.0))
    expected = [("T1", "P1", 0.06, 0.7, "low"), ("T6", "P1", 7.01, 0.7, "high")]
    check(analytics.price_outliers, raw, expected)


def test_equal_rfm_values_get_equal_scores(check):
    included = [
        ("A", "2024-12-31"),
        ("A", "2024-12-01"),
        ("B", "2024-12-30"),
        ("C", "2024-12-30"),
    ]
    excluded = [("B", "2025-01-01"), ("CUST000000000", "2024-12-31")]
    expected = [
        ("A", 0, 2, 20, 4, 4, 4),
        ("B", 1, 1, 10, 1, 1, 1),
        ("C", 1, 1, 10, 1, 1, 1),
    ]
    raw = sales("customer_id transaction_date", *included, *excluded)
    check(analytics.customer_rfm_scores, raw, expected)


def test_cohort_retention_uses_calendar_months(check):
    visits = [
        ("A", "2023-12-31"),
        ("B", "2023-12-01"),
        ("A", "2024-02-01"),
        ("A", "2024-02-29"),
    ]
    expected = [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 20.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5, 20.0),
    ]
    check(
        analytics.cohort_retention,
        sales("customer_id transaction_date", *visits),
        expected,
    )


def test_same_day_purchases_are_ordered_by_transaction_id(check):
    raw = [
        make_sale(None),
        make_sale("a"),
        make_sale("B"),
        make_sale("A", transaction_date="2024-03-01"),
    ]
    expected = [("B", 1, None, 10), ("a", 2, 0, 20), (None, 3, 0, 30), ("A", 4, 46, 40)]
    columns = "transaction_id purchase_no days_since_previous running_spent"
    check(analytics.customer_purchase_history, raw, expected, columns=columns)


def test_revenue_bridge_reconciles_when_prior_year_prices_are_rounded(check):
    sold_both_years = [("P1", "2023-01-01", 2, 0.025), ("P1", "2024-12-31", 3, 1.0)]
    sold_one_year = [
        ("P2", "2023-06-01", 1, 7),
        (None, "2024-06-01", 1, 2),
        ("P2", "2025-01-01", 1, 9),
    ]
    raw = sales(
        "product_id transaction_date quantity unit_price",
        *sold_both_years,
        *sold_one_year,
    )
    check(
        analytics.revenue_price_volume_bridge,
        raw,
        [("Kitchenware", 7.05, 0.03, 2.92, 2, 7, 5)],
    )
