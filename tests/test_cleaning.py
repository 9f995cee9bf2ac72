"""Example-based tests for the cleaning, enrichment and summary business rules."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import desc

from tests.comparing import assert_same_rows, to_comparable_rows
from tests.samples import (
    INFINITY,
    NAN,
    create_fact_df,
    make_edge_case_sales,
    create_raw_df,
    make_sale,
)
from tillroll.operators import cleaning, diagnostics, summaries
from tillroll.schema import FACT_SCHEMA


def test_sale_is_cleaned_and_enriched(spark):
    raw_sale = make_sale(
        " t1", category=" pet care ", region=" North\t", quantity=3, unit_price=1.115
    )
    fact_df = create_fact_df(spark, [raw_sale | {"transaction_date": "2024-01-14"}])
    assert fact_df.schema.simpleString() == FACT_SCHEMA.simpleString()
    assert fact_df.first().asDict() == raw_sale | {
        "category": "Pet care",
        "region": "North\t",
        "transaction_date": date(2024, 1, 14),
        "total_amount": 3.35,
        "year": 2024,
        "month": 1,
        "day_of_week": 1,
        "day_name": "Sunday",
        "price_tier": "Budget",
        "transaction_size": "Small",
    }


def test_defaults_fill_nulls_but_not_empty_strings(spark):
    rows = [
        make_sale("T1", category=None, quantity=None, unit_price=None),
        make_sale("T2", category="  "),
    ]
    cleaned_df = cleaning.clean(create_raw_df(spark, rows)).select(
        "category", "quantity", "unit_price"
    )
    assert sorted(to_comparable_rows(cleaned_df)) == [
        ("", 1, 10.0),
        ("Unknown", 1, 0.0),
    ]


def test_invalid_amounts_are_rejected_with_a_reason(spark):
    rows = [
        make_sale(f"q{value}", quantity=value, unit_price=-1.0) for value in (0, -1)
    ]
    rows += [
        make_sale(f"p{value}", unit_price=value)
        for value in (-0.01, NAN, INFINITY, 0.0, -0.0)
    ]
    raw_df = create_raw_df(spark, rows)
    assert {row.transaction_id for row in cleaning.clean(raw_df).collect()} == {
        "p0.0",
        "p-0.0",
    }
    assert dict(
        to_comparable_rows(
            diagnostics.find_rejected_rows(raw_df).groupBy("reason").count()
        )
    ) == {
        "bad_quantity": 2,
        "bad_price": 3,
    }


def test_deduplicate_keeps_first_row_in_code_point_order_with_nulls_last(spark):
    duplicates = [
        make_sale(None, customer_id=customer_id) for customer_id in (None, "🛒", "Ｃ")
    ]
    duplicates += [make_sale("T2", unit_price=price) for price in (None, NAN, INFINITY)]
    deduplicated_df = cleaning.deduplicate(create_raw_df(spark, duplicates)).select(
        "customer_id", "unit_price"
    )
    assert sorted(to_comparable_rows(deduplicated_df)) == [
        ("C1", INFINITY),
        ("Ｃ", 10.0),
    ]


def test_deduplicate_accepts_custom_ordering(spark):
    duplicates_df = create_raw_df(
        spark, [make_sale(quantity=-1), make_sale(quantity=5)]
    )
    assert cleaning.deduplicate(duplicates_df, [desc("quantity")]).first().quantity == 5


def test_transaction_is_dropped_when_deduplication_keeps_an_invalid_row(spark):
    duplicates_df = create_raw_df(
        spark, [make_sale(quantity=-1), make_sale(quantity=5), make_sale(quantity=5)]
    )
    assert cleaning.clean(duplicates_df).isEmpty()
    assert to_comparable_rows(diagnostics.find_duplicate_conflicts(duplicates_df)) == [
        ("T1", 3, 2, "quantity", True)
    ]


def test_output_is_independent_of_input_order_and_duplicates(spark):
    rows = make_edge_case_sales(300, seed=3)
    shuffled_rows = random.Random(3).sample(rows * 2, k=600)
    assert_same_rows(create_fact_df(spark, shuffled_rows), create_fact_df(spark, rows))


def test_null_id_sale_counts_toward_revenue_but_not_category_transactions(spark):
    sales_df = create_fact_df(
        spark, [make_sale("T1", unit_price=1.0), make_sale(None, unit_price=1.01)]
    )
    category_summary_df = summaries.SALES_BY_CATEGORY.of(sales_df)
    assert to_comparable_rows(category_summary_df) == [
        ("Kitchenware", 1, 2, 2.01, 1.01, 1.01)
    ]
    assert to_comparable_rows(summaries.OVERALL_STATS.unordered(sales_df)) == [
        (2, 2.01, 1.01)
    ]


def test_unknown_summary_name_raises():
    with pytest.raises(ValueError, match="sales_by_colour"):
        summaries.get_summaries_by_name(["daily_sales", "sales_by_colour"])
