"""Tests for SQL over published outputs, lookups, typed catalog tables and database loads."""

import json
import os
from decimal import Decimal

import pytest

from tests.comparing import to_comparable_rows
from tests.samples import create_fact_df, make_edge_case_sales, make_sale
from tillroll.operators import constraints
from tillroll.operators.constraints import FACT_TABLE
from tillroll.operators.summaries import CUSTOMER_SUMMARY, DAILY_SALES
from tillroll.queries.cleaning import ENRICHED_SALES_SQL
from tillroll.sources.database import Database, DatabaseLoadError

ROWS = [
    *make_edge_case_sales(200, seed=10),
    make_sale(
        "renamed-1", product_id="renamed", product_name="n" * 256, unit_price=900.0
    ),
    make_sale("renamed-2", product_id="renamed", product_name="Best", unit_price=20.0),
    make_sale("renamed-3", product_id="renamed", product_name="Also", unit_price=19.0),
    make_sale("item-code", unit_price=99999999.995),
]


def test_conform_rounds_prices_and_returns_null_on_overflow(spark):
    prices = {"T1": 1.005, "T2": 99999999.994, "T3": 99999999.995, "T4": 1e10}
    sales = create_fact_df(
        spark, [make_sale(txn_id, unit_price=price) for txn_id, price in prices.items()]
    )
    conformed = constraints.conform(sales, FACT_TABLE).orderBy("transaction_id")
    assert to_comparable_rows(conformed.select("unit_price", "total_amount")) == [
        (Decimal("1.01"), Decimal("1.01")),
        (Decimal("99999999.99"), Decimal("99999999.99")),
        (None, Decimal("100000000.00")),
        (None, None),
    ]


@pytest.mark.parametrize("keep_definition", [False, True])
def test_replace_table_overwrites_all_rows(spark, keep_definition):
    database = Database.in_memory()
    for row_count in (5, 3, 0):
        assert (
            database.replace_table("numbers", spark.range(row_count), keep_definition)
            == row_count
        )


def test_replace_table_retries_then_fails_on_row_count_mismatch(spark, monkeypatch):
    row_counts = iter([7, 5, 7, 7, 7])
    monkeypatch.setattr(Database, "count", lambda *args: next(row_counts))
    assert Database.in_memory().replace_table("numbers", spark.range(5)) == 5
    with pytest.raises(DatabaseLoadError):
        Database.in_memory().replace_table("numbers", spark.range(5))
