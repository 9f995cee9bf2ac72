"""Tests for money, date, number and text expressions, using examples and exact Python arithmetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_comparable_rows
from tests.samples import INFINITY
from tillroll.functions import dates, money, numbers, text
from tillroll.operators.enrichment import PRICE_TIERS, TRANSACTION_SIZES

DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def evaluate(spark, column_fn, *columns):
    """Apply `column_fn` to the given lists of column values and collect the results."""
    table = pa.table({f"c{i}": values for i, values in enumerate(columns)})
    result_df = spark.createDataFrame(table).select(
        column_fn(*map(F.col, table.column_names))
    )
    return [value for (value,) in to_comparable_rows(result_df)]


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, list(expected)))) == expected


def round_half_up(dollars: Fraction) -> float:
    return math.floor(dollars * 100 + Fraction(1, 2)) / 100


def test_line_total_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    prices = [
        0.0,
        1.005,
        1.115,
        0.1 + 0.2,
        1e-9,
        2.5e-7,
        100260045.0,
        123456789012.345,
        1e16,
    ]
    prices += [round(rng.uniform(0, 2000), rng.randrange(9)) for _ in range(1500)]
    prices += [
        math.nextafter(rng.randrange(10**6) / 100 + 0.005, direction)
        for direction in (0, 1e9) * 300
    ]
    quantities = [rng.choice([1, 1, 3, 7, 144, 10**6, 2**31 - 1]) for _ in prices]
    expected = [
        float(
            DECIMAL_CONTEXT.quantize(
                DECIMAL_CONTEXT.multiply(Decimal(repr(price)), quantity),
                Decimal("0.01"),
            )
        )
        for quantity, price in zip(quantities, prices)
    ]
    assert (
        evaluate(spark, money.line_total, pa.array(quantities, pa.int32()), prices)
        == expected
    )


def test_dollars_round_trip_through_cents(spark):
    amounts = [
        0.0,
        0.07,
        0.29,
        1.15,
        9999999999999.99,
        10000000000000.01,
        1e20,
        1e30,
        None,
    ]
    assert (
        evaluate(spark, lambda col: money.to_dollars(money.to_cents(col)), amounts)
        == amounts
    )


def test_sums_do_not_lose_precision_or_overflow(spark):
    amounts_df = spark.range(100_000).selectExpr("0.1d AS small", "9e12d AS large")
    sums_df = amounts_df.agg(
        *(money.to_dollars(money.sum_cents(name)) for name in amounts_df.columns)
    )
    assert to_comparable_rows(sums_df) == [(10_000.0, 9e17)]


def test_mean_amount_avoids_double_rounding(spark):
    groups = [
        (201, 2),
        (0, 3),
        (100, 3),
        (10**12 // 2 - 1, 10**12),
        (10**12 // 2, 10**12),
    ]
    cents, counts = zip(*groups)
    means = evaluate(
        spark,
        lambda total, count: money.mean_amount(total.cast(money.CENTS_TYPE), count),
        cents,
        counts,
    )
    assert means == [
        round_half_up(Fraction(total, 100 * count)) for total, count in groups
    ]


def test_mean_price_uses_sub_cent_precision(spark):
    sums = [2.01, 2.0099999, 1.1149999999999998, 1.115]
    counts = [2, 2, 1, 1]
    means = evaluate(
        spark,
        lambda total, count: money.mean_price(money.to_decimal_price(total), count),
        sums,
        counts,
    )
    assert means == [1.01, 1.0, 1.11, 1.12]


def test_dollar_text_formats_currency(spark):
    assert_maps(
        spark, money.dollar_text, {1234.5: "$1,234.50", 0.0: "$0.00", None: None}
    )


def test_strict_date_parses_only_valid_dates_in_the_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    assert_maps(spark, dates.strict_date, dict.fromkeys(invalid) | valid)


def test_strict_date_enforces_custom_format(spark):
    invalid = dict.fromkeys(["5.1.2024", "30.02.2024", "2024-01-05", "05.01.2024 "])
    expected = invalid | {"05.01.2024": date(2024, 1, 5)}
    assert_maps(spark, lambda col: dates.strict_date(col, "dd.MM.yyyy"), expected)


def test_day_names(spark):
    expected = {date(2024, 1, 14): "Sunday", date(2024, 1, 20): "Saturday", None: None}
    assert_maps(spark, dates.day_name, expected)


def test_parse_int(spark):
    invalid = dict.fromkeys(["1.0", " 1", "three", "", "2147483648", "٣", None])
    assert_maps(
        spark, numbers.parse_int, invalid | {"+2": 2, "003": 3, "-2147483648": -(2**31)}
    )


def test_parse_double(spark):
    invalid = dict.fromkeys(
        ["$4.99", "4,99", "1.5d", "0x1p3", "inf", ".", "1e", "\t1", ""]
    )
    valid = {
        " 1.25e2 ": 125.0,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": "NaN",
        "-Infinity": -INFINITY,
    }
    assert_maps(
        spark,
        lambda col: numbers.parse_double(col, numbers.SPACE_PADDING),
        invalid | valid,
    )


def test_band_lower_bounds_are_inclusive(spark):
    tiers = {49.999: "Budget", 50.0: "Mid-Range", 199.99: "Mid-Range", 200.0: "Premium"}
    assert_maps(
        spark,
        PRICE_TIERS.label,
        tiers | {499.99: "Premium", 500.0: "Luxury", None: None},
    )
    sizes = {99.99: "Small", 100.0: "Medium", 499.99: "Medium", 500.0: "Large"}
    assert_maps(spark, TRANSACTION_SIZES.label, sizes)


@pytest.mark.parametrize(
    "labels, bounds", [(("a", "b"), (1, 2)), (("a", "b", "c"), (2, 1))]
)
def test_inconsistent_bands_raise(labels, bounds):
    with pytest.raises(ValueError):
        numbers.Bands(labels, bounds)


def test_only_the_first_character_is_capitalized(spark):
    expected = {
        "pet care": "Pet care",
        "tV": "TV",
        "épice": "Épice",
        "$5 bin": "$5 bin",
        "": "",
    }
    assert_maps(spark, text.capitalize_first, expected | {None: None})


def test_words_returns_distinct_lowercase_tokens(spark):
    assert_maps(
        spark, text.words, {'Größe 12" pan, PAN': ("größe", "12", "pan"), "-": ()}
    )
