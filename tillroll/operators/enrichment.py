"""Enrichment of cleaned sales with total amount, calendar fields and price and size bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, month, year

from tillroll.functions.dates import day_name
from tillroll.functions.money import line_total
from tillroll.functions.numbers import Bands

# Tiers by unit price and sizes by transaction amount, with their bounds in dollars.
PRICE_TIERS = Bands(
    labels=("Budget", "Mid-Range", "Premium", "Luxury"), bounds=(50, 200, 500)
)
TRANSACTION_SIZES = Bands(labels=("Small", "Medium", "Large"), bounds=(100, 500))


def enrich(
    sales: DataFrame,
    price_tiers: Bands = PRICE_TIERS,
    transaction_sizes: Bands = TRANSACTION_SIZES,
) -> DataFrame:
    """Add the fact table's seven derived columns. Supports streaming DataFrames.

    `day_of_week` starts at 1 for Sunday. Calendar fields are null if the transaction date is null.
    """
    transaction_date = col("transaction_date")
    derived_columns = {
        "total_amount": line_total(col("quantity"), col("unit_price")),
        "year": year(transaction_date),
        "month": month(transaction_date),
        "day_of_week": dayofweek(transaction_date),
        "day_name": day_name(transaction_date),
        "price_tier": price_tiers.label(col("unit_price")),
    }
    size_label = transaction_sizes.label(col("total_amount"))
    return sales.withColumns(derived_columns).withColumn("transaction_size", size_label)
