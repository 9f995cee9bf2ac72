"""Schemas for raw sales, the change feed and the published fact table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTION_ID = "transaction_id"

# Placeholder ID that point-of-sale systems assign to sales with no known customer.
WALK_IN_CUSTOMER = "CUST000000000"

# Sale fields, in CSV column order.
_SALE_FIELDS = {
    "transaction_id": StringType(),
    "customer_id": StringType(),
    "product_id": StringType(),
    "product_name": StringType(),
    "category": StringType(),
    "quantity": IntegerType(),
    "unit_price": DoubleType(),
    "transaction_date": StringType(),
    "store_id": StringType(),
    "region": StringType(),
    "payment_method": StringType(),
}

# Ingestion metadata added when the feed receives a record.
_FEED_METADATA_FIELDS = {
    "feed_id": LongType(),
    "batch_id": LongType(),
    "received_at": TimestampType(),
}

# Derived columns added to cleaned sales during enrichment.
_DERIVED_FIELDS = {
    "total_amount": DoubleType(),
    "year": IntegerType(),
    "month": IntegerType(),
    "day_of_week": IntegerType(),
    "day_name": StringType(),
    "price_tier": StringType(),
    "transaction_size": StringType(),
}


def _build_schema(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_SCHEMA = _build_schema(_SALE_FIELDS)
FEED_SCHEMA = _build_schema(_FEED_METADATA_FIELDS | _SALE_FIELDS)
FACT_SCHEMA = _build_schema(
    _SALE_FIELDS | {"transaction_date": DateType()} | _DERIVED_FIELDS
)

SALE_COLUMNS = tuple(RAW_SCHEMA.names)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
