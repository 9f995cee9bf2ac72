"""Factories for small test datasets. All values, including malformed text, are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.cleaning import clean
from tillroll.operators.enrichment import enrich
from tillroll.schema import FEED_SCHEMA, RAW_SCHEMA, SALE_COLUMNS

NAN, INFINITY = float("nan"), float("inf")
FEED_START = datetime(2025, 1, 1, tzinfo=UTC)

_EXPORT_SCHEMA = pa.schema(
    (name, pa.string()) for name in (*SALE_COLUMNS[-2::-1], "till_note")
)

_EDGE_CASE_VALUES = {
    "transaction_id": [None, "", "TXN-PENDING", " T1", "t1", "T" * 51],
    "customer_id": [
        None,
        "",
        "CUST000000000",
        "CUST000000011",
        " C1",
        "Ｃ",
        "🛒",
        "C" * 51,
    ],
    "product_id": [None, "", "PROD00000007", "p1", "Ｐ5", "🧺", "P" * 51],
    "product_name": [
        None,
        "",
        "  ",
        " Mug ",
        "Mug\t",
        '12" pan, red',
        "🌿" * 255,
        "n" * 256,
    ],
    "category": [
        *(None, "", "  ", " toys ", "TOYS", "Toys\xa0"),
        *("épicerie", "$2 bin", "𐐨ld", "c" * 101),
    ],
    "quantity": [None, 0, -1, 3, 7, 144, 2**31 - 1],
    "unit_price": [
        None,
        0.0,
        -0.01,
        NAN,
        INFINITY,
        -INFINITY,
        1.005,
        1.115,
        0.004,
        49.995,
        500.0,
    ],
    "transaction_date": [
        *(
            None,
            "",
            "soon",
            "2024-1-5",
            "2024-02-30",
            " 2024-01-05",
            "2024-01-05\n",
            "0000-01-01",
        ),
        *("1582-10-10", "2000-01-01", "2024-02-29", "2099-12-31"),
    ],
    "store_id": [None, "", "s1", "S1 ", "S" * 51],
    "region": [None, "", " ", " North", "north", "Online", "R" * 51],
    "payment_method": [None, "", " Cash ", "CASH", "M" * 51],
}
_EDGE_CASE_NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "+2",
        "003",
        "\t7 ",
        "-0",
        "1.0",
        "1.",
        ".5",
        "1e2",
        "1E-2",
        "2147483648",
    ),
    *(
        "three",
        "$4.99",
        "4,99",
        "1.5d",
        "0x10",
        "٣",
        "7\xa0",
        "NaN",
        "nan",
        "Infinity",
        "-Inf",
    ),
]


def make_sale(transaction_id: str | None = "T1", **overrides: object) -> dict:
    """Return a raw sale with valid defaults and the given field overrides."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Mug",
        "category": "Kitchenware",
        "quantity": 1,
        "unit_price": 10.0,
        "transaction_date": "2024-01-15",
        "store_id": "S1",
        "region": "North",
        "payment_method": "Cash",
    } | overrides


def make_feed_row(
    feed_id: int, record: dict, minute: int | None = None, batch_id: int = 1
) -> dict:
    """Return a sale as a feed row received `minute` (default `feed_id`) minutes after `FEED_START`."""
    received_at = FEED_START + timedelta(minutes=feed_id if minute is None else minute)
    return {
        "feed_id": feed_id,
        "batch_id": batch_id,
        "received_at": received_at,
    } | record


def make_csv_line(transaction_id: str = "T1", **overrides: object) -> str:
    """Return a `make_sale` record as a CSV line. Fields are written as is, without quoting."""
    return ",".join(map(str, make_sale(transaction_id, **overrides).values()))


def get_parquet_mtimes(directory: str | Path, below: str = "**") -> dict[str, int]:
    """Return the modification time of each Parquet file under `directory`, by relative path."""
    paths = Path(directory).glob(f"{below}/*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, RAW_SCHEMA), RAW_SCHEMA)


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def create_fact_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return enrich(clean(create_raw_df(spark, rows)))


def write_tables(
    data_dir: Path, raw_rows: list[dict], feed_rows: list[dict], export_rows: list[dict]
) -> str:
    """Write the raw, feed and export tables to `data_dir` as Parquet and return its path."""
    pq.write_table(to_arrow_table(raw_rows, RAW_SCHEMA), data_dir / "raw_sales.parquet")
    pq.write_table(
        to_arrow_table(feed_rows, FEED_SCHEMA), data_dir / "sales_feed.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(export_rows, _EXPORT_SCHEMA),
        data_dir / "sales_export.parquet",
    )
    return str(data_dir)


def make_edge_case_sales(
    num_rows: int, seed: int, ids: int | None = None
) -> list[dict]:
    """Generate raw sales with many ties, duplicate rows and IDs, and about 10% edge-case values."""
    rng = random.Random(seed)
    dates = [
        "2023-01-02",
        "2023-11-15",
        "2023-12-31",
        "2024-01-02",
        "2024-06-09",
        "2024-12-20",
    ]
    rows = []
    while len(rows) < num_rows:
        product_index = rng.randrange(12)
        row = make_sale(
            f"T{rng.randrange(ids or 3 * num_rows)}",
            customer_id=f"C{rng.randrange(12)}",
            product_id=f"P{product_index}",
            product_name=f"Item {product_index}",
            category=("Kitchenware", "Toys", "Audio")[product_index % 3],
            quantity=rng.randint(1, 3),
            unit_price=(0.07, 0.7, 50.0, 99.99, 200.0, 500.0)[product_index % 6],
            transaction_date=rng.choice(dates),
            store_id=rng.choice(["S1", "S2"]),
            region=rng.choice(["North", "South"]),
            payment_method=rng.choice(["Cash", "Card"]),
        )
        row |= {
            column: rng.choice(values)
            for column, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.1
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows[:num_rows]


def make_edge_case_feed(num_rows: int, seed: int, ids: int) -> list[dict]:
    """Return `make_edge_case_sales` rows as a feed with tied and out-of-order `received_at` values."""
    rng = random.Random(seed)
    return [
        make_feed_row(
            feed_id, row, minute=20 * rng.randrange(9), batch_id=int(feed_id**0.5) // 2
        )
        for feed_id, row in enumerate(make_edge_case_sales(num_rows, seed, ids), 1)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write input tables of edge-case rows to `data_dir` and return its path."""
    export_rows = [
        make_sale(quantity=text, unit_price=text, category=text)
        for text in _EDGE_CASE_NUMERIC_STRINGS
    ]
    outlier_sale = make_sale("T-huge", unit_price=123456789.0, quantity=99999)
    raw_rows = [*make_edge_case_sales(900, seed=1, ids=2000), outlier_sale]
    return write_tables(
        data_dir, raw_rows, make_edge_case_feed(400, seed=2, ids=500), export_rows
    )
