"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "spans",
    "node",
    "digest",
    "hash",
    "count",
    "a.b",
)

EDGE_CASE_TEXTS = [
    *(None, "", " ", " \t\r\n\x0b\x0c", "word", "  two  words \n", "\x00\x01\x7f"),
    "it's they'LL 1234567 3.14 a_b c  d   e\u0085f\x1cg \x1dh",
    "naïve é Straße ΣΊΣΥΦΟΣ 漢字かな 🛒🧺 ﻿�",
    "before<|endoftext|>after\n\n\n  indented\r\n",
]


def words(count: int, seed: int) -> list[str]:
    """Generate random lowercase words with few duplicates."""
    rng = random.Random(seed)
    letters = "bcdfghjklmnpqrstvwxzé"
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    """Generate a text of `word_count` random words."""
    return " ".join(words(word_count, seed))


def make_edge_case_documents() -> list[Document]:
    """Return rows with null, blank, unusual and long texts, null IDs, and duplicate rows and IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, generate_text(60_000, seed=9100)),
        (9101, "x" * 20_000),
        *[(9102, generate_text(30, seed=9102))] * 2,
        *((9103, generate_text(30, seed)) for seed in (9103, 9104)),
        (-(2**63), generate_text(30, seed=9105)),
        (None, generate_text(30, seed=9106)),
        (None, None),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions and the `CONFLICTING_COLUMNS` appended."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` rows."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def add_conflicting_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the `CONFLICTING_COLUMNS` values to each row to match the output of `create_df`."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def nulls_last(row_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return row_id is None, row_id or 0


def compute_connected_components(
    ids: list[int | None], adjacency: list[list[int]]
) -> list[int | None]:
    """Return the lowest ID in each row's connected component, given its neighbors' row indices."""
    component_ids = {}
    for root in sorted(range(len(ids)), key=lambda node: nulls_last(ids[node])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += adjacency[node]
    return [component_ids[node] for node in range(len(ids))]
