"""Helpers for building document keys and joining findings back to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage

KEY_TYPE = "struct<no_id: boolean, id: bigint, content: bigint>"


def sanitize_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def build_row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a non-null composite `key`, using a content hash to distinguish rows that share an id.

    Keys sort by id, with null ids last.
    """
    row_id = col(id_column).cast("long")
    id_fields = row_id.isNull().alias("no_id"), row_id.alias("id")
    return struct(*id_fields, xxhash64(*content_columns).alias("content")).alias("key")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's `doc_id` and sanitized `text`."""
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's `key` and sanitized `text`."""
    return docs.select(build_row_key("doc_id", "text"), sanitize_text())


def select_key_and_row(docs: DataFrame) -> DataFrame:
    """Select each document's `key` and nest its columns in `row` to avoid name collisions."""
    return docs.select(build_row_key("doc_id", "text"), struct("*").alias("row"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join `select_key_and_row(docs)` with `findings`, which has at most one row per `key`.

    The findings are materialised eagerly and broadcast if small, to avoid shuffling the documents.
    """
    return select_key_and_row(docs).join(
        broadcast_if_small(stage(findings)), "key", how
    )
