"""Read and write web pages as WARC archives, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    format_string,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    unhex,
    when,
)

from tillroll.llm.warc_source import read_warc, write_warc
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import stage

_PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per `page_id`, `url`, `html` row, with the UTF-8 HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id
    becomes a response record and the rest become revisit records. Rows that tie for the largest id
    are all responses, and null ids sort lowest.

    A null `html` is written as an empty payload. A null or empty `url` becomes `about:blank`, and
    line breaks in URLs are percent-encoded. Other columns are ignored, and empty input produces an
    empty archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        # Deduplicate on SHA-256: unlike the SHA-1 in the records, it has no known collisions.
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        rows.filter(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    rows = salted_join(
        rows, stage(duplicates), ["content"], "copies", ["page_id", "url"], how="left"
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
    url = regexp_replace(
        regexp_replace(make_valid_utf8("url"), "\r", "%0D"), "\n", "%0A"
    )
    warc_date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = rows.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        url.alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        when(is_revisit, _build_record_id("original")).alias("refers_to"),
        create_map(
            *(lit(_PAGE_ID_HEADER), col("page_id").cast("string")),
            *(lit("WARC-Profile"), when(is_revisit, _REVISIT_PROFILE)),
        ).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by `archive_pages` and return one metadata row per record.

    `payload_bytes` and the SHA-1 `payload_digest` are computed from the stored payload. Revisit
    records take them from the original response, whose page id is in `refers_to`. Payloads are
    never shuffled.
    """

    def read_records(record_type: str, *columns: Column) -> DataFrame:
        page_id = col("headers")[_PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
        type_filter = col("record_type") == record_type
        url = col("target_uri").alias("url")
        records = read_warc(spark, path, type_filter, payload=record_type == "response")
        return stage(records.select(page_id, "record_type", url, *columns))

    payload_columns = ("payload_bytes", "payload_digest")
    size = octet_length("payload").cast("long").alias("payload_bytes")
    digest = sha1("payload").alias("payload_digest")
    responses = read_records("response", col("record_id"), size, digest)
    revisits = read_records("revisit", col("refers_to").alias("record_id"))
    originals = (
        responses.select(
            "record_id", col("page_id").alias("refers_to"), *payload_columns
        )
        .dropDuplicates(["record_id"])
        .join(revisits.groupBy("record_id").count(), "record_id")
    )
    resolved = salted_join(
        revisits, stage(originals), ["record_id"], "count", ["page_id"], "left"
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", *payload_columns, "record_type", "refers_to", "url")


def _build_record_id(id_column: str) -> Column:
    """Build a name-based UUID from the page id and payload, so revisits can reference responses."""
    digest = md5(concat_ws(" ", id_column, F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
