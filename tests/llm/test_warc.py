"""Tests for the WARC data source and page archives. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api

from tests.comparing import to_comparable_rows
from tests.llm.samples import create_df, generate_text
from tillroll.llm.page_archive import archive_pages, list_pages
from tillroll.llm.warc_format import (
    MalformedWarcError,
    encode_record,
    extract_http_payload,
    read_records,
)
from tillroll.llm.warc_source import WarcReader, WarcWriter, read_warc

BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b",
    generate_text(30_000, seed=1).encode(),
    b"last",
]
GZIP_MEMBERS = [
    encode_record({"WARC-Type": record_type, "WARC-Target-URI": url}, block)
    for record_type, url, block in zip(
        ["warcinfo", "request", *["resource"] * 2], [None, *"abc"], BLOCKS
    )
]
LAYOUTS = {
    "sized members": b"".join(GZIP_MEMBERS),
    "plain": gzip.decompress(b"".join(GZIP_MEMBERS)),
    "plain members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS
    ),
    "one member": gzip.compress(gzip.decompress(b"".join(GZIP_MEMBERS))),
}


def parse_records(data: bytes):
    return read_records(io.BufferedReader(io.BytesIO(data)))


def read_urls(directory, *filters) -> list[str | None]:
    reader = WarcReader(str(directory), with_payload=True, partition_bytes=2**20)
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [url for batch in batches for url in batch["target_uri"].to_pylist()]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (1, 3), ()])
def test_any_block_can_be_read_or_skipped(layout, wanted):
    indexed_records = enumerate(parse_records(LAYOUTS[layout]))
    actual = [
        read_block() if i in wanted else None for i, (_, read_block) in indexed_records
    ]
    assert actual == [block if i in wanted else None for i, block in enumerate(BLOCKS)]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_truncated_file_raises(layout, with_blocks):
    with pytest.raises(MalformedWarcError):
        [
            with_blocks and read_block()
            for _, read_block in parse_records(LAYOUTS[layout][:-5000])
        ]


def test_parses_folded_headers_and_chunked_bodies():
    body = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    warc_header = b"WARC/1.0\r\nNote: one\r\n two\r\ncontent-length:%d\r\n\r\n" % len(
        body
    )
    records = parse_records(warc_header + body + b"\r\n\r\n")
    [(note, payload)] = [
        (headers["note"], extract_http_payload(read_block()))
        for headers, read_block in records
    ]
    assert (note, payload) == ("one two", b"abc")


def test_pushed_filters_follow_sql_null_semantics(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(LAYOUTS["sized members"])
    url_column = ("target_uri",)
    assert read_urls(tmp_path, api.Not(api.EqualTo(url_column, "a"))) == ["b", "c"]
    assert read_urls(tmp_path, api.Not(api.EqualNullSafe(url_column, "a"))) == [
        None,
        "b",
        "c",
    ]
    assert read_urls(tmp_path, api.Not(api.In(url_column, ("a", None)))) == []
    assert read_urls(
        tmp_path, api.IsNotNull(url_column), api.LessThan(("content_length",), 99)
    ) == ["a", "c"]


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = GZIP_MEMBERS[2][:20_000] + bytes(len(GZIP_MEMBERS[2]) - 20_000)
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*GZIP_MEMBERS[:2], corrupt_member, GZIP_MEMBERS[3]])
    )
    filtered_df = read_warc(
        spark, str(tmp_path), "record_type = 'resource' AND target_uri > 'b'"
    )
    assert to_comparable_rows(filtered_df.select("payload")) == [(b"last",)]
    with pytest.raises(MalformedWarcError, match="a.warc.gz"):
        read_urls(tmp_path)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    warc_df = read_warc(spark, str(tmp_path))
    assert warc_df.filter("record_type = 'request'").count() == 1
    assert warc_df.count() == 4
    union_df = warc_df.filter("target_uri = 'c'").union(
        warc_df.filter("record_type = 'resource'")
    )
    assert union_df.count() == 3


def test_reads_only_committed_files_and_packs_small_files_into_one_partition(tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1)
    writer.commit([])
    batch = pa.record_batch({"target_uri": ["a", "b", "c"], "block": [b"", b"", None]})
    _, retry_message = (writer.write(iter([batch])) for _ in range(2))
    assert read_urls(tmp_path) == []
    writer.commit([retry_message])
    assert sorted(read_urls(tmp_path)) == ["a", "b", "c"]
    partitions_by_limit = {
        limit: WarcReader(str(tmp_path), True, limit).partitions()
        for limit in (1, 10_000)
    }
    assert (len(partitions_by_limit[1]), len(partitions_by_limit[10_000])) == (3, 1)


LARGE = "é" * 500
SMALL = "x" * 999
HUGE = generate_text(100_000, seed=2) + "\r\n\r\n"
PAGES = [
    (3, "http://a.example/", LARGE, "revisit", 8),
    (None, "http://b.example/\r\nWARC-Type: request", LARGE, "revisit", 8),
    *[(8, "http://c.example/ü", LARGE, "response", None)] * 2,
    *[(5, None, LARGE, "revisit", 8)] * 2,
    *((page_id, "", SMALL, "response", None) for page_id in (10, 11)),
    *(
        (page_id, "u", html, "response", None)
        for page_id, html in [(12, None), (12, ""), (None, HUGE)]
    ),
]


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_deduplicates_large_payloads(spark, many_tasks, tmp_path, pages):
    archive_dir = str(tmp_path / "odd name%41")
    pages_df = create_df(
        spark, pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    archive_pages(pages_df, archive_dir)
    payloads = [(html or "").encode() for _, _, html, _, _ in pages]
    assert Counter(
        to_comparable_rows(list_pages(spark, archive_dir).drop("url"))
    ) == Counter(
        (page[0], len(payload), hashlib.sha1(payload).hexdigest(), *page[3:])
        for page, payload in zip(pages, payloads)
    )
