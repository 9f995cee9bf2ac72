"""Tests for the built-in queries and the pipeline against independently computed results."""

import hashlib
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, to_comparable_rows
from tests.llm import test_jaccard_join
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_bpe import load_reference_encoding
from tests.llm.test_credentials import HEX, find_expected_strong_spans
from tests.llm.test_decontamination import ORIGINAL_QUESTION, benchmark
from tests.llm.test_token_store import load_reference_tokenizer
from tests.llm.test_toxicity import labels, text
from tillroll.llm import queries

REFERENCE_SQL = {
    queries.warc_round_trip: queries.ARCHIVED_PAGES_SQL,
    queries.embedding_components: queries.VECTOR_COMPONENTS_SQL,
    queries.repeated_passages: queries.SUBSTRING_DEDUP_SQL,
}


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts(medium_data):
    return sorted(column(medium_data, "documents", "text").items())


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, medium_data):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = query(spark, medium_data).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_bpe_digests(spark, medium_data, texts):
    encode = load_reference_encoding().encode_ordinary
    assert sorted(to_comparable_rows(queries.bpe_round_trip(spark, medium_data))) == [
        (
            doc_id,
            len(ids := encode(content)),
            sha256(pack_token_ids(ids)),
            sha256(content.encode()),
        )
        for doc_id, content in texts
    ]


def test_stored_token_checksums(spark, medium_data, texts):
    encode = load_reference_tokenizer()
    offset = 0
    expected = []
    for doc_id, content in texts:
        ids = [*encode(content), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert (
        sorted(to_comparable_rows(queries.orc_token_store(spark, medium_data)))
        == expected
    )


def test_secret_counts_and_digests(spark, medium_data, texts):
    def summarize_spans(spans):
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        )

    actual = sorted(
        to_comparable_rows(queries.secret_scan(spark, medium_data).drop("spans"))
    )
    assert actual == [
        (
            doc_id,
            *summarize_spans(find_expected_strong_spans(content, whole_matches=True)),
        )
        for doc_id, content in texts
    ]


def test_near_duplicates_match_brute_force(spark, medium_data, texts):
    actual = sorted(
        to_comparable_rows(queries.near_duplicate_classes(spark, medium_data))
    )
    assert actual == list(test_jaccard_join.compute_expected_clusters(texts))


def test_contamination_matches_substring_search(spark, medium_data, texts):
    items = column(medium_data, "benchmark", "text")
    result_df = queries.benchmark_contamination(spark, medium_data).select(
        "doc_id", "item_ids"
    )
    assert sorted(to_comparable_rows(result_df)) == [
        (
            doc_id,
            tuple(item_id for item_id in sorted(items) if items[item_id] in content),
        )
        for doc_id, content in texts
    ]


def test_detects_licence_notices(spark, medium_data, texts):
    result_df = queries.licence_scan(spark, medium_data).filter(
        "array_contains(licences, 'MIT')"
    )
    notice = "Released under the MIT License."
    expected = [doc_id for doc_id, content in texts if notice in content.splitlines()]
    assert expected and sorted(row.doc_id for row in result_df.collect()) == expected


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_data):
    labels_by_id = column(large_data, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    predictions_and_labels = [
        (row.predicted, labels_by_id[row.doc_id]) for row in eval_rows
    ]
    tp, fp, fn = map(predictions_and_labels.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fp) >= 0.9 and tp / (tp + fn) >= 0.85


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(data_dir, is_flipped):
        label_rows = [
            (doc_id, int((doc_id % 5 == 0) != is_flipped(doc_id)))
            for doc_id in range(200)
        ]
        labels(spark, label_rows).write.parquet(str(data_dir / "labels.parquet"))
        rows = [(doc_id, text(doc_id)) for doc_id in range(400)]
        create_documents_df(spark, rows).write.parquet(
            str(data_dir / "documents.parquet")
        )
        return {
            row.doc_id: row.score
            for row in queries.toxicity_scores(spark, data_dir).collect()
        }

    flipped_scores = compute_scores(
        tmp_path / "flipped", lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    )
    assert flipped_scores == pytest.approx(
        compute_scores(tmp_path / "true", lambda doc_id: False)
    )


def run_pipeline(spark, data_dir, rows):
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": labels(
            spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
        ),
        "benchmark": benchmark(spark),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    decode = load_reference_encoding().decode
    encoded_rows = corpus_pipeline.run(spark, str(data_dir)).collect()
    return [(row.doc_id, decode(row.ids)) for row in encoded_rows]


def test_pipeline_applies_every_stage(spark, tmp_path):
    injected_rows = [
        (1001, generate_text(90, 1)),
        (1002, generate_text(91, 1)),
        (1003, ORIGINAL_QUESTION),
        (1004, f"key {HEX}."),
    ]
    rows = (
        [(doc_id, text(doc_id)) for doc_id in range(400)]
        + injected_rows
        + make_edge_case_documents()
    )
    expected = {(doc_id, text(doc_id)) for doc_id in range(400) if doc_id % 5}
    expected |= {injected_rows[0], (1004, "key [REDACTED].")}
    expected |= {
        (doc_id, content or "") for doc_id, content in make_edge_case_documents()
    }
    actual = run_pipeline(spark, tmp_path, rows)
    assert set(actual) == expected and len(actual) == len(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
