"""Tests for the ORC token store, using the tokenizers library as a reference."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.llm.samples import (
    create_documents_df,
    nulls_last,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_bpe import EDGE_CASE_TEXTS_STRATEGY
from tillroll.llm.queries import TOKENIZER_FILE, get_vocabulary_path
from tillroll.llm.token_store import TextEncoder, TokenStore


def load_reference_tokenizer(filename: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(
        get_vocabulary_path(request.param).read_text()
    ), load_reference_tokenizer(request.param)


@settings(deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    token_ids = encoder.encode(pa.array(texts, pa.string())).to_arrow()
    assert token_ids.to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_documents_are_stored_contiguously_in_doc_id_order(
    spark, many_tasks, tmp_path, rows
):
    store = TokenStore(spark, str(tmp_path))
    encode = load_reference_tokenizer()
    store.write(
        create_documents_df(spark, rows), get_vocabulary_path(TOKENIZER_FILE), end_id=2
    )
    stored = store.read().toArrow().sort_by("start").to_pydict()
    assert stored["doc_id"] == sorted((doc_id for doc_id, _ in rows), key=nulls_last)
    assert stored["start"] == [0, *accumulate(stored["n_tokens"])][:-1]
    assert stored["n_tokens"] == list(map(len, stored["ids"]))
    actual = Counter(zip(stored["doc_id"], map(tuple, stored["ids"])))
    assert actual == Counter((doc_id, (*encode(text), 2)) for doc_id, text in rows)


def test_doc_id_lookup_scans_only_the_matching_row_group(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    docs_df = create_documents_df(
        spark, [(2 * i, generate_text(20, i)) for i in range(6000)]
    )
    store.write(
        docs_df, get_vocabulary_path(TOKENIZER_FILE), end_id=2, stripe_bytes=200_000
    )

    def count_scanned_rows(doc_id: int, expected: int) -> int:
        lookup_df = store.read([doc_id])
        assert len(lookup_df.collect()) == expected
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        assert 0 < count_scanned_rows(7000, expected=1) <= 1000
        # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_scanned_rows(7001, expected=0) == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

    orc = spark._jvm.org.apache.orc.OrcFile
    path = next(Path(tmp_path, "tokens").glob("*.orc"))
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(spark._jvm.org.apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    column_id = reader.getSchema().findSubtype("ids._elem").getId()
    assert len(reader.getStripes()) > 1
    assert footer.getColumns(column_id).getKind().name() == "DIRECT_V2"
