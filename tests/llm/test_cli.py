"""End-to-end tests for each CLI command. All texts and keys are synthetic."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.comparing import to_comparable_rows
from tests.llm.samples import create_documents_df, create_df, generate_text
from tests.llm.test_bpe import load_reference_encoding
from tests.llm.test_credentials import HEX
from tests.llm.test_decontamination import ORIGINAL_QUESTION, benchmark
from tests.llm.test_toxicity import labels, text
from tillroll.llm.cli import main
from tillroll.llm.queries import RANKS_FILE, TOKENIZER_FILE, get_vocabulary_path
from tillroll.llm.token_store import TokenStore

ROWS = [
    (1, generate_text(90, 1)),
    (2, generate_text(91, 1)),
    (3, ORIGINAL_QUESTION),
    (4, f"key {HEX}."),
]


@pytest.fixture
def stored(tmp_path):
    def write_table(name, df):
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path, stored):
    def run_command(name, *options, table=None):
        input_path = stored(
            "input", create_documents_df(spark, ROWS) if table is None else table
        )
        main(
            [
                name,
                "--input",
                input_path,
                "--output",
                str(tmp_path / name),
                *map(str, options),
            ]
        )
        return str(tmp_path / name)

    return run_command


@pytest.fixture
def column(spark):
    return lambda path, name, key="doc_id": dict(
        to_comparable_rows(spark.read.parquet(path)[key, name])
    )


def test_detoxify(spark, run, stored, column):
    labels_path = stored(
        "labels", labels(spark, [(doc_id, 1) for doc_id in range(0, 200, 5)])
    )
    docs = create_documents_df(spark, [(doc_id, text(doc_id)) for doc_id in range(400)])
    actual = column(
        run("detoxify", "--labels", labels_path, "--prior", 0.2, table=docs), "text"
    )
    assert set(actual) == {doc_id for doc_id in range(400) if doc_id % 5}


def test_dedup(run, column):
    assert set(column(run("dedup"), "text")) == {1, 3, 4}


def test_decontaminate(spark, run, stored, column):
    benchmark_path = stored("benchmark", benchmark(spark))
    assert set(column(run("decontaminate", "--benchmark", benchmark_path), "text")) == {
        1,
        2,
        4,
    }


def test_redact(run, column):
    assert column(run("redact"), "text") == dict(ROWS) | {4: "key [REDACTED]."}


def test_passages(run, column):
    assert column(run("passages"), "n_removed") == {1: 0, 2: 90, 3: 0, 4: 0}


def test_licences(run, column, tmp_path):
    (tmp_path / "wordings").mkdir()
    (tmp_path / "wordings" / "Own-1.0.txt").write_text(
        ROWS[0][1].upper(), encoding="utf-8"
    )
    actual = column(run("licences", "--wordings", tmp_path / "wordings"), "licence")
    assert actual == {1: "Own-1.0", 2: None, 3: None, 4: None}


def test_vectors(spark, run, column):
    rows = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.3]), (3, 0, [0.0, 1.0])]
    df = create_df(
        spark,
        rows,
        vec_id=pa.int64(),
        label=pa.int8(),
        embedding=pa.list_(pa.float32()),
    )
    output_path = run("vectors", "--threshold", 0.9, table=df)
    assert column(output_path, "component_id", key="vec_id") == {1: 1, 2: 1, 3: 3}


def test_encode_does_not_overwrite_existing_output(run, column, tmp_path):
    ranks_path = str(get_vocabulary_path(RANKS_FILE))
    encode = load_reference_encoding().encode_ordinary
    output_path = run("encode", "--ranks", ranks_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(
            [
                "encode",
                "--input",
                str(tmp_path / "input"),
                "--output",
                output_path,
                "--ranks",
                ranks_path,
            ]
        )
    assert column(output_path, "ids") == {
        doc_id: tuple(encode(content)) for doc_id, content in ROWS
    }


def test_store(spark, run):
    output_path = run(
        "store", "--tokenizer", get_vocabulary_path(TOKENIZER_FILE), "--end-id", 7
    )
    [(ids,)] = to_comparable_rows(
        TokenStore(spark, output_path).read([3]).select("ids")
    )
    assert ids == (*load_reference_encoding().encode_ordinary(ORIGINAL_QUESTION), 7)


def test_archive_and_unpack(spark, run, column, tmp_path):
    rows = [(1, "http://a.example/", "<p>one"), (2, "http://b.example/", "<p>two")]
    pages_df = create_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    output_path = str(tmp_path / "records")
    predicate = "target_uri LIKE 'http://b.%'"
    main(
        [
            "unpack",
            "--input",
            run("archive", table=pages_df),
            "--output",
            output_path,
            "--where",
            predicate,
        ]
    )
    assert column(output_path, "payload", key="target_uri") == {
        "http://b.example/": b"<p>two"
    }
