"""Tests for the positive-unlabelled toxicity classifier. Nonsense words stand in for insults."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_comparable_rows
from tests.llm.samples import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tillroll.llm.arrays import Ragged
from tillroll.llm.pu_learning import fit_non_negative_pu
from tillroll.llm.toxicity import fit_toxicity

TOXIC_WORDS = ["grawlix", "jarn", "nittle", "quimp"]


def text(doc_id: int) -> str:
    """Generate a document's text, adding toxic words if `doc_id` is a multiple of five."""
    rng = random.Random(doc_id)
    insults = rng.sample(TOXIC_WORDS, rng.randint(1, 2)) if doc_id % 5 == 0 else []
    return " ".join(rng.choices(words(200, seed=1), k=30) + insults)


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, text(doc_id)) for doc_id in range(1500)] + make_edge_case_documents(),
    )
    positive_labels = [(doc_id, 1) for doc_id in range(0, 500, 5)]
    edge_case_labels = [(0, 1), (5, 0), (1, None), (None, 1), (77_777, 1)]
    sample_limits = {"max_positives": 80, "max_unlabelled": 1000}
    return fit_toxicity(
        docs_df,
        labels(spark, positive_labels + edge_case_labels),
        prior=0.2,
        **sample_limits,
    )


def test_classifies_unseen_documents_without_negative_examples(spark, model):
    holdout_df = create_documents_df(
        spark, [(doc_id, text(doc_id)) for doc_id in range(2000, 2500)]
    )
    predictions = model.score(holdout_df).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 5 == 0) for row in predictions]) >= 0.99
    )


def test_scores_every_row_on_its_full_text(spark, model):
    toxic_docs = [
        (1, f"{generate_text(60_000, seed=5)} “GRAWLIX”, Quimp!"),
        (None, "jarn nittle"),
    ]
    docs_df = create_documents_df(spark, toxic_docs + make_edge_case_documents())
    predictions = model.score(docs_df).collect()
    assert all(0 <= row.score <= 1 for row in predictions)
    expected = [(doc_id, 1) for doc_id, _ in toxic_docs] + [
        (doc_id, 0) for doc_id, _ in make_edge_case_documents()
    ]
    assert Counter((row.doc_id, row.predicted) for row in predictions) == Counter(
        expected
    )
    assert Counter(to_comparable_rows(model.drop_toxic(docs_df))) == Counter(
        add_conflicting_columns(make_edge_case_documents())
    )


def test_detects_unseen_inflections_by_prefix(spark):
    def make_inflected_document(doc_id: int) -> tuple[int, str]:
        suffixes = words(2, seed=doc_id) if doc_id % 5 == 0 else []
        return doc_id, " ".join(
            [text(5 * doc_id + 1), *(f"Ärgl{suffix}" for suffix in suffixes)]
        )

    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(0, 300, 5)])
    model = fit_toxicity(
        create_documents_df(spark, map(make_inflected_document, range(1000))),
        labels_df,
        prior=0.2,
    )
    predictions = model.score(
        create_documents_df(spark, map(make_inflected_document, range(2000, 2200)))
    ).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in predictions)


@pytest.mark.parametrize(
    "rows", [[(1, "calm words"), (2, None)], []], ids=["clean", "empty"]
)
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    docs_df = create_documents_df(spark, rows)
    scored_df = fit_toxicity(
        docs_df, labels(spark, [(doc_id, 0) for doc_id, _ in rows])
    ).score(docs_df)
    assert sorted(to_comparable_rows(scored_df.drop("score"))) == [
        (doc_id, 0) for doc_id, _ in rows
    ]


def test_negative_class_risk_stays_non_negative():
    # Each labelled positive has a unique feature, which encourages overfitting.
    positives = Ragged(np.arange(50), np.arange(51))
    unlabelled = Ragged(np.zeros(0, int), np.zeros(501, int))
    model = fit_non_negative_pu(positives, unlabelled, prior=0.3, feature_count=50)
    negative_risk = (
        model.scores(unlabelled).mean() - 0.3 * model.scores(positives).mean()
    )
    assert negative_risk > -0.02
