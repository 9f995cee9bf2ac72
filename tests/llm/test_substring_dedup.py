"""Tests for substring deduplication against a brute-force index of all n-grams."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import to_comparable_rows
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    words,
)
from tillroll.llm.substring_dedup import (
    estimate_with_count_min,
    remove_repeated_passages,
)


def compute_expected_dedup(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]

    def enumerate_ngrams(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(window))))

    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for _, ngram in enumerate_ngrams(tokens):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, tokens in tokenized:
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(tokens)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        yield doc_id, " ".join(remaining_tokens), len(tokens), len(removed_positions)


def make_corpus():
    rng, passage = random.Random(3), words(80, seed=1)
    rows = []
    for doc_id in rng.sample(range(300), 150):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.randint(10, 20)]
        rows.append(
            (doc_id, "\n ".join([*words(rng.randrange(9), 1000 + doc_id), *excerpt]))
        )
    duplicate_docs = [
        (doc_id, generate_text(40, seed=2)) for doc_id in (None, *range(400, 480), 400)
    ]
    repetitive_docs = [(500, "la " * 50), (501, "la " * 13), (502, "LA " * 13)]
    return rows + duplicate_docs + repetitive_docs + make_edge_case_documents()


@pytest.mark.parametrize(
    "window, counters", [(13, 4), (2, 0.01)], ids=["roomy", "full sketch"]
)
def test_count_min_sketch_misses_no_duplicates(spark, many_tasks, window, counters):
    docs_df = create_documents_df(spark, make_corpus())
    result_df = remove_repeated_passages(docs_df, window, counters, block_bytes=2000)
    assert Counter(to_comparable_rows(result_df)) == Counter(
        compute_expected_dedup(make_corpus(), window)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["empty", "no window"]
)
def test_handles_input_without_a_full_window(spark, rows):
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert Counter(to_comparable_rows(result_df)) == Counter(
        compute_expected_dedup(rows, 13)
    )


def test_count_min_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(1).integers(-(2**31), 2**31, 50_000, np.int32)
    keys = np.concatenate([keys, keys[:1000]])
    estimates = estimate_with_count_min(
        keys, np.ones(len(keys), np.int8), width=4 * len(keys)
    )
    assert (estimates[:1000] >= 2).all()
    assert (estimates[1000:50_000] > 1).mean() < 0.02
