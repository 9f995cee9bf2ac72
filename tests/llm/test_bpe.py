"""Tests for byte-level BPE against tiktoken and a naive pair-by-pair merge."""

import base64
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparing import to_comparable_rows
from tests.llm.samples import create_documents_df, make_edge_case_documents
from tillroll.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from tillroll.llm.queries import RANKS_FILE, get_vocabulary_path
from tillroll.llm.rank_queue import RankQueue
from tillroll.llm.words import split_before_spaces

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text(" \n\t  　\x1c\x85'stl1.é€漢🛒", max_size=30), max_size=4
)


def load_reference_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, get_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    return BytePairCodec.load(
        get_vocabulary_path(request.param)
    ), load_reference_encoding(request.param)


@settings(deadline=None, database=None, max_examples=60)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_token_ids_match_tiktoken(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=500)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
@example(texts=["a  ", "b"])
def test_split_before_spaces_preserves_pre_tokens(texts):
    vocabulary, codes = split_before_spaces(pa.array(texts, pa.string()))
    for text, piece_ids in zip(texts, codes.lists(), strict=True):
        pre_tokens = [
            regex.findall(SPLIT_PATTERN, piece.as_py())
            for piece in vocabulary.take(piece_ids)
        ]
        assert sum(pre_tokens, []) == regex.findall(SPLIT_PATTERN, text)


def test_very_long_pre_tokens(codecs):
    codec, reference = codecs
    letters = "".join(random.Random(1).choices("etaoinshré", k=30_000))
    texts = [
        "a" * 30_001,
        "ab" * 9_000,
        "=" * 10_003,
        " " * 5_000 + "x",
        "7" * 9_999,
        letters,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_matches_naive_bpe_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }

    def encode_naive(piece: bytes) -> list[int]:
        parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
        while pairs := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(pairs)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [ranks[part] for part in parts]

    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(100)]
    expected = [encode_naive(text.encode()) for text in texts]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_rank_queue_pops_in_order_across_all_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 4096, 63, 64, 63]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (63, [2, 4])
    queue.push(np.array([0]), np.array([9]))
    assert [queue.pop()[0] for _ in range(4)] == [0, 64, 4096, 299_999]
    assert not queue


def test_rejects_unknown_ids_and_incomplete_vocabularies(codecs):
    with pytest.raises(IndexError):
        codecs[0].decode(pa.array([[10**6]]))
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_documents_round_trip(spark, rows):
    codec = BytePairCodec.load(get_vocabulary_path(RANKS_FILE))
    reference = load_reference_encoding()
    encoded_df = encode_documents(create_documents_df(spark, rows), codec)
    expected = [
        (doc_id, tuple(reference.encode_ordinary(text or ""))) for doc_id, text in rows
    ]
    assert Counter(to_comparable_rows(encoded_df)) == Counter(expected)
    decoded = Counter(to_comparable_rows(decode_documents(encoded_df, codec)))
    assert decoded == Counter((doc_id, (text or "").encode()) for doc_id, text in rows)
