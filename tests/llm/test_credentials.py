"""Tests for secret detection and redaction. All credentials and hosts are fake."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tests.comparing import to_comparable_rows
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.credentials import redact_secrets, scan_secrets

ACCESS_ID = "AKIA" + "MADEUP23" * 2
HEX = "0123456789abcdef" * 2
KEY = "madeUP/key" * 4
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Each case is (text, expected findings as (kind, matched text) pairs).
CASES = [
    ("🛒 user=bob pwd=hunter2", [("login", "bob"), ("password", "hunter2")]),
    ("pwd=hunter2", []),
    ("user=bob host=db.example", []),
    ("pwd=hunter2 token: abcd", []),
    ("user=bob\n \npwd=hunter2", []),
    ("user=bob\r\n[mail]\r\npwd=hunter2", []),
    (
        "host: db.test:5432\npassword: p@ss!",
        [("endpoint", "db.test:5432"), ("password", "p@ss!")],
    ),
    ("user=bob" + " " * 196 + "pwd=near", [("login", "bob"), ("password", "near")]),
    ("user=bob" + " " * 197 + "pwd=far", []),
    (
        "sql://amy:pw@db.test/x",
        [("login", "amy"), ("password", "pw"), ("endpoint", "db.test")],
    ),
    ("see https://docs.example/a for the compass: north", []),
    (KEY, []),
    (f"{ACCESS_ID},{KEY}", [("access", ACCESS_ID), ("key", KEY)]),
    (f"Token = '{HEX}' client_id=7", [("assign", HEX), ("hex", HEX), ("login", "7")]),
    ("token: token: abcdefghij", []),
]


def find_expected_strong_spans(text, whole_matches=False):
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_weak_candidates_require_nearby_supporting_match_in_same_scope(
    spark, many_tasks
):
    spans_by_id = dict(
        scan_secrets(
            create_documents_df(spark, enumerate(text for text, _ in CASES))
        ).collect()
    )
    for doc_id, (text, expected) in enumerate(CASES):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_id[doc_id]
        ] == expected
        assert len({span.credential for span in spans_by_id[doc_id]} - {None}) == bool(
            expected
        )


def test_strong_candidates_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "🛒",
        "\n",
        "abc1",
        "AKIA",
    ]
    fragments += [ACCESS_ID[:15], "Z", HEX[:31], "passwd="]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(300)]
    rows += [
        (None, HEX),
        rows[0],
        (1, HEX),
        (400, f"{generate_text(20_000, 1)} {f'é{HEX}' * 3000}"),
    ]
    rows += make_edge_case_documents()
    actual = Counter(
        (
            doc_id,
            tuple(
                span[:3] for span in spans if span.kind in ("assign", "access", "hex")
            ),
        )
        for doc_id, spans in scan_secrets(create_documents_df(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, find_expected_strong_spans(text)) for doc_id, text in rows
    )


def test_whole_match_span_starts_at_assignment_key(spark):
    docs = create_documents_df(
        spark, [(1, f"🛒 Token = '{HEX}' user=bob secret=short")]
    )
    assert [
        span[:3] for span in scan_secrets(docs, whole_matches=True).first().spans
    ] == [
        ("assign", 2, 43),
        ("hex", 11, 43),
        ("login", 50, 53),
        ("password", 61, 66),
    ]


def test_redaction_changes_only_matched_spans(spark):
    redactions = {
        HEX: "#",
        f"🛒 token=xx{HEX}yy{HEX}zz, {ACCESS_ID}{HEX[10:]}{HEX} end": "🛒 token=#, # end",
        "user=bob pwd=hunter2\n\npwd=alone": "user=# pwd=#\n\npwd=alone",
        f"\ufeff{HEX}\ufeff\ufffe{HEX}\x00": "\ufeff#\ufeff\ufffe#\x00",
        f"é{HEX}🛒" * 50_000: "é#🛒" * 50_000,
    }
    docs = create_documents_df(
        spark, [*enumerate(redactions), *make_edge_case_documents()]
    ).withColumn("size", lit(-1))
    result_df = redact_secrets(docs, "#", length_column="size")
    expected = [
        (*row, len(row[1]))
        for row in add_conflicting_columns(enumerate(redactions.values()))
    ]
    expected += [
        (*row, -1) for row in add_conflicting_columns(make_edge_case_documents())
    ]
    assert result_df.dtypes == docs.dtypes
    assert Counter(to_comparable_rows(result_df)) == Counter(expected)


def test_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()
