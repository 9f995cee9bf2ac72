"""Tests for benchmark decontamination. All questions are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.comparing import to_comparable_rows
from tests.llm.samples import (
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm.decontamination import drop_contaminated, find_contamination

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school with {1}. Then {5} turns back and walks {3} {4} to the shop. "
    "How many {6} more than {1} has {0} walked?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ana", 3, 1.5, "miles", "Tom", "miles"
)
SHORT_QUESTION = "what has keys but opens nothing"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    *enumerate(
        [ORIGINAL_QUESTION, generate_text(40, 2), SHORT_QUESTION, "word", None, ""], 1
    ),
]

# Each case is (passage, IDs of the leaked benchmark items, number of template-only matches).
CASES = [
    (ORIGINAL_QUESTION, (1,), 0),
    (ORIGINAL_QUESTION.upper().replace(" ", " |\n").replace("?", ""), (1,), 0),
    (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Joe", "twenty five", "1,200", "km", "Mary Ann", "km"
        ),
        (1,),
        1,
    ),
    (QUESTION_TEMPLATE.format("Ana", "Tom", 7, 7, "yards", "Ana", "yards"), (1,), 1),
    (QUESTION_TEMPLATE.format("Mary", "Joe", 4, 2, "km", "Joe", "km"), (), 0),
    (QUESTION_TEMPLATE.format("Joe", "Joe", 4, 2, "km", "Joe", "km"), (), 0),
    (QUESTION_TEMPLATE.format("Mary", "Joe", 4, 2, "km", "Mary", "hours"), (), 0),
    (generate_text(13, 2), (2,), 0),
    (generate_text(12, 2), (), 0),
    (f"{SHORT_QUESTION}? {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}", (1, 3), 0),
    (SHORT_QUESTION.removesuffix(" nothing"), (), 0),
    ("Tom 3 miles Ana 4 km Joe 5 kg " * 5, (), 0),
]
INJECTED_DOCUMENTS = [
    (
        doc_id,
        f"{generate_text(50, 100 + doc_id)} {passage} {generate_text(doc_id, 200 + doc_id)}",
    )
    for doc_id, (passage, _, _) in enumerate(CASES)
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


def test_detects_copies_and_consistent_template_variants(spark, many_tasks):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        *[(50, ORIGINAL_QUESTION)] * 2,
        (9103, f"{generate_text(50_000, 7)} {ORIGINAL_QUESTION}"),
    ]
    docs = create_documents_df(
        spark, INJECTED_DOCUMENTS + contaminated_rows + make_edge_case_documents()
    )
    result_df = find_contamination(docs, benchmark(spark)).drop("matched_words")
    expected = [
        (doc_id, bool(item_ids), item_ids, n)
        for doc_id, (_, item_ids, n) in enumerate(CASES)
    ]
    expected += [(doc_id, True, (1,), 0) for doc_id, _ in contaminated_rows]
    expected += [(doc_id, False, (), 0) for doc_id, _ in make_edge_case_documents()]
    assert Counter(to_comparable_rows(result_df)) == Counter(expected)


def test_preserves_uncontaminated_rows(spark):
    clean_rows = [
        row for row, (_, item_ids, _) in zip(INJECTED_DOCUMENTS, CASES) if not item_ids
    ] + make_edge_case_documents()
    null_id_benchmark_df = benchmark(
        spark, [(None, text) for _, text in BENCHMARK_ITEMS]
    )
    result_df = drop_contaminated(
        create_documents_df(spark, INJECTED_DOCUMENTS + make_edge_case_documents()),
        null_id_benchmark_df,
    )
    assert Counter(to_comparable_rows(result_df)) == Counter(
        add_conflicting_columns(clean_rows)
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), (INJECTED_DOCUMENTS, [])],
    ids=["corpus", "benchmark"],
)
def test_empty_input(spark, rows, items):
    result_df = find_contamination(
        create_documents_df(spark, rows), benchmark(spark, items)
    )
    assert sorted(to_comparable_rows(result_df)) == [
        (doc_id, False, (), 0, 0) for doc_id, _ in rows
    ]
