"""Tests for licence detection. The copyright holders and custom licence are fictional."""

import textwrap
from collections import Counter

from tests.comparing import to_comparable_rows
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tillroll.llm.licence_catalogue import LICENCE_TERMS
from tillroll.llm.licences import load_common_licences, read_licences, scan_licences

MIT = LICENCE_TERMS["MIT"]
BSD = LICENCE_TERMS["BSD-3-Clause"]
COMMENTED_MIT = textwrap.indent(textwrap.fill(MIT, 50), " * ")

# Each case is (text, licence matching the full text, licences declared in the text).
CASES = [
    (MIT, "MIT", ("MIT",)),
    (
        f"The MIT Licence (MIT)\n\nCopyright © 2019 A. Holder\n\n{MIT.upper()}",
        "MIT",
        ("MIT",),
    ),
    (
        f"/* (c) 2020 Somebody\n{COMMENTED_MIT}\n */".replace("\n", "\r\n"),
        "MIT",
        ("MIT",),
    ),
    (MIT.replace("sublicense", "sub-licence").replace('"', "”"), "MIT", ("MIT",)),
    (MIT.replace("The above copyright", "The above\ncopyright"), "MIT", ("MIT",)),
    (MIT.replace("without\nrestriction", "with\nrestriction"), None, ()),
    (f"{MIT} It shall be used for good.", None, ()),
    (f"/*\n{COMMENTED_MIT}\n */\nint main() {{}}", None, ("MIT",)),
    (
        "Copyright 2001 Holder\nAll rights reserved.\n"
        + BSD.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR"),
        "BSD-3-Clause",
        ("BSD-3-Clause",),
    ),
    (LICENCE_TERMS["ISC"].replace("notice and this", "notice & this"), "ISC", ("ISC",)),
    (
        f"{generate_text(40_000, 1)}\n# SPDX-License-Identifier: MPL-2.0\nLicensed under CC BY-NC 4.0.",
        None,
        ("CC-BY-NC-4.0", "MPL-2.0"),
    ),
    ("This is not released under the MIT License.", None, ()),
    ("Copyright 2001 Holder", None, ()),
]


def test_matching_ignores_formatting_but_not_wording(spark, many_tasks):
    mit_rows = [(None, MIT), (50, MIT), (50, MIT), (9103, MIT)]
    rows = [
        *enumerate(text for text, _, _ in CASES),
        *mit_rows,
        *make_edge_case_documents(),
    ]
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    expected += [(doc_id, "MIT", ("MIT",)) for doc_id, _ in mit_rows]
    expected += [(doc_id, None, ()) for doc_id, _ in make_edge_case_documents()]
    result_df = scan_licences(
        create_documents_df(spark, rows), load_common_licences(spark)
    )
    assert Counter(to_comparable_rows(result_df)) == Counter(expected)


def test_loads_reference_licences_from_files(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "Copyright <year> <name>\n\nUse it; buy us tea.\n"
    )
    (tmp_path / "Blank.txt").write_text("---\n")
    docs = create_documents_df(spark, [(1, "© Ann\nUSE IT - buy us tea!"), (2, "...")])
    result_df = scan_licences(docs, read_licences(spark, str(tmp_path)))
    assert sorted(to_comparable_rows(result_df)) == [
        (1, "Tea-1.0", ("Tea-1.0",)),
        (2, None, ()),
    ]


def test_empty_inputs(spark):
    empty_licences_df = load_common_licences(spark).limit(0)
    assert scan_licences(create_documents_df(spark, []), empty_licences_df).isEmpty()
    assert to_comparable_rows(
        scan_licences(create_documents_df(spark, [(1, MIT)]), empty_licences_df)
    ) == [(1, None, ())]
