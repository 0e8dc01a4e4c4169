"""Test license detection. The copyright holders in the test data are fictional."""

import textwrap

import pytest

from tablehaul.llm import find_licenses, known_licenses, read_licenses, scan_licenses
from tablehaul.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from tablehaul.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WRAP_OPTIONS = {"break_long_words": False, "break_on_hyphens": False}


def get_license_text(target_id):
    return next(
        text
        for license_id, _, text in iter_license_texts()
        if license_id == target_id and "\n" in text
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_ignores_only_differences_allowed_by_matching_guidelines(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    mit_comment = "\r\n".join(f" * {line}" for line in textwrap.wrap(mit.upper(), 50))
    cases = {
        f"MIT Licence\n\nCopyright (c) 2021 Example Org\n{mit}": ["MIT"],
        f"/* © Someone\r\n{mit_comment} */": ["MIT"],
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): ["MIT"],
        "Copyright 1999 A. Person\nAll rights reserved.\n"
        + bsd.replace("HOLDER", "OWNER").replace("2.", "(b)"): ["BSD-3-Clause"],
        get_license_text("BSD-2-Clause"): ["BSD-2-Clause"],
        mit.replace("free of charge", "for a fee"): [],
        f"{mit} Except on Sundays.": [],
        "Not released under the MIT License.": [],
        "licenced under the apache licence v2": ["Apache-2.0"],
        "// SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
        "Copyright 2020 Example Org. All Rights Reserved": [ALL_RIGHTS_RESERVED],
        "Copyright 2020 Example Org": [],
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "licenses"
    ) == dict(enumerate(cases.values()))


def test_each_known_text_matches_only_its_own_license(spark):
    license_texts = list(iter_license_texts())
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, [text for *_, text in license_texts])),
        "licenses",
    )
    assert actual == {
        doc_id: [license_id] for doc_id, (license_id, *_) in enumerate(license_texts)
    }


def test_matching_ignores_line_wrapping(spark):
    cases = {
        "\n".join(
            f" * {line}"
            for line in textwrap.wrap(
                get_license_text(license_id), width, **WRAP_OPTIONS
            )
        ): [license_id]
        for license_id in sorted(
            {license_id for license_id, _, text in iter_license_texts() if "\n" in text}
        )
        for width in range(20, 100)
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "licenses"
    ) == dict(enumerate(cases.values()))


def test_detects_notices_on_any_line_and_reports_most_restrictive(spark):
    docs_df = documents(
        spark,
        [
            f"Licensed under CC BY-NC 4.0.\n\n{prose(100_000, 1)}\nReleased under the MIT License."
        ],
    )
    assert_same_rows(
        find_licenses(docs_df),
        [(0, 1, "CC-BY-NC-4.0", "restricted"), (0, 4, "MIT", "permissive")],
    )
    assert_same_rows(
        scan_licenses(docs_df),
        [(0, "CC-BY-NC-4.0", "restricted", ["CC-BY-NC-4.0", "MIT"])],
    )


def test_detects_embedded_headers_and_wrapped_notices(spark):
    lines = [
        "Copyright 2020 Example Org. All Rights Reserved.",
        "",
        *textwrap.wrap(get_license_text("Apache-2.0"), 70),
    ]
    header = "\n".join(f"# {line}" for line in lines)
    texts = [
        f"{header}\n\nimport sys\n",
        f"\n{prose(30, 1)}\r\n \r\n\r\nThis work is licensed under\r\nCC BY-SA 4.0.\r\n\r\n{prose(30, 2)}",
        f"{header}\n\nimport sys\n# All rights reserved.",
        f"{header}\n# Not for commercial use.\n\nimport sys\n",
    ]
    docs_df = documents(spark, texts)
    expected = [
        ["Apache-2.0"],
        ["CC-BY-SA-4.0"],
        ["Apache-2.0", ALL_RIGHTS_RESERVED],
        [ALL_RIGHTS_RESERVED],
    ]
    assert collect_by_doc_id(scan_licenses(docs_df), "licenses") == dict(
        enumerate(expected)
    )
    assert_same_rows(
        find_licenses(docs_df.filter("doc_id = 1")),
        [(1, 5, "CC-BY-SA-4.0", "copyleft")],
    )


def test_classifies_gnu_headers_and_identifiers_as_copyleft(spark):
    lgpl_notice = (
        "# This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser\n"
        "# General Public License as published by the Free Software Foundation; either version\n"
        "# 2.1 of the License, or (at your option) any later version."
    )
    cases = {
        f"# Copyright (C) 2004 Example Org\n{lgpl_notice}\n\nimport sys\n": (
            "LGPL-2.1-or-later",
            "copyleft",
        ),
        lgpl_notice.replace("you can", "you cannot"): (None, None),
        "/* SPDX-License-Identifier: GPL-2.0-only */": ("GPL-2.0-only", "copyleft"),
        "# SPDX-License-Identifier: AGPL-3.0-or-later": (
            "AGPL-3.0-or-later",
            "copyleft",
        ),
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "license_id", "category"
    ) == dict(enumerate(cases.values()))


def test_custom_license_directory_extends_catalog(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use it in the house,\nand nowhere else.\n")
    (tmp_path / "Blank.txt").write_text("...")
    catalog_df = known_licenses(spark).union(
        read_licenses(spark, str(tmp_path), "restricted")
    )
    result_df = scan_licenses(
        documents(spark, ["USE IT IN THE HOUSE AND NOWHERE ELSE", "?"]), catalog_df
    )
    assert collect_by_doc_id(result_df, "license_id") == {0: "House-1.0", 1: None}


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "All rights reserved.")] * 2]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "digest", "license_id"
    )
    expected = [
        (doc_id, ALL_RIGHTS_RESERVED if doc_id is None else None) for doc_id, _ in rows
    ]
    assert_same_rows(scan_licenses(docs_df).select("doc_id", "license_id"), expected)
    assert scan_licenses(docs_df.limit(0)).collect() == []
