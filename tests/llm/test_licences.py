"""Tests for detecting common licence notices. Copyright holders and years are fictitious."""

import re

import pytest

from millrace.llm import queries
from millrace.llm.licence_rules import RULES, SENTENCE_PATTERNS, LicenceRule
from millrace.llm.licences import scan_licences
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

BSD_START = """/* Copyright (c) 2011, Example Corp. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products\n *    derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it without restriction, subject to the following conditions:
# The above copyright notice and this permission notice shall be included in all
# copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except'

NOTICES = {
    BSD_START
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_START + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_BINARY_CLAUSE + BSD_START.replace("All rights reserved.", ""): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GNU.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    f"Copyright 2020 Example Inc. All rights reserved.\n{APACHE}": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+\nint main;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: (MIT OR ISC) AND LGPL-2.1-only": (
        ["ISC", "LGPL-2.1", "MIT"],
        "copyleft",
    ),
    "  GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": (
        ["AGPL-3.0"],
        "copyleft",
    ),
    "Photo © 2020 Jo Example, CC BY-ND 4.0": (["CC-BY-ND-4.0"], "no_derivatives"),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Code is licensed under GPLv3. Art is licensed under CC BY-NC-ND.": (
        ["CC-BY-NC-ND", "GPL-3.0"],
        "non_commercial",
    ),
    "This poem is in the public domain.": (["Public-Domain"], "public_domain"),
    "© 2019 Beispiel. Alle Rechte vorbehalten.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "Licensed under the Example Community License.": ([], "unknown"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "We compared the MIT License with the GPL. She studied at MIT and lost her driving licence.": (
        [],
        "none",
    ),
}


def test_classifies_licence_notices(table):
    scanned = scan_licences(table("text string", zip(NOTICES))).collect()
    assert {
        row.text: (row.licences, row.licence_category) for row in scanned
    } == NOTICES
    assert next(row.sentence_ids for row in scanned if row.text == MIT) == [
        "MitGrant",
        "MitNotice",
        "AsIs",
    ]


@pytest.mark.parametrize(
    ("text", "licence", "category"),
    [
        (
            "This dataset is provided under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "non_commercial",
        ),
        ("Use is subject to CC BY-ND 4.0.", "CC-BY-ND-4.0", "no_derivatives"),
        ("This file is governed by the MPL 2.0.", "MPL-2.0", "copyleft"),
    ],
)
def test_detects_grants_without_the_word_licence(table, text, licence, category):
    (row,) = scan_licences(table("text string", [(text,)])).collect()
    assert (row.licences, row.licence_category) == ([licence], category)


def test_keyword_prefilter_has_no_false_negatives(table):
    verbs = [
        "licensed under",
        "LICENCED under",
        "released under",
        "distributed under",
        "available under",
    ]
    verbs += [
        "published under",
        "provided under",
        "covered by",
        "governed by",
        "modify\n * it under",
        "subject to",
    ]
    names = [
        name.removeprefix("Names:")
        for name in SENTENCE_PATTERNS
        if name.startswith("Names:")
    ]
    grants = {
        f"Hello. It is {verb} the {name}. Bye.": [name]
        for verb in verbs
        for name in names
    }
    grants |= {
        "MPL Version 2.0, January 2012": ["MPL-2.0"],
        "© Jo Example, CC BY 4.0": ["CC-BY-4.0"],
    }
    docs_df = table("text string", zip([*grants, *NOTICES, 'It is provided "as is".']))
    scanned = scan_licences(docs_df).collect()
    unfiltered = scan_licences(docs_df, keywords=[""]).collect()
    assert sorted(scanned) == sorted(unfiltered)
    assert {row.text: row.licences for row in scanned if row.text in grants} == grants


def test_derives_keywords_from_custom_sentence_patterns(table):
    docs_df = table("text string", [("For in-house use only.",)])
    scanned_df = scan_licences(
        docs_df,
        {"InHouse": "in house use only"},
        [LicenceRule("In-House", "proprietary", "InHouse")],
    )
    assert scanned_df.first().licences == ["In-House"]


def test_detects_corpus_licences_without_shuffles_or_python_operators(
    spark, corpus, documents
):
    licence_by_line = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                licence_by_line[line]
                for line in licence_by_line
                if line in (doc["text"] or "")
            ),
        )
        for doc in documents
    ]
    findings_df = queries.licence_findings(spark, corpus)
    assert any(names for _, names in expected) and not re.search(
        "Exchange|Python", get_physical_plan(findings_df)
    )
    assert_rows(findings_df.select("doc_id", "licences"), expected)


def test_handles_edge_case_rows(table):
    long_texts = [
        generate_text(5, 100_000) + "\n" + MIT,
        "license " + "-" * 200_000 + "\n" * 200_000,
        "licensed under the " * 5000,
    ]
    docs_df = table(
        TEXT_SCHEMA,
        [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (None, MIT), (None, MIT)],
    )
    scanned_df = scan_licences(add_conflicting_columns(docs_df))
    expected = enumerate(
        ["none"] * len(EDGE_CASE_TEXTS) + ["permissive", "none", "unknown"]
    )
    assert_rows(
        scanned_df.select("doc_id", "licence_category"),
        [*expected, *[(None, "permissive")] * 2],
    )
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_licences(table(TEXT_SCHEMA, [])).collect() == []
