import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import assert_same_rows, get_executed_plan, collect_tuples
from tillroll.llm import licenses
from tillroll.llm.license_rules import Rule, Terms

# The copyright holders and years in these notices are fictitious.
BSD_2 = """/*
 * Copyright (c) 2011 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, {}.
"""
OR_LATER_CLAUSE = (
    "either version {} of the License, or\n# (at your option) any later version"
)

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "DISTRIBUTED UNDER THE TERMS OF THE GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "Licenced under the GPL.": (["GPL"], "copyleft"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "© 2020 Example Inc. All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "Released under the MIT License\nAll rights reserved": (
        ["MIT", "All-Rights-Reserved"],
        "reserved",
    ),
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + "Some other words. " + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], None),
    MIT_GRANT + "This licence ends on Fridays. " + MIT_NOTICE: ([], None),
    GNU_HEADER.format("", OR_LATER_CLAUSE.format(3)): (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    GNU_HEADER.format("Lesser ", OR_LATER_CLAUSE.format(2.1)): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    GNU_HEADER.format("", "version 2"): (["GPL-2.0-only"], "copyleft"),
    "This file is not licensed under the MIT License.": ([], None),
    "Harvard and MIT issue no driving licence.": ([], None),
    "And MIT issues no driving licence.": ([], None),
    "No. And MIT issues no driving licence.": ([], None),
    "Released under mitigating circumstances, on licence.": ([], None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [f"{prose(1)}.\n\n{notice}\n\n{prose(2)}." for notice in CASES]
    return dict(
        zip(
            CASES,
            sorted(
                licenses.scan(table(spark, "documents", enumerate(texts))).collect()
            ),
        )
    )


@pytest.mark.parametrize("notice", CASES, ids=range(len(CASES)))
def test_detects_license_notices_embedded_in_prose(scanned, notice):
    assert (scanned[notice].licenses, scanned[notice].terms) == CASES[notice]


def test_unknown_legal_sentence_is_counted_and_keeps_its_position(scanned):
    row = scanned[MIT_GRANT + "This licence ends on Fridays. " + MIT_NOTICE]
    assert (row.sentence_ids, row.unknown_sentences) == (
        ["mit-grant", "unknown", "mit-notice"],
        1,
    )


def test_scan_handles_edge_case_duplicate_and_long_texts(spark):
    long_text = f"{prose(1, 200_000)} {'#' * 100_000}\nAll rights reserved."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    expected = [
        (i, ["All-Rights-Reserved"] if text is long_text else []) for i, text in rows
    ]
    result_df = licenses.scan(table(spark, "documents", rows))
    assert_same_rows(collect_tuples(result_df.select("doc_id", "licenses")), expected)


def test_scan_supports_custom_catalogue(spark):
    sentences = {"ask": "ask us", "pay": "pay us"}
    catalogue = licenses.Catalogue(
        ["us"], sentences, [Rule("House", Terms.RESERVED, "ask pay")]
    )
    docs = table(spark, "documents", [(1, "Ask us. Pay us."), (2, "Pay us. Ask us.")])
    assert [
        row.licenses for row in sorted(licenses.scan(docs, catalogue).collect())
    ] == [["House"], []]


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(
        licenses.scan(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Pandas")
    )
