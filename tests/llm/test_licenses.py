"""Tests for the license classifier on held-out notices. Company and project names are fictional."""

import pytest

from tapeloom.llm import licenses
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    make_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_dicts, collect_tuples

UNSEEN_NOTICES = {
    "Frobnicator is open source and made available under the MIT license; see the file for details.": [
        "MIT"
    ],
    " * Licensed to you under the Apache License,\n * Version 2.0; you may obtain a copy on request.": [
        "Apache"
    ],
    "You can share this tool under the GNU General Public License v3 or later.": [
        "GPL"
    ],
    "The bindings are covered by the GNU Lesser General Public License.": ["LGPL"],
    "Our server is distributed under the GNU Affero General Public License.": ["AGPL"],
    "Photographs on this page are licensed under CC BY-SA 3.0.": ["CC-BY-SA"],
    "Lecture notes are shared under a CC BY-NC-ND 4.0 licence.": ["CC-BY-NC"],
    "The data set is released under CC BY 4.0.": ["CC-BY"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "© 2031 Quillmoor Press. ALL RIGHTS RESERVED.": ["proprietary"],
    "This plugin is licensed under the Quillmoor Community License.": ["unknown"],
    "Released under the Zebrafish Public License, version 7.": ["unknown"],
    "Released under the MIT License.\nAll rights reserved.\n\nLicensed under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    "My cousin teaches chemistry at MIT and cycles to work.": [],
    "The new version of the software is free of known bugs, and the public may use it soon.": [],
    "They talked about civil rights under the old oak.": [],
}


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    return licenses.fit(
        make_documents(
            spark, [*edge_case_rows(), *((i, generate_text(i, 40)) for i in range(50))]
        )
    )


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    rows = [
        (i, f"{generate_text(i, 24)}\n{text}\n\n{generate_text(-i, 24)}")
        for i, text in enumerate(UNSEEN_NOTICES)
    ]
    predictions = [
        families
        for _, families in collect_tuples(
            model.scan(make_documents(spark, rows)), "doc_id", "licenses"
        )
    ]
    assert dict(zip(UNSEEN_NOTICES, predictions)) == UNSEEN_NOTICES


def test_prediction_without_matching_template_is_unknown(spark, model):
    docs = make_documents(spark, [(1, "Released under the MIT License.")])
    (statement,) = collect_dicts(model.scan(docs, min_similarity=1.1))[0]["statements"]
    assert (statement["family"], statement["best_guess"]) == ("unknown", "MIT")
    assert statement["confidence"] >= model.min_confidence >= 0.5


def test_handles_edge_case_documents(spark, model):
    long_text = "\n".join(
        [*[generate_text(1, 12)] * 3000, "Released under the MIT License."]
    )
    rows = [*edge_case_rows(), (1, long_text), (1, long_text)]
    result = collect_dicts(
        model.scan(with_clashing_columns(make_documents(spark, rows), "licenses"))
    )
    assert len(result) == len(rows)
    assert_clashing_columns_kept(result)
    actual = [
        (row["doc_id"], notice["paragraph"], notice["family"])
        for row in result
        for notice in row["statements"]
    ]
    assert actual == [(1, 3000, "MIT")] * 2


def test_fit_and_scan_handle_empty_input(spark):
    empty_docs = make_documents(spark, [])
    assert licenses.fit(empty_docs).scan(empty_docs).isEmpty()
