"""Test the license scan on notices outside its templates and on hard negatives that resemble notices."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygraph.llm import licenses
from tallygraph.llm.license_notices import GRANT_PHRASES, LICENSES, STATEMENTS
from tallygraph.llm.licenses import CLASSES, fit_license_model, scan_licenses
from tests.helpers import assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "You can redistribute it under the terms of the GNU General Public\nLicense, version 2, as published.": "GPL-2.0",
    "This library is distributed under the GNU Lesser General Public License.": "LGPL",
    "Copyright 2020 A. Person. All rights reserved.": "all-rights-reserved",
    "Photos are licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Text is available under CC BY-SA 4.0; see the terms.": "CC-BY-SA-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file.': "Apache-2.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "It is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": "CC-BY-NC-SA-4.0",
    "It is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.": "CC-BY-NC-ND-4.0",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA-4.0",
    "licensed under CC BY-NC 3.0": "CC-BY-NC-3.0",
    "License: MIT": "MIT",
    "It is not licensed under the MIT License, but under the GPLv2.": "GPL-2.0",
}
# (family, text) pairs covering every template statement and license name.
TEMPLATES = [(family, text) for family, _, text in STATEMENTS]
TEMPLATES += [
    (entry.family, f"This is licensed under {name}")
    for entry in LICENSES
    for name in entry.names
]
HARD_NEGATIVES = [
    "His fishing license was released under protest.",
    "The rights to all reserved seats lapse at noon.",
    "We compared the MIT License with the GNU General Public License.",
    "This file is not licensed under the MIT License.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(spark, [(n, prose(n) + " of the end") for n in range(50)])
    )


def test_identifies_notices_and_ignores_hard_negatives(spark, model):
    texts = [
        f"{prose(n)}.\n{text}\n\n{prose(-n)}"
        for n, text in enumerate([*NOTICES, *HARD_NEGATIVES])
    ]
    findings_by_id = dict(
        rows(
            scan_licenses(documents(spark, enumerate(texts)), model),
            "doc_id",
            "findings",
        )
    )
    assert [
        [finding.license for finding in findings_by_id[n]] for n in range(len(texts))
    ] == [
        *([name] for name in NOTICES.values()),
        *([] for _ in HARD_NEGATIVES),
    ]
    assert all(
        f.paragraph == 1 and 0.5 < f.probability <= 1
        for findings in findings_by_id.values()
        for f in findings
    )


def test_every_template_is_recognised(spark, model):
    scanned = scan_licenses(
        documents(spark, enumerate(text for _, text in TEMPLATES)), model
    )
    assert sorted(rows(scanned, "doc_id", "family")) == list(
        enumerate(family for family, _ in TEMPLATES)
    )


def test_recognises_unseen_phrasings_and_matches_reference_linear_model(spark, model):
    phrasings = [
        "Feel free to reuse my drawings under {}.",
        "The maintainers put the whole repository under the {} last spring.",
        "Downloads remain subject to the {}.",
        "Everything here falls under {}, unless stated otherwise.",
        "Contributions are accepted on the terms of the {}.",
    ]
    cases = [
        (entry.family, phrasing.format(entry.names[0]))
        for entry in LICENSES
        for phrasing in phrasings
    ]
    findings_by_text = dict(
        rows(
            scan_licenses(
                documents(spark, enumerate(text for _, text in cases)), model
            ),
            "text",
            "findings",
        )
    )
    assert (
        np.mean(
            [
                [finding.family for finding in findings_by_text[text]] == [family]
                for family, text in cases
            ]
        )
        >= 0.9
    )
    for text, findings in findings_by_text.items():
        words = re.findall(r"[a-z]+|\d+", text.lower())
        ngrams = model.weights.keys() & {*words, *map(" ".join, zip(words, words[1:]))}
        logits = dict(
            zip(
                CLASSES,
                np.sum(
                    [model.intercepts, *(model.weights[ngram] for ngram in ngrams)],
                    axis=0,
                ),
            )
        )
        for finding in findings:
            assert finding.probability == pytest.approx(
                1 / (1 + math.exp(logits["unknown"] - logits[finding.family]))
            )


def test_grant_overrides_all_rights_reserved_and_sentence_can_have_two_licenses(
    spark, model
):
    texts = [
        f"Copyright (c) 2020 A. Person.\nAll rights reserved.\n\n{STATEMENTS[5].text}, are permitted.",
        "All rights reserved. Use of this code is governed by a BSD-style license.",
        "The code is released under the MIT License and the photos under CC BY-NC 4.0.",
    ]
    scanned = rows(
        scan_licenses(documents(spark, enumerate(texts)), model),
        "doc_id",
        "family",
        "licenses",
    )
    assert scanned == [
        (0, "BSD", ["BSD"]),
        (1, "BSD", ["BSD"]),
        (2, "CC-BY-NC", ["CC-BY-NC-4.0", "MIT"]),
    ]


def test_paragraph_prefilter_does_not_change_results(spark, model, monkeypatch):
    word_lists = [
        text.split()
        for text in [
            *(text for _, text in TEMPLATES),
            *(f"It is {grant} GPL" for grant in GRANT_PHRASES),
        ]
    ]
    perturbed_texts = {
        " ".join(words[:i] + words[i + 1 :])
        for words in word_lists
        for i in range(len(words))
    }
    docs = documents(spark, enumerate(sorted(perturbed_texts)))
    with_prefilter = rows(scan_licenses(docs, model), "doc_id", "licenses")
    monkeypatch.setattr(licenses, "_has_anchor", lambda paragraph: F.lit(True))
    assert rows(scan_licenses(docs, model), "doc_id", "licenses") == with_prefilter


def test_handles_edge_case_rows_and_multiple_licenses(spark, model):
    multi_license_text = f"Released under the MIT License.\n{prose(1, 20_000)}.\nLicensed under the GNU GPL."
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, multi_license_text),
            (None, multi_license_text),
        ],
        ["findings", "family", "a.b"],
    )
    expected = [(n, "unknown", []) for n in range(8)] + [
        (None, "GPL", ["GPL", "MIT"])
    ] * 2
    assert_rows_equal(
        rows(scan_licenses(docs, model), "doc_id", "family", "licenses"), expected
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert rows(scan_licenses(docs, fit_license_model(docs))) == []


def test_scan_plan_has_no_udfs_or_shuffles(spark, model):
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("string(id) AS text"), model)
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "UDF", "Exchange")
    )
