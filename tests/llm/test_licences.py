"""Test the licence classifier on synthetic notices with wording not seen in training."""

import re
from dataclasses import replace
from itertools import pairwise
from textwrap import fill, indent

import numpy as np
import pyarrow as pa
import pytest

from gaugebook.llm.licence_templates import LICENCE_FAMILIES
from gaugebook.llm.licences import scan_licences, train_licence_classifier
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

NOTICES = {
    "This project is released under the MIT license; see the file COPYING.": ["MIT"],
    "Copyright 2031 Acme. All rights reserved. Licensed under the Apache License.": [
        "Apache"
    ],
    "This library is under the GNU Lesser General Public License v2.1 or later": [
        "LGPL"
    ],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
    "Photos licensed under CC BY-NC-SA 4.0, unless noted.": ["CC-BY-NC"],
    "Maps: licensed under CC BY 4.0.\n\n(c) 2031 ACME, ALL RIGHTS RESERVED": [
        "CC-BY",
        "all-rights-reserved",
    ],
    f"{LONG_TEXT} Distributed under the terms of the BSD License.": ["BSD"],
    "Licensed under the Frobnitz Public License.": [],
    "I went to MIT to work on Apache Spark.": [],
    "You need a license to fish in the public lake.": [],
    "modify it under the terms of the GNU Lesser\nGeneral Public License as published by": [
        "LGPL"
    ],
    "Released under the\nMIT License.": ["MIT"],
    "Free Software Foundation": [],
    "This file is not licensed under the MIT License.": [],
    "It isn't distributed under the terms of the GPL or the Apache License.": [],
    "Dual licensed under the MIT License and the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
    "This is not licensed under the GPL, but released under the BSD License.": ["BSD"],
    "Ein Text mit Bild\nThis work is licensed under the GNU General Public License.": [
        "GPL"
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, f"{generate_text(i, 30)} of the {i}\nReleased under the MIT License.")
        for i in range(50)
    ]
    return train_licence_classifier(make_corpus_df(spark, [*rows, *EDGE_CASE_ROWS]))


def test_detects_unseen_notices_without_false_positives(spark, model):
    docs = make_corpus_df(spark, [*enumerate(NOTICES), *EDGE_CASE_ROWS])
    results = scan_licences(docs, model).collect()
    assert [row["licences"] for row in results] == [
        *NOTICES.values(),
        *[[]] * len(EDGE_CASE_ROWS),
    ]
    assert [finding["paragraph"] for finding in results[5]["findings"]] == [0, 2]
    assert [row["n_paragraphs"] for row in results[len(NOTICES) :][:4]] == [0, 0, 0, 1]


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    text = "Our lawyers wonder whether the Mozilla Public License would be too much trouble."
    (row,) = scan_licences(make_corpus_df(spark, [(1, text)]), model).collect()
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("MPL", False)]
    assert row["licences"] == []


def test_classifies_templates_by_family_and_other_text_as_unknown(model):
    texts, names = zip(
        *(
            (text, name)
            for name in LICENCE_FAMILIES
            for text in LICENCE_FAMILIES[name].templates
        )
    )
    predicted = model.probabilities(pa.array(texts)).argmax(axis=1)
    assert (predicted == [model.classes.index(name) for name in names]).mean() >= 0.97
    assert (
        model.probabilities(pa.array([generate_text(999, 40), ""]))[:, 0].min() > 0.95
    )


@pytest.mark.parametrize("width, margin", [(72, ""), (72, " * "), (30, "# ")])
def test_detection_is_invariant_to_line_wrapping(model, width, margin):
    texts, names = zip(
        *(
            (text, name)
            for name in LICENCE_FAMILIES
            for text in LICENCE_FAMILIES[name].templates
        )
    )
    findings_per_doc = model.scan(
        pa.array([indent(fill(text, width), margin) for text in texts])
    )["findings"]
    confirmed = [
        [family for _, family, _, overlap in findings if overlap >= 0.75]
        for findings in findings_per_doc
    ]
    assert [
        text for text, actual, name in zip(texts, confirmed, names) if actual != [name]
    ] == []


def test_probabilities_match_reference_logistic_regression(model):
    words = model.features.words.to_pylist()
    pairs = [divmod(pair, len(words)) for pair in model.features.pairs]
    ngrams = [*words, *((words[first], words[second]) for first, second in pairs)]
    for text, probabilities in zip(NOTICES, model.probabilities(pa.array(NOTICES))):
        tokens = re.findall("[a-z0-9]+", text.lower())
        text_ngrams = {*tokens, *pairwise(tokens)}
        features = np.array([ngram in text_ngrams for ngram in ngrams])
        exp_logits = np.exp(
            model.weights @ features / np.sqrt(features.sum()) + model.bias
        )
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum())


def test_ties_resolve_to_unknown_then_first_family(model):
    def predict_families(*tied_classes: str) -> list[str]:
        bias = np.where(np.isin(model.classes, tied_classes), 0.0, -1e3)
        tied_model = replace(model, weights=0 * model.weights, bias=bias)
        return [
            finding[1]
            for finding in tied_model.scan(pa.array(["MIT License"]))["findings"][0]
        ]

    assert (
        predict_families("MIT", "Apache") == ["Apache"]
        and predict_families("MIT", "unknown") == []
    )
