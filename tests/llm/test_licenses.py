"""Test the license scanner on synthetic notices whose wording is not in the training data."""

import re
import textwrap

import pytest

from tests.llm.corpus import (
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import recorded_plans
from voltledger.llm import queries
from voltledger.llm.licenses import LicenseClassifier, build_training_paragraphs

NOTICES = {
    "Our little tool comes with the MIT license, enjoy.": "MIT",
    "You may reuse it according to the APACHE LICENSE (version 2.0).": "Apache",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "you can redistribute it under the GNU General Public License as published": "GPL",
    "It links to a part under the GNU Lesser General Public License, v2.1.": "LGPL",
    "Servers must honour the GNU Affero General Public License.": "AGPL",
    "Photo: A. Person, CC BY-SA 3.0": "CC-BY-SA",
    "Figures may be shared (CC BY-NC-ND 3.0).": "CC-BY-NC",
    "Open access article, CC BY 4.0": "CC-BY",
    "© 2031 Widgets Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Released under the Teapot License.": "unknown",
    "MIT researchers counted Apache helicopters.": "unknown",
    "Ich gehe mit dem Hund.": "unknown",
    "A general remark on public holidays.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    corpus = [(n, f"the {generate_text(n, 20)} of this") for n in range(400)]
    corpus += [(400, None), (401, "All rights reserved.")]
    return LicenseClassifier.train(build_training_paragraphs(documents(spark, corpus)))


def test_classifies_license_families_and_rejects_hard_negatives(spark, classifier):
    actual = sorted(classifier.scan(documents(spark, enumerate(NOTICES))).collect())
    assert dict(zip(NOTICES, (row.license for row in actual))) == NOTICES


def test_detects_notice_regardless_of_line_wrapping(spark, classifier):
    notice = (
        "Whoever passes on this little made-up program does so under the GNU Affero General "
        "Public License, as its authors wish."
    )
    texts = [
        newline.join(
            [
                "Title",
                *textwrap.wrap(notice, width, subsequent_indent=indent),
                "The end",
            ]
        )
        for width in range(62, 100, 4)
        for indent, newline in (("", "\n"), (" * ", "\r\n"))
    ]
    actual = classifier.scan(documents(spark, enumerate(texts)))
    assert sort_rows(
        actual.select("n_paragraphs", "families", "findings.paragraph")
    ) == [(3, ["AGPL"], [1])] * len(texts)


def test_prediction_without_template_match_is_not_confirmed(spark, classifier):
    docs = documents(spark, [(1, "Released under the MIT License.")])
    (row,) = classifier.scan(docs, templates=[("MIT", "MIT License of 1988")]).collect()
    (finding,) = row.findings
    assert (finding.family, finding.similarity, finding.confirmed) == (
        "MIT",
        3 / 7,
        False,
    )
    assert finding.probability > 0.9 > 0.1 > finding.unknown_probability
    assert (row.license, row.families) == ("unknown", [])


def test_handles_edge_case_rows_and_notices_at_end_of_long_texts(spark, classifier):
    long_text = "\n".join(generate_text(n, 30) for n in range(3000)) + "\nISC License\n"
    long_text += generate_text(1, 50_000) + " All rights reserved."
    docs = [(1, None), (2, ""), (None, "ISC License"), (3, long_text), (3, long_text)]
    actual = classifier.scan(documents(spark, docs))
    assert sort_rows(
        actual.select("doc_id", "n_paragraphs", "families", "findings.paragraph")
    ) == [
        (1, 1, [], []),
        (2, 1, [], []),
        *[(3, 3002, ["ISC", "proprietary"], [3000, 3001])] * 2,
        (None, 1, ["ISC"], [0]),
    ]


def test_calibrated_probability_approximates_label_frequency(spark):
    rows = [("own" if n % 10 < 7 else None, f"our terms apply {n}") for n in range(300)]
    rows += [(None, f"plain {n}") for n in range(3000)]
    model = LicenseClassifier.train(
        create_df(spark, "family STRING, text STRING", rows)
    )
    (row,) = model.scan(
        documents(spark, [(1, "Our terms apply")]), [("own", "terms")]
    ).collect()
    assert row.license == "own"
    assert row.findings[0].probability == pytest.approx(0.7, abs=0.12)


def test_empty_tables(spark, classifier):
    assert classifier.scan(documents(spark, [])).collect() == []
    assert build_training_paragraphs(documents(spark, [])).count() > 0
    untrained_model = LicenseClassifier.train(
        create_df(spark, "family STRING, text STRING", [])
    )
    assert (
        untrained_model.scan(documents(spark, [(1, "MIT License")])).first().license
        == "unknown"
    )


def test_query_detects_licenses_without_python_udfs(spark, sample_tables):
    with recorded_plans(spark) as plans:
        actual = queries.document_licenses(spark, sample_tables).select(
            "doc_id", "families"
        )
        actual = dict(actual.collect())
    assert not re.search("Python|Arrow", "".join(plans))
    family_by_keyword = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT License": "MIT",
        "rights reserved": "proprietary",
    }
    assert actual == {
        doc_id: [
            family for keyword, family in family_by_keyword.items() if keyword in text
        ]
        for doc_id, text in read_table_rows(
            sample_tables, "documents", "doc_id", "text"
        )
    }
