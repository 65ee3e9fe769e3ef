"""Tests for license detection on notices that are not in the classifier's training data."""

import pytest

from cratewise.llm import licenses
from cratewise.llm.corpus import read_table
from cratewise.llm.license_texts import LicenseFamily
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_texts,
)
from tests.rows import collect_records

# Synthetic license notices, and hard negatives that only resemble them.
HELD_OUT_LICENSE_CASES = {
    "You can use this code freely under the MIT license, see COPYING.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated"
    ' documentation files (the "Software"), to deal\n# in the Software without restriction, including': "MIT",
    "Our library ships under the Apache License, Version 2.0 (January 2004).": "Apache",
    "Use of this source code is governed by a BSD-style license that can be found in the root folder.": "BSD",
    "The firmware falls under the GNU General Public License.": "GPL",
    "THE BINDINGS FALL UNDER THE GNU LESSER GENERAL PUBLIC LICENSE!!": "LGPL",
    "The server falls under the GNU Affero General Public License.": "AGPL",
    "These files are covered by the Mozilla Public License.": "MPL",
    "Photo: J. Doe, Creative Commons Attribution 3.0 Unported.": "CC-BY",
    "Contributions are shared as CC BY-SA 3.0.": "CC-BY-SA",
    "Map data: CC### BY-NC-ND$$$ 2.5.": "CC-BY-NC",
    "© 2031 Example Fruit Ltd. All Rights Reserved.": "proprietary",
    "He lost his license after the accident.": "unknown",
    "Sie fuhr mit dem Rad.": "unknown",
    "The Apache people have rights to this land, which is reserved for them.": "unknown",
    "Licensed under the Microsoft Reciprocal License.": "unknown",
    "The general public was not told.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    return licenses.fit_license_model(licenses.generate_training_examples(spark))


def test_classifies_held_out_notices_and_ignores_hard_negatives(spark, model):
    texts = [
        f"{random_text(30, seed)}.\n{notice}\n\n{random_text(30, -seed)}"
        for seed, notice in enumerate(HELD_OUT_LICENSE_CASES)
    ]
    results = collect_by_id(
        licenses.scan_licenses(make_documents_df(spark, texts), model)
    )
    assert {
        notice: results[doc_id]["license"]
        for doc_id, notice in enumerate(HELD_OUT_LICENSE_CASES)
    } == HELD_OUT_LICENSE_CASES


def test_handles_multiple_notices_and_edge_case_texts(spark, model):
    multi_license_text = "Released under the MIT License.\r\nSome text.\n \nAll rights reserved.\nAll rights reserved."
    results = collect_by_id(
        licenses.scan_licenses(
            make_documents_df(spark, [multi_license_text, *EDGE_CASE_TEXTS]), model
        )
    )
    assert (results[0]["licenses"], results.pop(0)["n_confirmed"]) == (
        "MIT,proprietary",
        3,
    )
    no_license_row = {
        "license": "unknown",
        "probability": None,
        "licenses": "",
        "n_confirmed": 0,
        "n_unconfirmed": 0,
    }
    assert list(results.values()) == [no_license_row] * len(EDGE_CASE_TEXTS)
    notices = collect_records(
        licenses.find_notices(
            make_documents_df(spark, [multi_license_text]), model
        ).orderBy("paragraph")
    )
    assert [(row["paragraph"], row["coverage"]) for row in notices] == [
        (0, 1.0),
        (2, 1.0),
        (3, 1.0),
    ]


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    long_form_templates = {
        "MIT": LicenseFamily((), ("Permission is hereby granted, free of charge.",))
    }
    documents_df = make_documents_df(
        spark, ["Released under the MIT License.", "All rights reserved."]
    )
    for row in collect_by_id(
        licenses.scan_licenses(documents_df, model, long_form_templates)
    ).values():
        assert (row["license"], row["n_unconfirmed"]) == ("unknown", 1)


def test_detects_expected_licenses_in_sample_corpus(spark, model, medium_folder):
    family_by_keyword = {
        "GNU": "GPL",
        "Released": "MIT",
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "reserved": "proprietary",
    }
    results = collect_by_id(
        licenses.scan_licenses(read_table(spark, medium_folder, "documents"), model)
    )
    for doc_id, text in read_texts(medium_folder).items():
        assert results[doc_id]["licenses"] == ",".join(
            sorted(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in text
            )
        )
    assert sum(row["n_unconfirmed"] for row in results.values()) < sum(
        row["n_confirmed"] for row in results.values()
    )


def test_fit_raises_without_license_examples(spark):
    with pytest.raises(ValueError, match="too few examples"):
        licenses.fit_license_model(
            spark.sql("SELECT 'Some text' AS paragraph, 'unknown' AS family")
        )
