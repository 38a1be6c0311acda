"""Tests for license scanning. The modified licenses and surrounding text are synthetic."""

import random
import textwrap

from spinlake.llm.license_matching import LicenseTemplate, load_standard_templates
from spinlake.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    with_clashing_columns,
)

TEMPLATES = load_standard_templates()
MIT, BSD = (
    next(t.text for t in TEMPLATES if t.license == name)
    for name in ("MIT", "BSD-3-Clause")
)
NON_LICENSE_TEXT = (
    "The general public may use this version of the software under the terms of their contract. "
    "A driving license is no warranty, and the authors reserved the rights to the documentation. "
)


def run_license_scan(spark, texts, **options):
    return sorted(
        scan_licenses(
            with_clashing_columns(documents(spark, texts)), **options
        ).collect()
    )


def test_distinguishes_every_template_regardless_of_surrounding_text(spark):
    rng = random.Random(0)
    contexts = ["", NON_LICENSE_TEXT * 2, generate_prose(rng, 20)]
    cases = [(template, context) for template in TEMPLATES for context in contexts]
    texts = [
        f"😀{context}\n{textwrap.indent(textwrap.fill(template.text, 70), ' * ')}\n{context}"
        for template, context in cases
    ]
    for row, text, (template, _) in zip(run_license_scan(spark, texts), texts, cases):
        assert row.licenses == [template.license], text
        (notice,) = row.notices
        assert not notice.missing and not notice.added and notice.saved_bytes > 0
        assert text[notice.start : notice.end].startswith(template.text[:2])


def test_reports_differences_and_does_not_confirm_materially_changed_licenses(spark):
    renamed = BSD.replace("the copyright holder nor", "Acme nor")
    negated = MIT.replace("hereby granted", "not granted")
    renamed_row, negated_row, truncated_row = run_license_scan(
        spark, [renamed, negated, MIT[: len(MIT) // 2]]
    )
    assert renamed_row.licenses == ["BSD-3-Clause"]
    assert renamed_row.notices[0][-2:] == (["the", "copyright", "holder"], ["acme"])
    assert negated_row.licenses == [] and negated_row.notices[0][-2:] == (
        ["hereby"],
        ["not"],
    )
    assert truncated_row.notices == []


def test_negated_license_is_detected_but_not_confirmed(spark):
    expected = {
        "This is not released under the MIT License.": [],
        "It isn't covered by the\n * Apache License 2.0.": [],
        "No longer under CC BY 4.0, but under the MIT License.": ["MIT"],
        "Do not use it except under the MIT License.": ["MIT"],
        "Like it or not. Released under the MIT License.": ["MIT"],
        "Slipknot, released under the MIT License.": ["MIT"],
    }
    results = run_license_scan(spark, list(expected))
    assert [row.licenses for row in results] == list(expected.values())
    assert all(row.notices for row in results)


def test_concatenated_licenses_yield_one_notice_per_occurrence(spark):
    (row,) = run_license_scan(spark, [f"All rights reserved.\n{BSD}\n{MIT}\n" * 25])
    expected = ["LicenseRef-All-Rights-Reserved", "BSD-3-Clause", "MIT"] * 25
    assert [notice.license for notice in row.notices] == expected


def test_detects_short_notice_in_long_legal_text(spark):
    (row,) = run_license_scan(
        spark, [f"{NON_LICENSE_TEXT * 20} CC0 1.0 Universal. {NON_LICENSE_TEXT * 20}"]
    )
    assert row.licenses == ["CC0-1.0"]


def test_texts_without_a_license_have_no_notices(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        NON_LICENSE_TEXT,
        "license " * 20_000,
        "Apache License, Version 9.9",
    ]
    assert [row[1:] for row in run_license_scan(spark, texts)] == [([], [])] * len(
        texts
    )
    assert run_license_scan(spark, []) == []


def test_custom_templates_apply_to_every_row_and_ties_resolve_to_first(spark):
    custom_templates = [
        LicenseTemplate(name, "Free to all who feed the ducks")
        for name in ("Ducks", "Geese")
    ]
    docs = make_documents_df(
        spark, [(None, "It is free to all who feed the ducks.")] * 2
    )
    assert [
        row[:2] for row in scan_licenses(docs, custom_templates, ["ducks"]).collect()
    ] == [(None, ["Ducks"])] * 2
