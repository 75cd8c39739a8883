"""Tests that license notices are detected regardless of position or formatting. The modified notices are synthetic."""

from __future__ import annotations

import random
import re
import textwrap

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.llm import licenses, plans
from logweir.llm.license_texts import LICENSE_CUE_PATTERN, TEMPLATES, LicenseTemplate
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

MIT = next(template.text for template in TEMPLATES if template.license == "MIT")
LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def scan():
    return licenses.Scanner(TEMPLATES, LICENSE_CUE_PATTERN, 0.85).scan


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_template_standalone_and_as_comment_in_prose(scan, template):
    rng = random.Random(1)
    comment = textwrap.indent(
        textwrap.fill(template.text.upper(), 40, break_long_words=False), " * "
    )
    for text in (
        template.text,
        *(f"{prose(rng, 200)}\n{comment}\n{prose(rng, 200)}" for _ in range(5)),
    ):
        (finding,) = scan(text)
        assert (finding.license, finding.confirmed, finding.differences) == (
            template.license,
            True,
            [],
        )
        assert (
            text[finding.start : finding.end].lower().split()[0]
            == template.text.lower().split()[0]
        )


def test_harmless_edits_are_reported_and_material_edits_prevent_confirmation(scan):
    (harmless,) = scan(MIT.replace("any person", "anybody").replace("merge, ", ""))
    assert harmless.confirmed and harmless.differences == [
        ("any person", "anybody"),
        ("merge", ""),
    ]
    (negated_grant,) = scan(MIT.replace("hereby", "hereby not"))
    assert not negated_grant.confirmed and negated_grant.differences == [("", "not")]
    (unknown_version,) = scan(
        "Released under the GNU General Public License, version 4."
    )
    assert not unknown_version.confirmed and unknown_version.differences[0][1] == "4"
    (negated_statement,) = scan("This file is not licensed under the MIT License.")
    assert not negated_statement.confirmed


def test_detects_one_line_notice_despite_low_compression_gain(scan):
    rng = random.Random(3)
    for _ in range(100):
        prefix, suffix = prose(rng, 60), prose(rng, 60)
        for statement, license_id in LICENSE_STATEMENTS.items():
            text = f"{prefix} The seats under the roof are all reserved. {statement} {suffix}"
            assert [(finding.license, finding.confirmed) for finding in scan(text)] == [
                (license_id, True)
            ]


def test_ignores_license_keywords_in_ordinary_prose(scan):
    assert (
        scan(
            "She lost her driving license under the old rules, and her copyright claim needed permission."
        )
        == []
    )


def test_detects_consecutive_notices_separately(scan):
    findings = scan(" ".join([*LICENSE_STATEMENTS, MIT] * 30))
    assert [finding.license for finding in findings] == [
        *LICENSE_STATEMENTS.values(),
        "MIT",
    ] * 30
    assert all(finding.similarity == 1 for finding in findings)


def test_preserves_edge_case_rows_and_scans_long_text_to_end(spark):
    long_text = "😀 " + prose(random.Random(2), 700_000) + " All rights reserved"
    docs_df = documents(
        spark, [*((1, text) for text in EDGE_CASE_TEXTS), (2, long_text)]
    )
    scanned_df = licenses.scan_licenses(
        add_conflicting_columns(docs_df, "licenses", "findings")
    )
    expected = [(1, "", None)] * len(EDGE_CASE_TEXTS) + [
        (2, "LicenseRef-All-Rights-Reserved", len(long_text))
    ]
    assert_rows_equal(
        scanned_df.select(
            "doc_id", F.array_join("licenses", " "), F.get("findings", 0)["end"]
        ),
        expected,
    )
    assert licenses.scan_licenses(docs_df.limit(0)).collect() == []


def test_rejects_template_that_does_not_match_cue_pattern(spark):
    with pytest.raises(ValueError, match="Own"):
        licenses.scan_licenses(
            documents(spark, []),
            [LicenseTemplate("Own", "Do as you please with this text.")],
        )


def test_sample_document_licenses_match_substring_search(spark, sample_dir):
    doc_rows = collect_rows(
        plans.read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = {
        doc_id: sorted(
            license_id
            for statement, license_id in LICENSE_STATEMENTS.items()
            if statement in text
        )
        for doc_id, text in doc_rows
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                plans.license_findings(spark, sample_dir).select("doc_id", "licenses")
            )
        )
        == expected
    )


def test_detects_all_existing_and_inserted_notices_in_large_sample(scan, large_dir):
    def get_confirmed_licenses(text):
        return sorted({finding.license for finding in scan(text) if finding.confirmed})

    texts = (
        pq.read_table(f"{large_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    for text in texts:
        assert get_confirmed_licenses(text) == sorted(
            license_id
            for statement, license_id in LICENSE_STATEMENTS.items()
            if statement in text
        )
    for text in [
        text
        for text in texts
        if len(text) >= 800 and not re.search(LICENSE_CUE_PATTERN, text, re.I)
    ][::50]:
        for offset in (0, text.rfind(" ", 0, len(text) // 2) + 1, len(text)):
            for statement, license_id in LICENSE_STATEMENTS.items():
                assert get_confirmed_licenses(
                    f"{text[:offset]} {statement} {text[offset:]}"
                ) == [license_id]
