"""Tests for license detection on documents with injected license text."""

from __future__ import annotations

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    random_text,
)
from tillmart.llm.license_templates import COMMON_LICENSES
from tillmart.llm.licenses import scan_licenses


def trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def test_uniquely_identifies_each_license_at_any_offset(spark, without_python):
    cases = [
        (name, text, offset) for name, text in COMMON_LICENSES for offset in range(9)
    ]
    texts = (
        f"{random_text(t, offset)} {t} {random_text(0, 5 * (offset % 3))}"
        for _, t, offset in cases
    )
    results = collect_by_id(scan_licenses(make_documents(spark, enumerate(texts))))
    for doc_id, (name, text, offset) in enumerate(cases):
        last_word = offset + len(re.findall(r"[^\W_]+", text)) - 1
        match = {
            "first_word": offset,
            "last_word": last_word,
            "license": name,
            "containment": 1.0,
        }
        assert (results[doc_id]["licenses"], results[doc_id]["matches"]) == (
            [name],
            [match],
        )


def test_modified_copies_match_iff_containment_meets_threshold(spark):
    # Synthetic licenses with lengths on both sides of the narrow/wide window boundary.
    templates = [
        (f"L{size}", random_text(size, size)) for size in (8, 17, 25, 26, 40, 150)
    ]
    copies = [
        (name, text, replace_random_words(text, n, 1 + n % 3 * len(text.split()) // 25))
        for name, text in templates
        for n in range(40)
    ]
    texts = [
        f"{random_text(n, n % 23)} {copy} {random_text(-n, 9)}"
        for n, (_, _, copy) in enumerate(copies)
    ]
    texts = [f"pad {text}" for text in texts]
    results = collect_by_id(
        scan_licenses(make_documents(spark, enumerate(texts)), templates)
    )
    num_matched = 0
    for doc_id, text in enumerate(texts):
        containment = {
            n: len(trigrams(t) & trigrams(text)) / len(trigrams(t))
            for n, t in templates
        }
        expected = {name: score for name, score in containment.items() if score >= 0.8}
        assert {
            m["license"]: m["containment"] for m in results[doc_id]["matches"]
        } == expected
        num_matched += bool(expected)
    assert 60 < num_matched < len(texts) - 60


def test_ignores_scattered_phrases_and_detects_dual_licenses(spark):
    phrases = ["under the Apache License", "Apache License, Version 2", "Version 2.0"]
    dual_license = (
        "RELEASED UNDER THE\n * MIT LICENSE or under the Apache License (version 2.0)"
    )
    scattered = f" {random_text(1, 40)} ".join(phrases)
    results = collect_by_id(
        scan_licenses(make_documents(spark, [(1, scattered), (2, dual_license)]))
    )
    assert (results[1]["licenses"], results[2]["licenses"]) == (
        [],
        ["Apache-2.0", "MIT"],
    )


def full_license_text(license_name):
    return max(
        (text for name, text in COMMON_LICENSES if name == license_name), key=len
    )


def test_reports_each_notice_as_separate_match(spark):
    bsd2, bsd3, mit = (
        (n, full_license_text(n)) for n in ("BSD-2-Clause", "BSD-3-Clause", "MIT")
    )
    # Synthetic variants of the license text.
    early_edit, late_edit = (
        ("MIT", mit[1].replace(word, "other")) for word in ("charge", "publish")
    )
    reordered = ("MIT", " ".join(mit[1].split()[25:] + mit[1].split()[:25]))
    cases = [
        [("LicenseRef-All-Rights-Reserved", "All rights reserved.")] * 7,
        [("MIT", "under the MIT License")] * 3,
        [mit] * 6,
        [bsd2, bsd3],
        [bsd3, bsd2, bsd2, bsd3],
        [bsd2, (bsd3[0], bsd3[1].replace("retain", "keep"))],
        [early_edit, late_edit, mit, early_edit],
        [reordered, bsd2],
    ]
    texts, expected = [], []
    for notices in cases:
        for gap in (0, 1, 10, 60, 500):
            texts.append(f" {random_text(gap, gap)} ".join(text for _, text in notices))
            spans, start = [], 0
            for name, text in notices:
                num_words = len(re.findall(r"[^\W_]+", text))
                spans.append((start, start + num_words - 1, name))
                start += num_words + gap
            expected.append(spans)
    results = collect_by_id(scan_licenses(make_documents(spark, enumerate(texts))))
    for doc_id, spans in enumerate(expected):
        assert [
            tuple(match.values())[:3] for match in results[doc_id]["matches"]
        ] == spans
        assert results[doc_id]["licenses"] == sorted({name for _, _, name in spans})


def test_texts_with_same_id_are_not_treated_as_overlapping(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    results = collect_by_id(
        scan_licenses(
            make_documents(spark, [(1, full_license_text(name)) for name in names * 2])
        )
    )
    assert [match["license"] for match in results[1]["matches"]] == names


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (None, "CC BY 4.0"),
        (3, "CC BY 4.0"),
        (20, f"{random_text(1, 120_000)} CC BY 4.0"),
    ]
    results = collect_by_id(scan_licenses(make_edge_case_documents(spark, *extra_rows)))
    expected = dict.fromkeys(dict(EDGE_CASE_ROWS), []) | dict.fromkeys(
        dict(extra_rows), ["CC-BY-4.0"]
    )
    assert {doc_id: row["licenses"] for doc_id, row in results.items()} == expected
    assert scan_licenses(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "templates", [[], [("X", "two words")], [("X", "long " * 300_000)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(make_documents(spark, []), templates)
