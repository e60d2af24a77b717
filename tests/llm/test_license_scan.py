"""Tests for detecting license names and notices."""

import re

import pytest

from jobmart.llm.license_scan import scan_licenses
from jobmart.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from jobmart.llm.queries import license_report
from tests.llm.support import ascii_lower, read_documents, make_documents_df, prose
from tests.support import assert_same_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in LICENSE_NOTICES}


def expected_base_row(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    label_by_offset = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(label_by_offset.values())))
    return (
        doc_id,
        len(words),
        len(label_by_offset),
        min(label_by_offset, default=None),
        max(label_by_offset, default=None),
        labels,
    )


def collect_license_matches(spark, texts, *args, **kwargs):
    return [
        row.matches
        for row in scan_licenses(make_documents_df(spark, texts), *args, **kwargs)
        .sort("doc_id")
        .collect()
    ]


def test_report_covers_all_base_phrase_occurrences(spark, corpus):
    report_df = license_report(spark, corpus)
    assert_same_rows(
        report_df.drop("labels", "score"),
        [expected_base_row(*document) for document in read_documents(corpus)],
    )
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_detects_edited_notices_without_matching_similar_licenses(spark):
    # The notices are deliberately edited for the test.
    edited_notice = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any natural or legal person")
        .replace("associated ", "")
    )
    texts = [
        f"{prose(1)} {edited_notice} {prose(2)}",
        NOTICE_TEXT_BY_LABEL["gpl-2"].upper(),
        NOTICE_TEXT_BY_LABEL["gpl-3"].replace("redistribute", "share"),
        "the software is free of charge to any person, under the terms of the license",
        " ".join(reversed(NOTICE_TEXT_BY_LABEL["bsd"].split())),
    ]
    results = collect_license_matches(spark, texts)
    assert [[match.label for match in matches] for matches in results] == [
        ["mit"],
        ["gpl-2"],
        ["gpl-3"],
        [],
        [],
    ]
    assert (results[0][0].first_word, results[0][0].last_word, results[0][0].score) == (
        80,
        110,
        28 / 31,
    )


def test_merges_only_in_order_segments_within_max_shift(spark):
    first_half, second_half = "a b c d e", "f g h i j"
    texts = [
        f"{first_half} x x {second_half}",
        f"{first_half} x x x {second_half}",
        f"{second_half} {first_half}",
        f"{first_half} {second_half} " * 2,
    ]
    results = collect_license_matches(
        spark,
        texts,
        [LicenseTemplate("letters", f"{first_half} {second_half}", 0.6)],
        max_shift=2,
    )
    spans = [
        [(match.first_word, match.last_word, match.score) for match in matches]
        for matches in results
    ]
    assert spans == [[(0, 11, 10 / 12)], [], [], [(0, 9, 1.0), (10, 19, 1.0)]]


def test_heavily_repeated_fragment_does_not_match(spark):
    assert collect_license_matches(
        spark, ["under the MIT free of charge " * 20_000]
    ) == [[]]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("mit", "MIT License")]
        )
