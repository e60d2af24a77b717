"""Test the quality rules against a pure Python reference implementation."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from jobmart.llm.quality_rules import apply_quality_rules
from jobmart.llm.queries import quality_rule_report
from tests.llm.support import read_documents, make_documents_df, words_of
from tests.support import assert_same_rows


def expected_base_row(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_without_python_udfs(spark, corpus):
    report = quality_rule_report(spark, corpus)
    expected = [
        (*expected_base_row(*document), False) for document in read_documents(corpus)
    ]
    assert_same_rows(
        report.selectExpr(*report.columns[:7], "base_failed AND kept"), expected
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))


def test_filter_on_kept_column_scales_to_long_documents(spark, odd_corpus):
    assert (
        quality_rule_report(spark, odd_corpus).where("kept AND n_words > 30000").count()
        == 1
    )


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    trusted = ["a b " * 60_000]
    raw = ["a b " * 20_000, "c d " * 20_000, "a b c", ""]
    buckets = 4096

    def count_ngrams(texts):
        return Counter(
            gram
            for words in map(words_of, texts)
            for gram in (*words, *pairwise(words))
        )

    raw_counts = count_ngrams(raw)
    trusted_counts = count_ngrams(trusted)

    def weight(gram):
        expected_count = (
            (raw_counts[gram] - 1) * trusted_counts.total() / raw_counts.total()
        )
        return math.log((trusted_counts[gram] + 16) / (expected_count + 16))

    expected = [
        sum(map(weight, count_ngrams([text]).elements()))
        / max(count_ngrams([text]).total(), 1)
        for text in raw
    ]
    scored_df = apply_quality_rules(
        make_documents_df(spark, raw),
        make_documents_df(spark, trusted),
        buckets=buckets,
    )
    assert [row.log_ratio for row in sorted(scored_df.collect())] == pytest.approx(
        expected, abs=1e-4
    )


def test_log_ratio_filters_low_quality_documents_that_pass_base_rules(spark, sample):
    labeled_df = quality_rule_report(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id", "left"
    )
    outcome_counts = Counter(
        (row.quality, row.kept) for row in labeled_df.collect() if not row.base_failed
    )
    assert (
        outcome_counts[1, False] == 0
        and outcome_counts[0, True] <= outcome_counts[0, False] / 10
    )
    assert outcome_counts[None, True] > 10 * outcome_counts[None, False]
