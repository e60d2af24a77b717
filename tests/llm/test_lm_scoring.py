"""Test language model scores against sequential reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from jobmart.llm.lm_scoring import score_documents
from jobmart.llm.queries import language_model_scores
from tests.llm.support import (
    ascii_lower,
    read_documents,
    assign_fold,
    make_documents_df,
    prose,
    words_of,
)
from tests.support import assert_same_rows


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context, bit) for each bit of the text and its end marker.

    The context holds the preceding `depth` bytes, most recent first.
    """
    padded = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (bits[:index], padded[pos - depth : pos][::-1], int(bits[index]))
            for index in range(8)
        )


def log_weighted(events, depth):
    """Recursively compute the context tree weighting (CTW) log probability of (context, bit) events."""
    bit_counts = [0, 0]
    log_estimate = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_estimate += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if depth == 0:
        return log_estimate
    return np.logaddexp(
        log_estimate, sum(log_weighted(child, depth - 1) for child in children.values())
    ) - math.log(2)


@pytest.mark.parametrize(("depth", "max_broadcast_keys"), [(2, 1000), (4, 5)])
def test_scores_match_ctw_probability_ratios(spark, depth, max_broadcast_keys):
    training = [
        "abracadabra Abracadabra",
        "the cat, the hat",
        "",
        "née née",
        "aaaaaaaaab",
    ]
    texts = [*training, "abra cat", None, "zZ中"]
    trees = defaultdict(list)
    for prefix, context, bit in (
        event for text in training for event in iter_bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))

    def log10_probability(text):
        bit_log_probs = (
            log_weighted([*trees[prefix], (context, bit)], depth)
            - log_weighted(trees[prefix], depth)
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        return float(sum(bit_log_probs)) / math.log(10)

    scores = score_documents(
        make_documents_df(spark, texts),
        col("doc_id") < len(training),
        depth,
        max_broadcast_keys,
    )
    assert_same_rows(
        scores.select("doc_id", "score"), enumerate(map(log10_probability, texts))
    )


def expected_unigram_rows(documents, is_training):
    tokenized_docs = [
        (doc_id, [*words_of(ascii_lower(text)), None]) for doc_id, text in documents
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_report_includes_unigram_baseline(spark, corpus):
    report = language_model_scores(spark, corpus)
    rows = expected_unigram_rows(
        read_documents(corpus), lambda doc_id: assign_fold(doc_id, 10) != 0
    )
    expected = [
        (doc_id, assign_fold(doc_id, 10) == 0, *metrics) for doc_id, *metrics in rows
    ]
    assert_same_rows(
        report.drop("score", "bits_per_byte").orderBy("base_score"),
        sorted(expected, key=lambda r: r[-1]),
    )
    assert report.where("NOT score BETWEEN -1e9 AND -1e-9 OR score IS NULL").isEmpty()


def test_duplicate_rows_are_scored_separately_with_no_broadcast_keys(spark):
    rows = [(1, "a b a"), (1, "a b a"), (2, "b c d e"), (None, "a z"), (None, "a z")]
    scores = score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"),
        col("doc_id") == 1,
        2,
        0,
    )
    assert_same_rows(
        scores.drop("score", "bits_per_byte"),
        expected_unigram_rows(rows, lambda doc_id: doc_id == 1),
    )


def test_held_out_prose_has_far_fewer_bits_per_byte_than_reversed_text(spark):
    docs = make_documents_df(
        spark, [prose(0), prose(0)[::-1], *map(prose, range(1, 200))]
    )
    bits_per_byte = dict(
        score_documents(docs, col("doc_id") > 1)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits_per_byte[0] < 2 < 4 < bits_per_byte[1]


def test_rejects_depth_too_large_to_pack(spark):
    with pytest.raises(ValueError, match="depth"):
        score_documents(make_documents_df(spark, []), lit(True), depth=9)
