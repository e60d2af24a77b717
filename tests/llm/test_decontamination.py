"""Tests for benchmark contamination detection. All questions are synthetic."""

import pyarrow.parquet as pq

from jobmart.llm import decontamination
from jobmart.llm.decontamination import find_contamination
from jobmart.llm.queries import contamination_report
from tests.llm.support import read_documents, make_documents_df, prose, words_of
from tests.support import assert_same_rows

QUESTION_TEMPLATE = (
    "{} gives {} {} {} of flour, and then {} asks {} how much flour is left over."
)


def collect_leaks(spark, texts, items, **options):
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_documents_df(spark, items, "item_id"),
        **options,
    )
    return [
        [tuple(leak) for leak in row.leaks]
        for row in result_df.sort("doc_id").collect()
    ]


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus):
    texts = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(words) for words in map(words_of, texts) if len(words) >= 4]
    expected = [
        (doc_id, any(item in " ".join(words_of(text)) for item in items))
        for doc_id, text in read_documents(corpus)
    ]
    assert_same_rows(
        contamination_report(spark, corpus).select("doc_id", "contaminated"), expected
    )


def test_matches_question_variants_only_with_consistent_substitutions(
    spark, as_if_large
):
    original = QUESTION_TEMPLATE.format("Tom", "Ann", "12", "kg", "Ann", "Tom")
    variants = [
        original,
        original.upper().replace(",", " —"),
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Émile", "1,250.5", "pounds", "Émile", "Mary Jane"
        ),
        QUESTION_TEMPLATE.format("Bob", "Eve", "twenty two", "cups", "Eve", "Bob"),
        QUESTION_TEMPLATE.format("Bob", "Eve", "3", "kg", "Sam", "Joe"),
        QUESTION_TEMPLATE.format("Bob", "Bob", "3", "kg", "Bob", "Bob"),
    ]
    texts = [
        f"{prose(seed)}. {variant} {prose(seed + 50)}"
        for seed, variant in enumerate(variants)
    ]
    exact_match = [(0, 1.0, False)]
    variant_match = [(0, 1.0, True)]
    assert collect_leaks(spark, texts, [original]) == [
        exact_match,
        exact_match,
        variant_match,
        variant_match,
        [],
        [],
    ]


def test_detects_excerpts_and_edits_but_ignores_short_overlaps(spark):
    words = prose(7, 60).split()
    texts = [
        " ".join(part)
        for part in (words[20:33], words[20:32], [*words[:30], "inserted", *words[30:]])
    ]
    assert collect_leaks(spark, texts, [" ".join(words)]) == [
        [(0, 13 / 60, False)],
        [],
        [(0, 1.0, False)],
    ]


def test_common_phrase_pruning_reduces_candidates_without_missing_leaks(
    spark, as_if_large, monkeypatch
):
    common_prefix = "which of the following is the most likely cause of"
    items = [
        *(f"{common_prefix} {prose(seed, 20)}" for seed in range(100)),
        f"{common_prefix} rust",
    ]
    min_length_excerpt = " ".join(items[1].split()[:13])
    texts = [
        items[0],
        min_length_excerpt,
        *(f"{common_prefix} {prose(seed)}" for seed in range(200, 300)),
    ]
    hit_counts = []
    original_align = decontamination._consistent_alignments

    def count_and_align(hits):
        hit_counts.append(hits.count())
        return original_align(hits)

    monkeypatch.setattr(decontamination, "_consistent_alignments", count_and_align)
    # The common prefix covers most of the last item, so every document matches that item.
    short_item_leak = (100, 10 / 11, False)
    expected = [
        [(0, 1.0, False), short_item_leak],
        [(1, 13 / 30, False), short_item_leak],
        *[[short_item_leak]] * 100,
    ]
    assert collect_leaks(spark, texts, items) == expected
    assert collect_leaks(spark, texts, items, stock_places=1_000) == expected
    assert 50 * hit_counts[0] < hit_counts[1]


def test_short_items_require_full_match_and_placeholders_alone_do_not_match(spark):
    items = ["which river crosses the old town", "1 Ann 2 Bob 3 Eve 4 Joe 5 Sam"]
    texts = [
        "so which river crosses the old town today",
        "which river crosses the old",
        "6 Tim 7 Kim 8 Jim 9 Al 10 Ed",
    ]
    assert collect_leaks(spark, texts, items) == [[(0, 1.0, False)], [], []]
    assert collect_leaks(spark, texts, []) == [[], [], []]


def test_mostly_numeric_items_match_on_literal_tokens(spark):
    items = [
        "What is 48 + 76 - 12?",
        "Convert 3 hours 20 minutes 15 seconds to seconds",
        "17 × 23 = ?",
        "add up these weights: "
        + ", ".join(f"{number} kg" for number in range(30, 50)),
    ]
    matching = [*items, "WHAT IS 48+76−12", "17*23="]
    non_matching = [
        "What is 11 + 22 - 33?",
        "What is 48 - 76 + 12?",
        "48 76 12 3 20 15 17 23",
        "5 kg, " * 20,
    ]
    texts = [
        f"{prose(seed)} 7. {text} 9 {prose(seed + 50)}"
        for seed, text in enumerate(matching + non_matching)
    ]
    assert collect_leaks(spark, texts, items) == [
        *([(item_id, 1.0, False)] for item_id in (0, 1, 2, 3, 0, 2)),
        [],
        [],
        [],
        [],
    ]
