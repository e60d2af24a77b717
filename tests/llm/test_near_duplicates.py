"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm.arrays import Ragged, mix64, lengths_to_offsets
from jobmart.llm.cross_checks import NEAR_DUPLICATE_REPORT_SQL
from jobmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from jobmart.llm.queries import near_duplicate_report
from jobmart.llm.set_overlap import compute_intersection_sizes
from jobmart.llm.superminhash import random_draws, compute_signatures
from tests.llm.support import (
    ascii_lower,
    read_documents,
    make_documents_df,
    prose,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_ragged(sets):
    values = np.array([element for elements in sets for element in elements], np.uint64)
    return Ragged(mix64(values), lengths_to_offsets(np.array(list(map(len, sets)))))


def brute_force_duplicate_groups(documents, min_percent):
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (words_of(ascii_lower(text)) for _, text in documents)
    ]
    groups = [{index} for index in range(len(shingles))]
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    ids = [{documents[index][0] for index in group} - {None} for group in groups]
    return [
        (doc_id, len(shingles[index]), min(ids[index], default=None))
        for index, (doc_id, _) in enumerate(documents)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_report_matches_brute_force_groups(spark, corpus):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_duplicate_groups(read_documents(corpus), 85)
    ]
    assert_same_rows(near_duplicate_report(spark, corpus), expected)


def test_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = collect_sorted_rows(
            pa.table(connection.sql(NEAR_DUPLICATE_REPORT_SQL))
        )
    assert_same_rows(near_duplicate_report(spark, sample), expected)


def test_oversized_buckets_cause_no_false_negatives_or_positives(spark):
    base = prose(1, 140)
    shared_prefix = prose(2, 70)
    edit_chain = [prose(3, 150)]
    for seed in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    variants = [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(150)]
    edited_variants = [
        apply_random_edits(text, seed + 1000, 2)
        for seed, text in enumerate(variants[::3])
    ]
    prefixed_texts = [
        f"{shared_prefix} {prose(seed + 10, 3 + seed % 12)}" for seed in range(60)
    ]
    texts = [
        *variants,
        *edited_variants,
        *edit_chain,
        *prefixed_texts,
        *[base + " end"] * 40,
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), min_percent=85, block_sets=6
    )
    assert_same_rows(
        groups.drop("row", "group"),
        brute_force_duplicate_groups(list(enumerate(texts)), 85),
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = prose(1, 104).split()
    words_b = prose(2, 104).split()
    groups = find_near_duplicate_groups(
        make_documents_df(
            spark, map(" ".join, [words_a, words_a[:89], words_b, words_b[:88]])
        ),
        min_percent=85,
    )
    assert collect_sorted_rows(groups.drop("row", "group")) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 200), prose(2)
    expected = [
        (2, text),
        (2, other_text),
        (None, prose(3)),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    duplicates = [
        (2, text),
        (5, apply_random_edits(text, 0, 1)),
        (None, text),
        (7, other_text),
        (None, prose(3)),
    ]
    docs = spark.createDataFrame(duplicates + expected, "doc_id long, text string")
    assert_same_rows(
        drop_near_duplicates(docs, find_near_duplicate_groups(docs)), expected
    )


def test_early_termination_matches_full_permutation_signatures():
    sets = make_ragged([range(1), [], range(7), range(5, 300)])
    size = 16
    expected = np.full((len(sets), size), 2**64 - 1, np.uint64)
    for set_index, element in zip(sets.owners(), sets.values, strict=True):
        slots = list(range(size))
        for rank in range(size):
            (fraction,), (swap_index,) = random_draws(np.array([element]), rank, size)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[set_index, slots[rank]] = min(
                expected[set_index, slots[rank]], int(fraction) + (rank << 40)
            )
    assert (compute_signatures(sets, size) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = [
        range(start + shift, start + shift + 30)
        for start in range(0, 100_000, 100)
        for shift in (0, 10)
    ]
    signatures = compute_signatures(make_ragged(pairs), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 128)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=7))
def test_intersection_sizes_within_block_are_exact(sets):
    assert compute_intersection_sizes(make_ragged(sets)).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]
