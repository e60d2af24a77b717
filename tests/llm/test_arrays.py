"""Tests that the vectorized batch helpers match row-by-row processing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, sqrt, xxhash64

from jobmart.llm.arrays import find_words, hash_strings
from jobmart.llm.corpus import map_groups, clean_labels
from jobmart.llm.key_filter import BloomFilter
from tests.llm.support import words_of
from tests.support import collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\x00", max_size=40), max_size=6), st.integers(1, 4))
def test_ngram_hashes_are_equal_only_for_equal_ngrams(texts, ngram_size):
    ngram_hashes = (
        find_words(pa.array(["skipped", *texts])[1:]).hashes().windows(ngram_size)
    )
    expected = [
        list(
            zip(
                *(words_of(text)[offset:] for offset in range(ngram_size)), strict=False
            )
        )
        for text in texts
    ]
    ngrams = [ngram for row in expected for ngram in row]
    assert ngram_hashes.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(ngrams))
        == len(set(ngram_hashes.values))
        == len(set(zip(ngrams, ngram_hashes.values, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = [
        "a" * 40,
        *("a" * i + "b" + "a" * (39 - i) for i in range(40)),
        "a" * 40 + "\x00",
        "",
        "\x00",
    ]
    assert len(set(hash_strings(pa.array(words)))) == len(words)


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(100).withColumn("group", floor(sqrt("id")))
    sizes_df = map_groups(
        df,
        "group",
        lambda batch: np.unique_counts(batch["group"]),
        "group long, size long",
        "id",
    )
    assert collect_sorted_rows(sizes_df) == [
        (group, 2 * group + 1) for group in range(10)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    filtered_df = hashes_df.where(
        BloomFilter(hashes_df.where("id < 1000").select("key")).condition(col("key"))
    )
    assert filtered_df.where("id < 1000").count() == 1000
    assert filtered_df.count() < 1010


def test_clean_labels_drops_conflicting_and_invalid_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    assert collect_sorted_rows(
        clean_labels(spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic")
    ) == [(1, 1), (3, 0)]
