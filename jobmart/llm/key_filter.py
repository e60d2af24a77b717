"""A bounded-size Bloom filter that prunes most non-matching rows before a join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from jobmart.llm.corpus import configure_workers, row_key
from jobmart.operators.intermediate import materialize

_BITS_PER_KEY = 256
_MAX_WORDS = 1 << 22


class BloomFilter:
    """A Bloom filter of at most 32 MB over 64-bit hashes, each of which sets three bits of one word.

    There are no false negatives. Above about 50 million keys the false positive rate becomes high, which slows the
    required follow-up join but does not affect correctness. ``keys`` must have one column and is scanned twice.
    """

    def __init__(self, keys: DataFrame):
        configure_workers(keys.sparkSession)
        words = np.zeros(
            min(1 << (keys.count() * _BITS_PER_KEY // 64).bit_length(), _MAX_WORDS),
            np.int64,
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
        word_index = shiftright("key", 18).bitwiseAND(len(words) - 1).alias("word")
        nonzero_words = (
            keys.toDF("key")
            .groupBy(word_index)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        words = self._words.value
        keys = keys.view(np.int64)
        word = words[(keys >> 18) & (len(words) - 1)]
        return (
            (word >> (keys & 63))
            & (word >> (keys >> 6 & 63))
            & (word >> (keys >> 12 & 63))
            & 1
        ).astype(bool)

    def condition(self, key: Column) -> Column:
        """Return a predicate that applies ``admits`` to a column of hashes."""

        @arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            return pa.array(self.admits(keys.to_numpy()))

        return might_contain(key)


def transform_listed_rows(
    docs: DataFrame, listed_rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update or drop the documents whose ``row`` key is in the materialized ``listed_rows`` table.

    Only candidates that pass a Bloom filter are shuffled. ``transform`` receives each one as a ``document`` struct
    alongside the columns of ``listed_rows``, which are null for false positives. The ``document`` column that it
    returns replaces the candidates.
    """
    is_candidate = BloomFilter(listed_rows.select(xxhash64("row"))).condition(
        xxhash64(row_key())
    )
    candidates = docs.where(is_candidate).select(
        row_key().alias("row"), struct("*").alias("document")
    )
    return docs.where(~is_candidate).union(
        transform(candidates.join(listed_rows, "row", "left")).select("document.*")
    )


def drop_listed_rows(docs: DataFrame, listed_rows: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``listed_rows`` on the ``row`` key, preserving all document columns."""
    listed_rows = materialize(
        listed_rows.select("row", lit(True).alias("is_listed")).distinct()
    )
    return transform_listed_rows(
        docs,
        listed_rows,
        lambda candidates: candidates.where(col("is_listed").isNull()),
    )
