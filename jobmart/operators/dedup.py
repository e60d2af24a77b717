"""Deduplication and row counts by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from jobmart.operators.combine import union_all


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with a 1-based rank in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a heavily skewed key
    shuffles only ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. End ``order_by`` with a unique column to make the result deterministic."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def count_by_key(
    df: DataFrame, key: Column | str | list[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per distinct key, including null, with ``key_value``, ``occurrences`` and any ``extra_aggs``.

    If ``key`` is a list, each column is counted separately in a single scan using grouping sets. The columns keep
    their names, and each output row populates only one of them.
    """
    if isinstance(key, list):
        grouped = df.groupingSets([[name] for name in key], *key)
    else:
        grouped = df.groupBy(
            (col(key) if isinstance(key, str) else key).alias("key_value")
        )
    return grouped.agg(count("*").alias("occurrences"), *extra_aggs)


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`count_by_key` counts for non-null foreign keys missing from the parent's column of the same name.

    Parent keys are aggregated together with the foreign keys, so any number of columns needs one scan of ``df`` and
    one shuffle, to which a hot key contributes only one row per task.
    """
    keys = list(parents)
    parent_keys = [
        parent.select(key, lit(True).alias("_known")) for key, parent in parents.items()
    ]
    counts = count_by_key(
        union_all([df.select(keys), *parent_keys]),
        keys,
        F.max("_known").alias("_known"),
    )
    return counts.where("_known IS NULL").drop("_known").dropna("all", subset=keys)
