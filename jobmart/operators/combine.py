"""Union, upsert and diff operations for DataFrames with shared columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, lit, struct, when

from jobmart.functions.aggregates import count_label
from jobmart.functions.keys import row_hash
from jobmart.operators.intermediate import is_small_input


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: str, key_expr: Column | None = None
) -> DataFrame:
    """Return the incoming rows whose key is not in the existing table. Only that table's key column is read.

    For a small batch, a large table is first filtered to the batch's keys so that the table is not shuffled.
    If the incoming rows have no ``key`` column, ``key_expr`` can derive it, which keeps it out of the shuffle.
    """
    on = key if key_expr is None else key_expr == col(key)
    return incoming.join(
        _select_existing_keys(incoming, existing, key, on), on, "left_anti"
    ).select(*incoming.columns)


def flag_new_rows(
    incoming: DataFrame, existing: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Return all incoming rows, with ``flag_col`` set to true for those that :func:`find_new_rows` would return."""
    existing_keys = (
        _select_existing_keys(incoming, existing, key, key)
        .distinct()
        .withColumn(flag_col, lit(False))
    )
    return incoming.join(existing_keys, key, "left").fillna(True, flag_col)


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge two tables on a unique, non-null key. An incoming row replaces the entire existing row.

    The ``outcome`` column is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the key is not in
    ``incoming``. Row comparison is null-safe.
    """
    values = struct(*(name for name in existing.columns if name != key))
    joined = existing.select(key, values.alias("old")).join(
        incoming.select(key, values.alias("new")), key, "full"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        key, coalesce(new, old).alias("row"), outcome.alias("outcome")
    )
    return merged.select(key, "row.*", "outcome")


def find_mismatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two tables, with their ``left_rows`` and ``right_rows`` counts.

    Neither table may contain duplicate rows. Only row hashes are shuffled; matching rows cancel out under XOR.
    """
    combined = union_with_label({"left": left, "right": right}, "_side")
    per_key = combined.groupBy(key).agg(
        count_label("_side", "left").alias("left_rows"),
        count_label("_side", "right").alias("right_rows"),
        bit_xor(row_hash(*left.columns)).alias("_unmatched"),
    )
    return per_key.where("_unmatched != 0").drop("_unmatched")


def _select_existing_keys(
    incoming: DataFrame, existing: DataFrame, key: str, on: Column | str
) -> DataFrame:
    keys = existing.select(key)
    return (
        keys.join(incoming, on, "left_semi")
        if is_small_input(incoming) and not is_small_input(existing)
        else keys
    )
