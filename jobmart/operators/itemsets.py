"""Itemset counting and frequent itemset mining over baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, sort_array

from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension


def collect_item_sets(df: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """Return one row per group, with its distinct ``items`` sorted in ascending order."""
    return df.groupBy(group_col).agg(sort_array(collect_set(item_col)).alias("items"))


def build_weighted_baskets(item_sets: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`collect_item_sets`, with each set's number of occurrences as ``weight``."""
    return item_sets.groupBy("items").agg(count("*").alias("weight"))


def explode_combinations(df: DataFrame, items_col: str, size: int) -> DataFrame:
    """Explode an array column into one row per ``combination`` of ``size`` elements, preserving element order.

    Combinations are streamed one element at a time, so a long array's combinations are never all in memory at once.
    """
    df = _init_combinations(df, items_col)
    for _ in range(size):
        df = _extend_combinations(df)
    return df.drop("_rest")


def count_itemsets(baskets: DataFrame, *columns: str) -> DataFrame:
    """Return each itemset, one item per named column, with the total ``weight`` of the baskets that contain it."""
    item_cols = [
        col("combination")[index].alias(name) for index, name in enumerate(columns)
    ]
    return (
        explode_combinations(baskets, "items", len(columns))
        .groupBy(*item_cols)
        .agg(F.sum("weight").alias("weight"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Return the itemsets whose total ``weight`` is at least ``min_support``, for each size from 1 to ``max_size``.

    Only frequent itemsets are extended, as in Apriori (Agrawal and Srikant, 1994). FP-growth is not used because it
    has no itemset size limit, and a frequent basket of thirty items has a billion frequent subsets.
    """
    levels = []
    candidates = _init_combinations(baskets, "items")
    for _ in range(max_size):
        if levels:
            candidates = join_dimension(
                candidates,
                levels[-1].select("combination"),
                "combination",
                "left_semi",
                spread_by="items",
            )
        candidates = _extend_combinations(candidates)
        support_counts = candidates.groupBy("combination").agg(
            F.sum("weight").alias("weight")
        )
        levels.append(materialize(support_counts.where(col("weight") >= min_support)))
    return levels


def _init_combinations(df: DataFrame, items_col: str) -> DataFrame:
    return df.withColumns(
        {"combination": F.slice(items_col, 1, 0), "_rest": col(items_col)}
    )


def _extend_combinations(df: DataFrame) -> DataFrame:
    updated_cols = {
        "combination": expr("concat(combination, array(_item))"),
        "_rest": expr("slice(_rest, _place + 2, size(_rest))"),
    }
    return (
        df.selectExpr("*", "posexplode(_rest) AS (_place, _item)")
        .withColumns(updated_cols)
        .drop("_place", "_item")
    )
