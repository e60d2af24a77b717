"""Exact order statistics for groups that are too large to sort in a single task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exists,
    floor,
    lit,
    log1p,
    signum,
    when,
)

# Values are bucketed on a log scale, each bucket 1/1024 wider than the previous: at most 70,000 buckets for any
# 18-digit amount, and no bucket spans more than 0.1% of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 1024


def get_values_at_ranks(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the values at the given ranks within each group, ranking in ascending order.

    ``histogram`` has one row per non-null ``group_col`` and non-null ``value_col``, with the ``count`` of that
    value. Wrap a nullable group in a struct. ``rank_fns`` maps each output column to a function from the
    group's size to a 1-based rank.

    Cumulative counts over coarse buckets locate the bucket containing each rank, and only those buckets are sorted.
    """
    value = col(value_col).cast("double")
    bucketed = histogram.withColumn(
        "band", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )

    group_window = Window.partitionBy(group_col)
    buckets = bucketed.groupBy(group_col, "band").agg(F.sum("count").alias("band_size"))
    buckets = buckets.withColumns(
        {
            "before": F.sum("band_size").over(group_window.orderBy("band"))
            - col("band_size"),
            "size": F.sum("band_size").over(group_window),
        }
    )
    target_ranks = {name: rank_fn(col("size")) for name, rank_fn in rank_fns.items()}
    has_target_rank = exists(
        array(*target_ranks.values()),
        lambda rank: (rank - col("before")).between(1, col("band_size")),
    )

    running_count = col("before") + F.sum("count").over(
        Window.partitionBy(group_col, "band").orderBy(value_col)
    )
    candidates = bucketed.join(
        buckets.where(has_target_rank), [group_col, "band"]
    ).withColumn("reached", running_count)
    return candidates.groupBy(group_col).agg(
        *(
            F.min(when(col("reached") >= rank, col(value_col))).alias(name)
            for name, rank in target_ranks.items()
        )
    )


def quantile_rank(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a function that computes the rank ``ceil(size * numerator / denominator)`` in integer arithmetic."""
    return lambda size: call_function(
        "div", size * numerator + (denominator - 1), lit(denominator)
    )


def compute_medians(histogram: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group: its middle value, or the mean of its two middle values."""
    median_rank = quantile_rank(1, 2)
    middle_values = get_values_at_ranks(
        histogram,
        group_col,
        value_col,
        {"lower": median_rank, "upper": lambda size: median_rank(size + 1)},
    )
    return middle_values.select(
        group_col, ((col("lower") + col("upper")).cast("double") / 2).alias("median")
    )
