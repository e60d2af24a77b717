"""Fact-to-dimension joins that handle data skew by salting hot keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from jobmart.functions.text import quoted_name
from jobmart.operators.intermediate import (
    estimate_input_bytes,
    is_small_input,
    is_broadcastable,
)
from jobmart.session import get_shuffle_partitions

JoinKeys = str | tuple[str, ...]

# Salted keys are hash-partitioned, so several salts per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16
_MIN_SAMPLE_BYTES = 16 * 1024 * 1024
_SAMPLE_BYTES_PER_PARTITION = 32 * 1024
_MIN_SAMPLE_FRACTION = 1e-5


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, without sending a hot key to a single task.

    If either side is within Spark's broadcast threshold, or there are no hot keys, this is a plain join. Otherwise
    the hot keys, including null, are salted: their fact rows are distributed by the hash of ``spread_by``, a column
    that distinguishes those rows, and only their dimension rows are replicated for each salt. The choice of hot
    keys never affects the result, and salting is deterministic across task retries.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If the facts are expensive to recompute,
    pass their source table as ``skewed_like`` to detect hot keys from it instead.
    """
    dimensions = {on if isinstance(on, str) else tuple(on): dimension}
    return join_dimensions(
        facts, dimensions, how, spread_by=spread_by, skewed_like=skewed_like
    )


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[JoinKeys, DataFrame],
    how: str = "left",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`join_dimension` to each dimension on its join key, finding all hot keys in one scan of the facts."""
    shuffle_keys = (
        []
        if is_small_input(facts)
        else [on for on, df in dimensions.items() if not is_broadcastable(df)]
    )
    salt_counts = (
        _compute_salt_counts(
            facts if skewed_like is None else skewed_like, shuffle_keys
        )
        if shuffle_keys
        else {}
    )
    for on, dimension in dimensions.items():
        if on in salt_counts:
            salted_facts = facts.withColumn(
                "_salt", pmod(xxhash64(spread_by), salt_counts[on]).cast("int")
            )
            salted_dimension = dimension.withColumn(
                "_salt", explode(sequence(lit(0), salt_counts[on] - 1))
            )
            facts = salted_facts.join(
                salted_dimension, [*_to_column_list(on), "_salt"], how
            ).drop("_salt")
        else:
            facts = facts.join(dimension, _to_column_list(on), how)
    return facts


def with_group_aggregates(
    df: DataFrame, group_col: str, id_col: str, *aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window function, this never sends a whole group to one task."""
    return join_dimension(
        df, df.groupBy(group_col).agg(*aggs), group_col, spread_by=id_col
    )


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return join_dimension(
        df,
        df.groupBy(*keys).count().where("count > 1"),
        keys,
        "left_semi",
        spread_by=id_col,
    )


def _compute_salt_counts(
    facts: DataFrame, join_keys: Sequence[JoinKeys]
) -> dict[JoinKeys, Column]:
    """Return a salt count expression for each join with hot keys, proportional to each key's share of the rows.

    A key is hot if a sample indicates it would fill more than half a partition. A join can have at most two hot keys
    per partition, which bounds the number of rows collected to the driver.
    """
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    sample_bytes = max(_MIN_SAMPLE_BYTES, _SAMPLE_BYTES_PER_PARTITION * n_partitions)
    fraction = min(
        1.0,
        max(_MIN_SAMPLE_FRACTION, sample_bytes / max(estimate_input_bytes(facts), 1)),
    )
    hash_exprs = [
        f"xxhash64({', '.join(map(quoted_name, _to_column_list(on)))})"
        for on in join_keys
    ]
    sample = facts.selectExpr(f"array({', '.join(hash_exprs)}) AS hashes").sample(
        fraction, seed=0
    )
    keys = sample.select(posexplode("hashes").alias("join_no", "key_hash"))
    counts = (
        keys.groupingSets([keys.columns, []], *keys.columns)
        .count()
        .orderBy(desc("count"))
    )
    top_counts = {
        (join_idx, key): count
        for join_idx, key, count in counts.take(2 * n_partitions * len(join_keys) + 1)
    }

    rows_per_partition = top_counts.pop((None, None), 0) / (
        len(join_keys) * n_partitions
    )
    salt_tiers = defaultdict(lambda: defaultdict(list))
    for (join_idx, key), count in top_counts.items():
        if count > max(rows_per_partition / 2, 1):
            salt_tiers[join_idx][
                2
                ** math.ceil(
                    math.log2(_SALTS_PER_PARTITION * count / rows_per_partition)
                )
            ].append(f"{key}L")

    def build_salt_count_expr(join_idx: int) -> Column:
        cases = (
            f"WHEN {hash_exprs[join_idx]} IN ({', '.join(hot_keys)}) THEN {n_salts}"
            for n_salts, hot_keys in salt_tiers[join_idx].items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    return {
        join_keys[join_idx]: build_salt_count_expr(join_idx) for join_idx in salt_tiers
    }


def _to_column_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
