"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    shiftright,
    sort_array,
    struct,
)

from jobmart.functions.scalars import bigint_array
from jobmart.operators.intermediate import checkpoint_partitions
from jobmart.session import get_shuffle_partitions

# Output file names use a five-digit partition id, so more partitions would not sort correctly by name.
_MAX_RANGES = 100_000
# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number in ``order_by`` order. The result's partitions follow the same order.

    Rows are range-partitioned and sorted within partitions, then offset by the sizes of the preceding partitions.
    ``order_by`` should end with a unique column, which also lets a skewed leading value span several partitions.
    The partitions are checkpointed because their bounds are sampled and would change on recomputation.
    """
    exceeds_max_ranges = get_shuffle_partitions(df.sparkSession) > _MAX_RANGES
    partitioned = (
        df.repartitionByRange(_MAX_RANGES, *order_by)
        if exceeds_max_ranges
        else df.repartitionByRange(*order_by)
    )
    indexed = checkpoint_partitions(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )

    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    partition_offset = bigint_array(offsets)[partition_id]
    return indexed.withColumn(
        output_col,
        partition_offset + col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1),
    )


def with_surrogate_key(
    df: DataFrame, order_by: Sequence[str], key: str, start: int = 1
) -> DataFrame:
    """Prepend a consecutive integer surrogate key. A 32-bit overflow raises an error instead of wrapping around."""
    numbered = with_row_number(df, order_by, key, start)
    checked_key = coalesce(
        col(key).try_cast("int"), raise_error(f"{key} has outgrown a 32-bit integer")
    )
    return numbered.select(checked_key.alias(key), *df.columns)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by`` expressions, with a 1-based rank in ``rank_col``.

    Each partition keeps only its own top rows, which avoids a full sort or shuffle of the table.
    """
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    entry = struct(*sort_keys, struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_entries.select(posexplode("entries")).select(
        (col("pos") + 1).alias(rank_col), "col.row.*"
    )
