"""Exact set similarity index for a Jaccard threshold of 0.8.

Sets are grouped by *hub*. A hub is any set of items, and a set's *cost* at a hub is 4 per item not in the hub
plus 5 per hub item missing from the set. Two sets are similar if their costs sum to at most the hub's size.
Grouping by hub therefore finds similar sets using only aggregations, regardless of how many sets share a hub.

Every similar pair must be assigned to at least one common hub where it is within this cost budget:

- A similar pair is always within budget at its intersection. A short set is at most two items larger than the
  intersection, so it is assigned to all such subsets of itself.
- A long set has too many subsets to enumerate. It is compared with the few sets that share a *signature* of rare
  items with it, and is assigned to its intersection with each similar one.
- A signature bucket is skewed when a set has many near-duplicates. These are not compared pairwise: one is chosen
  as a pivot, and the others are assigned to every hub between themselves and the pivot.

Signature buckets grow large when many long sets use a fixed vocabulary, so the exact index suits searches within
small groups. For a global search, use :func:`generate_short_set_hubs` and, for long sets,
:func:`generate_minhash_bands`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    array_union,
    bit_get,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    min_by,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from jobmart.functions.scalars import bigint_array
from jobmart.operators.combine import union_all
from jobmart.operators.intermediate import materialize
from jobmart.operators.itemsets import explode_combinations
from jobmart.operators.joins import join_dimension

# A hub is keyed by two independent 64-bit hashes, which sort and shuffle faster than its items.
HUB_KEY_COLUMNS = ("hub_hash_1", "hub_hash_2")

_EXTRA_COST, _MISSING_COST = 4, 5
_MAX_SHORT_SET_DELETIONS = 2
# Smallest size at which a set can exceed its intersection with a similar set by over _MAX_SHORT_SET_DELETIONS items.
_MIN_LONG_SET_SIZE = (_MAX_SHORT_SET_DELETIONS + 1) * _MISSING_COST
# Sets of _MIN_HUGE_SET_SIZE or more would have thousands of multi-item signatures, so they use single-item ones.
_SIGNATURE_ITEMS = 4
_MIN_HUGE_SET_SIZE = 65
# Only this many of the most frequent items are ranked; the rest are treated as equally rare.
_RANKED_ITEMS = 1_000
_CROWDED_SIGNATURE_SETS = 200
# A near-duplicate differs from its pivot by at most this many items, which limits it to 256 pivot hubs.
_MAX_COPY_CHANGES = 8
# Narrow bands give high recall, while wide bands keep buckets small on very large inputs.
_BAND_SIZES = (5, 6, 7, 8)
NUM_BANDS = 64


def generate_hubs(
    df: DataFrame,
    key: str,
    keep: Sequence[str],
    within: Sequence[str] = (),
    periods: Column | None = None,
) -> DataFrame:
    """Return one row per input row and hub. ``items`` must be a sorted, distinct, non-empty array of bigints.

    The output has ``key``, the ``keep`` columns, ``HUB_KEY_COLUMNS``, ``hub_size`` and ``cost``. Two rows are
    similar if and only if they share a hub where :func:`is_within_cost_budget` holds. Rows that differ in a
    ``within`` column never share a hub, and rows whose ``periods`` arrays do not overlap are not guaranteed to.
    ``df`` should be materialized.
    """
    with_period = df.withColumn(
        "period", lit(0) if periods is None else explode(periods)
    )
    return _materialize_hubs(
        [
            *_generate_self_and_subset_hubs(df),
            _generate_long_set_hubs(with_period, key, [*within, "period"]),
        ],
        [key, *keep],
        within,
    )


def generate_short_set_hubs(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the hubs of :func:`generate_hubs` that need no comparisons. Complete for sets of fewer than 15 items."""
    return _materialize_hubs(_generate_self_and_subset_hubs(df), keep, ())


def generate_minhash_bands(df: DataFrame) -> DataFrame:
    """Return one row per MinHash ``band`` for each set that is long or could be similar to a long set.

    A band consists of the few items with the lowest hashes under one of 64 hash functions. The probability that two
    similar sets share no band is less than 1 in 100,000.
    """
    sorted_hashes = sort_array(transform("items", lambda item: xxhash64("band", item)))
    band_size = lit(list(_BAND_SIZES))[col("band") % len(_BAND_SIZES)]
    with_band_index = df.where(_passes_length_filter(_MIN_LONG_SET_SIZE)).withColumn(
        "band", explode(sequence(lit(1), lit(NUM_BANDS)))
    )
    return with_band_index.withColumn(
        "band", xxhash64(F.slice(sorted_hashes, 1, band_size))
    )


def is_within_cost_budget(other_cost_col: str) -> Column:
    """Check whether a :func:`generate_hubs` row is similar to the sets whose cost at its hub is ``other_cost_col``."""
    return col("cost") + col(other_cost_col) <= col("hub_size")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the size of the intersection of two sets divided by the size of their union."""
    return F.size(array_intersect(left, right)) / F.size(array_union(left, right))


def _max_deletions() -> Column:
    """Return the maximum number of a set's ``items`` that can be missing from a similar set."""
    return floor(F.size("items") / _MISSING_COST).cast("int")


def _passes_length_filter(size: int) -> Column:
    """Check whether ``items`` is large enough to be similar to a set of the given size."""
    return F.size("items") * _MISSING_COST >= size * _EXTRA_COST


def _materialize_hubs(
    hub_dfs: Sequence[DataFrame], keep: Sequence[str], within: Sequence[str]
) -> DataFrame:
    hashes = [
        xxhash64(lit(name), *within, "hub").alias(name) for name in HUB_KEY_COLUMNS
    ]
    return materialize(
        union_all(hub_dfs).select(
            *keep, *hashes, F.size("hub").alias("hub_size"), "cost"
        )
    )


def _generate_self_and_subset_hubs(df: DataFrame) -> list[DataFrame]:
    subsets = [
        _generate_subset_hubs(df, num_deletions)
        for num_deletions in range(1, _MAX_SHORT_SET_DELETIONS + 1)
    ]
    cost = _EXTRA_COST * (F.size("items") - F.size("hub"))
    return [
        hubs.withColumn("cost", cost)
        for hubs in (df.withColumn("hub", col("items")), *subsets)
    ]


def _generate_subset_hubs(df: DataFrame, num_deletions: int) -> DataFrame:
    """Generate every subset with ``num_deletions`` items removed, for short sets that allow that many deletions."""
    eligible = df.where(
        _max_deletions().between(num_deletions, _MAX_SHORT_SET_DELETIONS)
    )
    hub = reduce(
        array_remove,
        (col("combination")[i] for i in range(num_deletions)),
        col("items"),
    )
    return (
        explode_combinations(eligible, "items", num_deletions)
        .withColumn("hub", hub)
        .drop("combination")
    )


def _generate_long_set_hubs(
    df: DataFrame, key: str, within: Sequence[str]
) -> DataFrame:
    """Generate the hubs that long sets share with their similar sets, computed once per distinct set."""
    eligible = df.where(_passes_length_filter(_MIN_LONG_SET_SIZE))
    signatures = materialize(_explode_set_signatures(eligible, within))
    bucket_keys = [*within, "signature"]

    # A pivot chosen by hash most likely belongs to the largest cluster of near-duplicates in its bucket.
    pivot = min_by("items", xxhash64("items")).alias("pivot")
    bucket_sizes = signatures.groupBy(*bucket_keys).agg(count("*").alias("sets"), pivot)
    pivots = bucket_sizes.where(col("sets") >= _CROWDED_SIGNATURE_SETS)
    if pivots.isEmpty():
        hubs = _generate_pairwise_hubs(
            signatures.withColumn("is_copy", lit(False)), within
        )
    else:
        members = join_dimension(
            signatures, pivots, bucket_keys, spread_by="items"
        ).withColumn("changes", _symmetric_difference("items", "pivot"))
        is_near_duplicate = isnotnull("pivot") & (
            F.size("changes") <= _MAX_COPY_CHANGES
        )
        members = materialize(
            members.select(
                *bucket_keys, "items", "changes", is_near_duplicate.alias("is_copy")
            )
        )
        hubs = union_all(
            [
                _generate_pairwise_hubs(members, within),
                _generate_pivot_hubs(members, within),
            ]
        )

    num_extra = F.size(array_except("items", "hub"))
    num_missing = F.size(array_except("hub", "items"))
    hub_costs = hubs.distinct().withColumn(
        "cost", _EXTRA_COST * num_extra + _MISSING_COST * num_missing
    )
    return join_dimension(
        eligible, hub_costs, [*within, "items"], "inner", spread_by=key
    )


def _explode_set_signatures(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return one row per distinct set and ``signature``."""
    # Repartition because Spark would coalesce the few distinct sets into one task, too little for their signatures.
    sets = (
        df.select(*within, "items")
        .distinct()
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    sets = sets.withColumn("ranked", _sort_rarest_first(df))
    regular_sets = sets.where(F.size("items") < _MIN_HUGE_SET_SIZE)
    huge_sets = sets.where(_passes_length_filter(_MIN_HUGE_SET_SIZE))
    return union_all(
        [
            _generate_prefix_signatures(regular_sets, _SIGNATURE_ITEMS),
            _generate_prefix_signatures(huge_sets, 1),
        ]
    )


def _sort_rarest_first(df: DataFrame) -> Column:
    """Move the most frequent ``items`` to the end. Any fixed order is correct; this one makes prefixes selective."""
    counts = df.select(explode("items").alias("item")).groupBy("item").count()
    frequent_items = bigint_array(
        row.item for row in reversed(counts.orderBy(desc("count")).take(_RANKED_ITEMS))
    )
    return concat(
        array_except("items", frequent_items), array_intersect(frequent_items, "items")
    )


def _generate_prefix_signatures(sets: DataFrame, length: int) -> DataFrame:
    """Generate signatures from combinations of each set's rarest items. Similar sets share at least one.

    If a set allows ``s`` deletions, the ``k`` rarest items of its intersection with a similar set are among its
    own ``s + k`` rarest (the adaptive prefix filter of Wang, Li and Feng, 2012).
    """
    prefixes = sets.withColumn(
        "ranked", F.slice("ranked", 1, _max_deletions() + length)
    )
    signatures = explode_combinations(prefixes, "ranked", length).withColumn(
        "signature", xxhash64("combination")
    )
    return signatures.drop("ranked", "combination")


def _generate_pairwise_hubs(members: DataFrame, within: Sequence[str]) -> DataFrame:
    """Intersect each long set with every similar set in its signature bucket, unless both are near-duplicates."""
    size = F.size("items")
    long_sets = members.where(size >= _MIN_LONG_SET_SIZE).withColumn(
        "size_class", _size_bucket(size)
    )
    # Near-duplicates are joined only to sets that are not near-duplicates; all other sets are joined to both kinds.
    target_copy_flags = explode(array_distinct(array(lit(False), ~col("is_copy"))))
    target_size_buckets = explode(
        sequence(_size_bucket(size), _size_bucket(size * _MISSING_COST / _EXTRA_COST))
    )
    join_keys = [*within, "signature", "is_copy", "size_class"]
    replicated = members.withColumn("is_copy", target_copy_flags).withColumn(
        "size_class", target_size_buckets
    )
    # Force a sort-merge join: sets repeated per signature compress so well that Spark would wrongly broadcast them.
    candidates = replicated.select(*join_keys, col("items").alias("other")).hint(
        "merge"
    )
    pairs = join_dimension(long_sets, candidates, join_keys, "inner", spread_by="items")

    hub = array_intersect("items", "other")
    is_larger = expr("(size(items), items) > (size(other), other)")
    is_similar = _EXTRA_COST * (F.size("items") + F.size("other")) <= (
        _EXTRA_COST + _MISSING_COST
    ) * F.size(hub)
    both_sets = explode(array("items", "other")).alias("items")
    return pairs.where(is_larger & is_similar).select(
        *within, both_sets, hub.alias("hub")
    )


def _size_bucket(size: Column) -> Column:
    """Bucket a set size on a log scale. Each bucket spans roughly the maximum size ratio of two similar sets."""
    return floor(3 * log2(size))


def _generate_pivot_hubs(members: DataFrame, within: Sequence[str]) -> DataFrame:
    """Generate hubs for each near-duplicate by reverting every subset of its differences from the pivot.

    Two similar near-duplicates are within budget at the hub that retains only their shared differences.
    """
    near_duplicates = (
        members.where("is_copy").select(*within, "items", "changes").distinct()
    )
    with_bitmask = near_duplicates.withColumn(
        "choice", expr("explode(sequence(0, shiftleft(1, size(changes)) - 1))")
    )
    reverted_changes = F.filter("changes", lambda _, i: bit_get("choice", i) == 1)
    return with_bitmask.select(
        *within, "items", _symmetric_difference("items", reverted_changes).alias("hub")
    )


def _symmetric_difference(left: Column | str, right: Column | str) -> Column:
    """Return the sorted items that are in exactly one of the two sets."""
    return sort_array(concat(array_except(left, right), array_except(right, left)))
