"""Near-duplicate detection: SuperMinHash LSH for candidates, exact Jaccard verification, union-find for grouping.

1. Documents with identical shingle sets are deduplicated into one ``node``, so exact duplicates add no further work.
2. Nodes with a matching band hash share a ``bucket``. Buckets are partitioned into blocks of bounded size. Each task
   verifies the edges within a block and returns a spanning forest rather than all matching pairs.
3. The blocks of an oversized bucket overlap slightly, which is enough to connect a large near-duplicate cluster.
   Nodes outside the bucket's largest component are then compared with all its blocks, unless they provably have too
   many unique shingles to match. No edge within a bucket is lost, and the cluster's members are not compared again.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from jobmart.llm.arrays import Ragged
from jobmart.llm.corpus import select_keyed_texts, map_groups, map_texts
from jobmart.llm.key_filter import BloomFilter, transform_listed_rows
from jobmart.llm.set_overlap import find_connected_components
from jobmart.llm.superminhash import (
    hash_bands,
    fingerprint_sets,
    build_shingle_sets,
    compute_signatures,
)
from jobmart.operators.components import connected_components
from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension

# Minimum weight per shingle set, so that a block is bounded in set count as well as in shingle count.
_MIN_NODE_WEIGHT = 2_000
# One in this many members of an oversized bucket is also assigned to a second block.
_OVERLAP = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    bands: int = 32,
    rows_per_band: int = 6,
    block_sets: int = 500,
) -> DataFrame:
    """Return ``(doc_id, row, n_shingles, component_id, group)`` for every document.

    Two documents match if their word shingle sets (ASCII-lowercased) have a Jaccard similarity of at least
    ``min_percent``. ``group`` identifies a connected component of matches, and ``component_id`` is its smallest id,
    which is null only if all its ids are. A text without words has no shingles, no matches and a null ``group``.

    Every match is verified exactly. With the default bands, the false negative rate is 1 in 17,000 at 80 percent
    similarity and 1 in 4 million at 85 percent. ``block_sets`` controls task size and never affects the result.
    """

    def compute_sketches(texts: pa.Array) -> Sequence:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        band_hashes = hash_bands(
            compute_signatures(shingle_sets, bands * rows_per_band), bands
        )
        return (
            fingerprint_sets(shingle_sets),
            shingle_sets.lengths,
            pa.FixedSizeListArray.from_arrays(band_hashes.ravel(), bands),
        )

    texts = select_keyed_texts(docs)
    sketches = materialize(
        map_texts(texts, compute_sketches, "node binary, size long, bands array<long>")
    )
    dedup_aggs = first("bands").alias("bands"), F.min(xxhash64("row")).alias("row_hash")
    nodes = materialize(
        sketches.where("size > 0").groupBy("node", "size").agg(*dedup_aggs)
    )
    members = _find_candidate_buckets(nodes)
    shingle_sets = _compute_shingle_sets(
        texts, BloomFilter(members.select("row_hash")), shingle_words
    )
    oversized_buckets = (
        members.groupBy("bucket")
        .agg(_num_blocks(F.sum(_node_weight()), block_sets).alias("blocks"))
        .where("blocks > 1")
    )
    members = join_dimension(
        members, materialize(oversized_buckets), "bucket", spread_by="node"
    ).fillna(1, "blocks")

    components = connected_components(
        _verify_edges(_assign_bucket_blocks(members), shingle_sets, min_percent)
    )
    unresolved = _find_unresolved_members(members.where("blocks > 1"), components)
    if not unresolved.isEmpty():
        extra_edges = _verify_edges(
            _assign_cross_component_blocks(
                _filter_by_overlap_bound(unresolved, shingle_sets, min_percent),
                block_sets,
            ),
            shingle_sets,
            min_percent,
        )
        components = connected_components(
            extra_edges.union(components.select("node", "component"))
        )

    grouped = join_dimension(
        sketches.select("row", "node", "size"), components, "node", spread_by="row"
    )
    group = when(col("size") > 0, coalesce("component", "node"))
    grouped = materialize(
        grouped.select("row", col("size").alias("n_shingles"), group.alias("group"))
    )
    min_doc_ids = grouped.groupBy("group").agg(F.min("row.doc_id").alias("smallest"))
    return join_dimension(grouped, min_doc_ids, "group", spread_by="row").select(
        "row.doc_id",
        "row",
        "n_shingles",
        coalesce("smallest", "row.doc_id").alias("component_id"),
        "group",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id, breaking ties arbitrarily, and all rows without words. Rows in singleton
    groups, which are the majority, are not shuffled.
    """
    groups = materialize(groups.where(col("group").isNotNull()).select("row", "group"))
    row_counts = groups.groupBy("group", "row").count()
    canonical_rows = row_counts.groupBy("group").agg(
        min_by("row", struct(isnull("row.doc_id"), "row")).alias("keeper")
    )
    flagged = join_dimension(
        row_counts, canonical_rows, "group", spread_by="row"
    ).withColumn("stays", col("row") == col("keeper"))
    duplicates = materialize(
        flagged.where("NOT stays OR count > 1").select("row", "stays")
    )

    def deduplicate(candidates: DataFrame) -> DataFrame:
        unmatched = candidates.where(col("stays").isNull())
        has_canonical_duplicates = not duplicates.where("stays").isEmpty()
        return (
            unmatched.union(candidates.where("stays").dropDuplicates(["row"]))
            if has_canonical_duplicates
            else unmatched
        )

    return transform_listed_rows(docs, duplicates, deduplicate)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size, row_hash)`` for LSH buckets with more than one node.

    Near duplicates collide in most bands. Bands with the same minimum node hash are therefore merged into one bucket,
    so that a shingle set is sent to two or three tasks rather than to one per band.
    """
    node_bands = nodes.select(
        "node", "size", "row_hash", explode("bands").alias("band")
    )
    band_stats = node_bands.groupBy("band").agg(
        count("*").alias("nodes"), F.min(xxhash64("node")).alias("bucket")
    )
    shared_bands = materialize(band_stats.where("nodes > 1").drop("nodes"))
    candidates = materialize(
        node_bands.where(
            BloomFilter(shared_bands.select("band")).condition(col("band"))
        )
    )
    return materialize(
        join_dimension(candidates, shared_bands, "band", "inner", spread_by="node")
        .drop("band")
        .distinct()
    )


def _compute_shingle_sets(
    texts: DataFrame, row_filter: BloomFilter, shingle_words: int
) -> DataFrame:
    """Return ``(node, shingles)`` for rows passing the Bloom filter. Rereading is cheaper than storing all sets."""

    def shingle_batch(batch: pa.Array) -> Sequence:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        return fingerprint_sets(shingle_sets), shingle_sets.to_arrow()

    def is_candidate(batch: pa.RecordBatch) -> np.ndarray:
        return row_filter.admits(batch["row_hash"].to_numpy())

    hashed = texts.select(xxhash64("row").alias("row_hash"), "text")
    shingle_sets = map_texts(
        hashed, shingle_batch, "node binary, shingles array<long>", only=is_candidate
    )
    return materialize(shingle_sets.drop("row_hash").dropDuplicates(["node"]))


def _assign_bucket_blocks(members: DataFrame) -> DataFrame:
    """Return ``(node, block)`` assignments that split each bucket into slightly overlapping blocks."""
    overlap_index = pmod(xxhash64("bucket", "node"), _OVERLAP * col("blocks")).cast(
        "int"
    )
    block_indices = array(
        _partition_index("blocks"),
        when(overlap_index < col("blocks"), overlap_index).otherwise(
            _partition_index("blocks")
        ),
    )
    return members.withColumn("part", explode(array_distinct(block_indices))).select(
        "node", _block_id(col("part"))
    )


def _verify_edges(
    assignments: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the edges ``(a, b)`` of a spanning forest over the verified matches within each ``block``."""

    def find_spanning_edges(batch: pa.RecordBatch) -> Sequence[pa.Array]:
        blocks = batch["block"].to_numpy()
        roots = np.arange(len(blocks))
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        ):
            roots[start:end] = start + find_connected_components(
                Ragged.of_lists(batch["shingles"][start:end]), min_percent
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return batch["node"].take(non_roots), batch["node"].take(roots[non_roots])

    block_shingles = assignments.join(shingle_sets, "node").select(
        "block", "node", "shingles"
    )
    return map_groups(
        block_shingles,
        "block",
        find_spanning_edges,
        "a binary, b binary",
        then_by="node",
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members, with their ``component``, of buckets that span multiple components."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled = materialize(labelled.select("bucket", "node", "size", "component"))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("is_mixed"))
        .where("is_mixed")
    )
    return materialize(
        join_dimension(labelled, mixed_buckets, "bucket", "left_semi", spread_by="node")
    )


def _filter_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep members that share enough shingles with all others combined to match their bucket's smallest set."""
    shingles = shingle_sets.join(members, "node", "left_semi").select(
        xxhash64("node").alias("id"), explode("shingles")
    )
    shingle_counts = shingles.groupBy("col").agg(
        count("*").alias("holders"), F.min("id").alias("id")
    )
    unique_counts = (
        shingle_counts.where("holders = 1").groupBy("id").agg(count("*").alias("own"))
    )

    max_overlap = col("size") - zeroifnull("own")
    with_overlap = (
        members.withColumn("id", xxhash64("node"))
        .join(unique_counts, "id", "left")
        .withColumn("shared", max_overlap)
    )
    candidates = materialize(
        with_overlap.where(100 * col("shared") >= min_percent * col("size"))
    )
    min_sizes = candidates.groupBy("bucket").agg(F.min("size").alias("smallest"))
    can_match = (100 + min_percent) * col("shared") >= min_percent * (
        col("size") + col("smallest")
    )
    return materialize(
        join_dimension(candidates, min_sizes, "bucket", spread_by="node")
        .where(can_match)
        .select(*members.columns)
    )


def _assign_cross_component_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Return ``(node, block)`` assignments pairing each node outside the largest component with its whole bucket."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(_node_weight()).alias("weight")
    )
    grids = component_weights.groupBy("bucket").agg(
        max_by("component", struct("weight", "component")).alias("heaviest"),
        _num_blocks(F.sum("weight") - F.max("weight"), block_sets).alias("rows"),
        _num_blocks(F.sum("weight"), block_sets).alias("columns"),
    )
    # Replicate every node down a grid column, and those outside the largest component along a row too, so they intersect.
    column_blocks = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: _block_id(row, _partition_index("columns")),
    )
    row_blocks = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: _block_id(_partition_index("rows"), column),
    )
    blocks = when(col("component") == col("heaviest"), column_blocks).otherwise(
        array_union(column_blocks, row_blocks)
    )
    with_grid = join_dimension(
        members, grids.where("rows > 0"), "bucket", "inner", spread_by="node"
    )
    return with_grid.select("node", explode(blocks).alias("block"))


def _node_weight() -> Column:
    return greatest("size", lit(_MIN_NODE_WEIGHT))


def _num_blocks(weight: Column, block_sets: int) -> Column:
    return ceil(weight / (block_sets * _MIN_NODE_WEIGHT)).cast("int")


def _partition_index(num_partitions_col: str) -> Column:
    """Hash-partition a bucket's nodes evenly, salting by bucket so that each bucket is split differently."""
    return pmod(xxhash64("node", "bucket"), col(num_partitions_col)).cast("int")


def _block_id(*coordinates: Column) -> Column:
    return xxhash64("bucket", *coordinates).alias("block")
