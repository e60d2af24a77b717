"""Tests for the generic operators on skewed, long or heavily partitioned inputs."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    desc,
    spark_partition_id,
    xxhash64,
)

from jobmart.operators.components import connected_components
from jobmart.operators.itemsets import explode_combinations
from jobmart.operators.joins import join_dimension
from jobmart.operators.numbering import with_row_number, with_surrogate_key
from jobmart.operators.quantiles import compute_medians
from jobmart.operators.runs import sessionize_events
from tests.brute_force import find_connected_groups
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(6_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(spark, skewed, how):
    dimension = spark.range(3_000).selectExpr("id DIV 2 AS key", "id AS label")
    assert_same_rows(
        join_dimension(skewed, dimension, "key", how, spread_by="id"),
        collect_sorted_rows(skewed.join(dimension, "key", how)),
    )


def test_join_dimension_distributes_hot_and_null_keys(spark, skewed):
    dimension = spark.range(3_000).selectExpr("id AS key", "id AS label")
    assert (
        largest_partition_fraction(
            join_dimension(skewed, dimension, "key", spread_by="id")
        )
        < 0.2
    )


def test_join_dimension_salts_any_number_of_hot_keys(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    facts = spark.range(30_000).selectExpr("id", "id % 300 AS key")
    dimension = spark.range(300).toDF("key")
    plan = (
        join_dimension(facts, dimension, "key", spread_by="id")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert all(
        str(key_hash) in plan
        for (key_hash,) in dimension.select(xxhash64("key")).collect()
    )


def test_row_numbers_are_consecutive_without_partition_skew(skewed):
    numbered = with_row_number(
        skewed, [asc_nulls_last("key"), desc("id")], "place", start=10
    )
    sorted_rows = sorted(
        collect_sorted_rows(skewed), key=lambda row: (row[1] is None, row[1], -row[0])
    )
    assert_same_rows(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted_rows, 10)]
    )
    assert largest_partition_fraction(numbered) < 0.2


def test_surrogate_key_raises_on_overflow(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="outgrown"):
        with_surrogate_key(spark.range(2), ["id"], "key", start=2**31 - 1).collect()


def test_combinations_preserve_array_order(spark):
    df = explode_combinations(
        spark.createDataFrame([([3, 1, 2],), ([9],), ([],)], "items array<int>"),
        "items",
        2,
    )
    assert collect_sorted_rows(df.select("combination")) == [
        ([1, 2],),
        ([3, 1],),
        ([3, 2],),
    ]


def test_medians_are_exact_for_dense_negative_and_wide_range_values(spark):
    rng = random.Random(2)
    groups = {
        "crowded": [10**12 + rng.randrange(500) for _ in range(1_000)],
        "around zero": [rng.randrange(-50, 50) for _ in range(301)],
        "far apart": [-(10**15), 10**15 + 2],
        "single": [7],
    }
    values = [(name, value) for name in groups for value in groups[name]]
    df = spark.createDataFrame(values, "name string, value bigint")
    expected = [
        (name, float(statistics.median(values))) for name, values in groups.items()
    ]
    assert_same_rows(
        compute_medians(df.groupBy("name", "value").count(), "name", "value"), expected
    )


def test_session_continues_at_exactly_the_max_gap(spark):
    gap = timedelta(days=30)
    start = datetime(1969, 11, 20)
    timestamps = [
        start,
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    rows = [("k", 9 - i, timestamp) for i, timestamp in enumerate(timestamps)]
    events = spark.createDataFrame(rows, "key string, id int, time timestamp_ntz")
    expected = [
        ("k", 8, 4, start, timestamps[3]),
        ("k", 5, 1, timestamps[4], timestamps[4]),
    ]
    assert_same_rows(sessionize_events(events, ["key"], "time", "id", gap), expected)


def collect_components(spark, edges: list[tuple[int, int]]) -> list[list[int]]:
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    return sorted(
        sorted(row[1])
        for row in labels.groupBy("component").agg(collect_list("node")).collect()
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain_nodes = list(range(600))
    star_nodes = list(range(1_000, 3_000))
    edges = [(node, node + 1) for node in chain_nodes[:-1]] + [
        (star_nodes[-1], node) for node in star_nodes
    ]
    assert collect_components(spark, edges) == [chain_nodes, star_nodes]


def test_connected_components_on_random_graph_with_single_row_arrow_batches(
    spark, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    rng = random.Random(4)
    edges = {(rng.randrange(500), rng.randrange(500)) for _ in range(350)}
    groups = find_connected_groups(
        sorted({node for edge in edges for node in edge}),
        lambda a, b: {(a, b), (b, a)} & edges,
    )
    assert collect_components(spark, list(edges)) == sorted(map(sorted, groups))
