"""Tests for the data quality check runner and its measures."""

import pytest
from jobmart.operators.checks import (
    ROW_COUNT,
    Check,
    Measure,
    count_null_or_empty,
    run_checks,
    count_nulls,
    count_orphan_rows,
    count_duplicate_keys,
    count_primary_key_violations,
)


@pytest.fixture
def tables(spark):
    def make_keys_df(*keys):
        return spark.createDataFrame([(key,) for key in keys], "key string")

    return {
        "child": make_keys_df("a", "a", "a", "A", "A", "", " ", None, None),
        "parent": make_keys_df("a", "a", None),
    }


def test_measures_handle_nulls_and_duplicates_as_documented(spark, tables):
    expected = {
        ROW_COUNT: 9,
        count_nulls("key"): 2,
        count_null_or_empty("key"): 3,
        count_duplicate_keys("key"): 2,
        count_primary_key_violations("key"): 5,
        count_orphan_rows("key", "parent"): 4,
    }
    results = run_checks(
        spark, tables.get, [Check("any", "child", measure) for measure in expected]
    )
    assert [result.observed for result in results] == list(expected.values())


def test_bounds_are_inclusive_and_unbounded_checks_report_info():
    bounded_check = Check("any", "table", ROW_COUNT, at_least=0, at_most=1)
    assert list(map(bounded_check.status, [-1, 0, 1, 2, None])) == [
        "FAIL",
        "PASS",
        "PASS",
        "FAIL",
        "ERROR",
    ]
    assert Check("any", "table", ROW_COUNT).status(5) == "INFO"


def test_checks_on_same_table_share_one_scan(spark, tables):
    reads = []
    checks = [
        Check("rows", "child", ROW_COUNT),
        Check("nulls", "child", count_nulls("key")),
    ]
    run_checks(spark, lambda name: reads.append(name) or tables[name], checks)
    assert reads == ["child"]


def test_foreign_key_checks_share_one_scan_and_match_only_their_own_parent(
    spark, as_if_large
):
    child_rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("", 2, 2),
        ("1", None, 2),
        (None, 3, 2),
        (None, None, None),
    ]
    tables = {
        "child": spark.createDataFrame(child_rows, "name string, size int, day int"),
        "names": spark.createDataFrame(
            [("a", 2), ("a", 2), (None, 3)], "name string, size int"
        ),
        "sizes": spark.createDataFrame([(1,), (2,), (9,), (None,)], "size bigint"),
        "days": spark.createDataFrame([], "day int"),
    }
    expected = {
        ("name", "names"): 2,
        ("size", "sizes"): 1,
        ("size", "names"): 2,
        ("day", "days"): 5,
    }
    reads = []
    checks = [
        Check("any", "child", count_orphan_rows(*foreign_key))
        for foreign_key in expected
    ]
    results = run_checks(spark, lambda name: reads.append(name) or tables[name], checks)
    assert [result.observed for result in results] == list(expected.values())
    assert reads.count("child") == 1


def test_orphan_checks_isolate_errors_and_support_custom_aggregates(spark, tables):
    custom_measure = Measure(
        "max(length(key_value)) + count(*)", per_key="key", absent_from="parent"
    )
    expected = {
        count_orphan_rows("key", "parent"): 4,
        count_orphan_rows("nope", "parent"): None,
        custom_measure: 4,
    }
    expected[Measure("count(*)", absent_from="parent")] = None
    results = run_checks(
        spark, tables.get, [Check("any", "child", measure) for measure in expected]
    )
    assert [result.observed for result in results] == list(expected.values())


def test_check_errors_are_logged_and_do_not_affect_other_checks_on_same_table(
    spark, tables, caplog
):
    aggregates = ["count(*)", "count(", "count(nope)", "max(raise_error('boom'))"]
    results = run_checks(
        spark,
        tables.get,
        [Check("any", "child", Measure(sql), at_least=1) for sql in aggregates],
    )
    assert [result[2:] for result in results] == [(9, "PASS"), *[(None, "ERROR")] * 3]
    assert "nope" in caplog.text and "boom" in caplog.text
