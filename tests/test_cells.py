"""Tests for parsing individual cell values."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from jobmart.functions.keys import job_id
from jobmart.functions.nested import (
    json_groups,
    parse_groups,
    parse_list,
    to_uniform_json,
)
from jobmart.functions.scalars import (
    parse_flag_or_false,
    flag_or_null,
    parse_nullable_flag,
    parse_decimal,
    parse_timestamp,
)
from jobmart.functions.text import WHITE_SPACE, clean_items
from jobmart.plans.cells import (
    normalize_semi_structured,
    parse_skill_groups,
    parse_skill_lists,
)
from jobmart.schemas import MONEY, TABLE_SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, md5, read_table_rows


def apply_parser(spark, parser, cells, data_type="string") -> list:
    df = spark.createDataFrame(
        [(cell,) for cell in cells], f"cell {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(parser(col("cell"))).collect()]


def assert_parses(spark, parser, expected: dict) -> None:
    assert (
        dict(zip(expected, apply_parser(spark, parser, expected), strict=True))
        == expected
    )


def test_to_uniform_json(spark):
    expected = {
        None: None,
        " ": None,
        "['Python', 'SQL']": '["Python", "SQL"]',
        '["A","B"]': '["A", "B"]',
        "[' a ', '', None, True,]": '[" a ", "", null, true]',
        "417,12": "[417, 12]",
        "{'k': ['a'], 'm': ('é',), 'k': ['b']}": '{"k": ["b"], "m": ["é"]}',
        " ['a'] junk ": "['a'] junk",
        "{1, 2}": "{1, 2}",
    }
    assert_parses(spark, to_uniform_json, expected)


def test_parse_list(spark):
    expected = {
        "": None,
        "[]": [],
        "[' a ', '', None, 'a']": ["a", "", "a"],
        "[\"it's\", 'a, b']": ["it's", "a, b"],
        "[1, True]": ["1", "true"],
        "a, b,,": ["a", "b"],
        "42": ["42"],
        "{'x': ['a'], 'n': 3, 'y': ['b']}": ["a", "b"],
        "['a', 'b": ["['a'", "'b"],
        '{"a": ["x"], "b": 1e999}': ["x"],
        "{'a': ['x'], 'b': {1, 2}}": ["x"],
        "{1, 2}": ["{1", "2}"],
    }
    assert_parses(spark, parse_list, expected)


def test_non_json_serializable_value_does_not_affect_other_groups(spark):
    expected = {
        '{"a": ["x"], "b": 1e999}': {"a": ["x"]},
        "{'a': ('x', {1}, 1e999, None, 12), 'b': {1, 2}, 3: ['y']}": {
            "a": ["x", None, None, None, "12"]
        },
        '{"a": [NaN]}': {},
    }
    assert_parses(spark, parse_groups, expected)


def test_json_groups_ignores_invalid_json_and_non_string_items(spark):
    expected = {
        '{"x": ["a", 1, null], "n": 3}': {"x": ["a"]},
        '{"x": ["a"], "n": NaN}': {},
        '{"x": ["a"]} {}': {},
        "{'x': ['a']}": {},
    }
    assert_parses(spark, json_groups, expected)


def test_boolean_flag_parsers(spark):
    def apply_flag_parsers(cell):
        return array(
            flag_or_null(cell), parse_flag_or_false(cell), parse_nullable_flag(cell)
        )

    expected = {
        "YES": [True, True, True],
        "0": [False, False, False],
        " yes ": [True, False, False],
        "y": [None, False, False],
        None: [None, False, None],
    }
    assert_parses(spark, apply_flag_parsers, expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_and_decimal_parsing_is_independent_of_ansi_mode(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    timestamps = {
        "12/30/2011T01:02:03.5": datetime(2011, 12, 30, 1, 2, 3, 500_000),
        "2023-02-29": None,
        "2023": None,
    }
    assert_parses(spark, parse_timestamp, timestamps)
    amounts = {
        "-0.00005": Decimal("-0.0001"),
        "1e14": None,
        "1e999999999": None,
        "1e-999999999": 0,
        "0e99": 0,
    }
    assert_parses(spark, lambda cell: parse_decimal(cell, MONEY), amounts)


def test_white_space_matches_unicode_property():
    assert WHITE_SPACE == "".join(
        chr(code) for code in range(0x10000) if not brute_force.strip(chr(code))
    )


def test_clean_items(spark):
    lists = [None, [None, "", "\xa0"], ["\ta ", "a", "A", "b c"]]
    assert apply_parser(spark, clean_items, lists, "array<string>") == [
        [],
        [],
        ["a", "A", "b c"],
    ]


def test_job_id_hashes_concatenated_natural_key(spark):
    postings = [
        {
            "job_title": "Engineer",
            "company_name": "Acme",
            "job_posted_date": datetime(2023, 1, 2, 3, 4, 0),
        },
        {"job_title": "é", "job_posted_date": datetime(2023, 1, 2, 3, 4, 5, 120_000)},
        {},
    ]
    keys_df = spark.createDataFrame(postings, TABLE_SCHEMAS["staging_jobs"]).select(
        job_id()
    )
    natural_keys = [
        "Engineer||Acme||2023-01-02 03:04:00",
        "é||||2023-01-02 03:04:05.12",
        "||||",
    ]
    assert_same_rows(keys_df, [(md5(key),) for key in natural_keys])


_words = st.text("ab ,:[]{}'\"\\\n", max_size=3) | st.sampled_from(["a", "b"])
_lists = st.lists(_words, max_size=3)
_serializers = st.sampled_from([repr, brute_force.to_json])
_serialized_lists = st.builds(
    lambda serialize, items: serialize(items), _serializers, _lists
)
_serialized_groups = st.builds(
    lambda serialize, entries: "{"
    + ", ".join(f"{serialize(key)}: {serialize(items)}" for key, items in entries)
    + "}",
    _serializers,
    st.lists(st.tuples(_words, _lists), max_size=3),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        _serialized_lists | _serialized_groups | st.text("a ,:[]{}'\"", max_size=12),
        min_size=40,
        max_size=80,
    )
)
def test_parsers_match_reference_on_well_formed_and_malformed_cells(spark, cells):
    actual = apply_parser(
        spark,
        lambda cell: struct(
            to_uniform_json(cell), parse_list(cell), parse_groups(cell)
        ),
        cells,
    )
    for cell, (as_json, as_list, as_groups) in zip(cells, actual, strict=True):
        expected = brute_force.typed_posting(
            {"job_skills": cell, "job_type_skills": cell}
        )
        assert (as_json, as_list) == (
            expected["job_type_skills"],
            expected["job_skills"],
        )
        assert (as_groups or {}) == dict(brute_force.skill_groups(cell))


def test_normalize_semi_structured(spark, source):
    def normalize(cell):
        return brute_force.typed_posting({"job_type_skills": cell})["job_type_skills"]

    raw = read_table_rows(source, "raw_postings")
    expected = [
        (
            row["src_ord"],
            normalize(row["job_skills"]),
            normalize(row["job_type_skills"]),
        )
        for row in raw
    ]
    assert_same_rows(normalize_semi_structured(spark, source), expected)


def test_parse_skill_lists(spark, source):
    raw = read_table_rows(source, "raw_postings")
    expected = [
        (row["src_ord"], brute_force.typed_posting(row)["job_skills"] or [])
        for row in raw
    ]
    assert_same_rows(parse_skill_lists(spark, source), expected)


def test_parse_skill_groups(spark, source):
    raw = read_table_rows(source, "raw_postings")
    expected = [
        (row["src_ord"], *group)
        for row in raw
        for group in brute_force.skill_groups(row["job_type_skills"])
    ]
    assert_same_rows(parse_skill_groups(spark, source), expected)
