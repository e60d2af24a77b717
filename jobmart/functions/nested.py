"""Parse list and dictionary cells serialized as JSON or as Python literals.

About 90% of cells are a list of plain strings or a dictionary of such lists. These are detected by regex and
take a fast path within the JVM. Only the rest (escapes, ``None``, tuples, truncated text) are sent to the
fallback parsers in :mod:`jobmart.functions.irregular_cells`, in Arrow batches.
"""

import warnings
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    flatten,
    from_json,
    lit,
    map_values,
    regexp_replace,
    replace,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType
from pyspark.sql.pandas.types import to_arrow_type

from jobmart.functions import irregular_cells
from jobmart.functions.text import empty_to_null, strip, strip_items

# Pickle the parsers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(irregular_cells)

_STRING_TYPE = StringType()
_LIST_TYPE = ArrayType(_STRING_TYPE)
_GROUPS_TYPE = MapType(_STRING_TYPE, _LIST_TYPE)

_NEEDS_ESCAPE = r'"\\\x00-\x1f'
_JSON_STRING_PATTERN = rf'"[^{_NEEDS_ESCAPE}]*+"'
_QUOTED_STRING_PATTERN = rf"(?>'[^'{_NEEDS_ESCAPE}]*+'|{_JSON_STRING_PATTERN})"
_MAX_PLAIN_ENTRIES = 16


def to_uniform_json(cell: Column) -> Column:
    """Normalize a cell to JSON with ``", "`` and ``": "`` as separators.

    Blank cells become null. Unparseable text is returned stripped but otherwise unchanged.
    """
    is_plain = _is_full_match(
        cell,
        f"{_build_list_pattern(_QUOTED_STRING_PATTERN)}|{_build_groups_pattern(_QUOTED_STRING_PATTERN)}",
    )
    from_single_quotes = replace(cell, lit("'"), lit('"'))
    from_mixed_quotes = regexp_replace(cell, """'([^']*+)'|"([^"]*+)\"""", '"$1$2"')
    plain_json = when(cell.contains('"'), from_mixed_quotes).when(
        cell.rlike(r"^[\[{]"), from_single_quotes
    )
    return coalesce(
        _parse_with_udf_fallback(
            is_plain, _strip_to_null(cell), irregular_cells.as_json, _STRING_TYPE
        ),
        plain_json,
    )


def parse_list(cell: Column) -> Column:
    """Parse a list, tuple, dictionary of lists, scalar or comma-separated text into an array of stripped items.

    Blank cells become null. Null items are dropped; empty strings and duplicates are kept.
    """
    udf_result = _parse_with_udf_fallback(
        _is_full_match(cell, _build_list_pattern(_QUOTED_STRING_PATTERN)),
        _strip_to_null(cell),
        irregular_cells.as_list,
        _LIST_TYPE,
    )
    return strip_items(
        coalesce(udf_result, from_json(when(cell.startswith("["), cell), _LIST_TYPE))
    )


def parse_groups(cell: Column) -> Column:
    """Parse a dictionary cell into a map of its list-valued entries, without cleaning the items."""
    is_plain = _is_full_match(cell, _build_groups_pattern(_QUOTED_STRING_PATTERN))
    udf_result = _parse_with_udf_fallback(
        is_plain, _strip_to_null(cell), irregular_cells.as_groups, _GROUPS_TYPE
    )
    return coalesce(udf_result, from_json(cell, _GROUPS_TYPE))


def json_groups(text: Column) -> Column:
    """Parse a strict JSON object into a map from each key to the string items of its list."""
    is_plain = _is_full_match(text, _build_groups_pattern(_JSON_STRING_PATTERN))
    udf_result = _parse_with_udf_fallback(
        is_plain, text, irregular_cells.json_text_groups, _GROUPS_TYPE
    )
    return coalesce(udf_result, from_json(text, _GROUPS_TYPE))


def flatten_groups(groups: Column) -> Column:
    """Flatten a map of arrays into a single array, preserving order."""
    return flatten(map_values(groups))


def list_to_json(items: Column) -> Column:
    """Serialize a string array to normalized JSON, keeping null items."""
    is_plain = ~array_join(items, "").rlike(f"[{_NEEDS_ESCAPE}]")
    quoted_items = transform(items, lambda item: concat(lit('"'), item, lit('"')))
    plain_json = concat(lit("["), array_join(quoted_items, ", ", "null"), lit("]"))
    return coalesce(
        _parse_with_udf_fallback(
            is_plain, to_json(items), irregular_cells.as_json, _STRING_TYPE
        ),
        plain_json,
    )


def to_json_document(text: Column) -> Column:
    """Prepare text for a JSON column: keep valid JSON unchanged and encode anything else as a JSON string."""
    is_plain = _is_full_match(text, _build_groups_pattern(_JSON_STRING_PATTERN))
    return coalesce(
        _parse_with_udf_fallback(
            is_plain, text, irregular_cells.as_json_document, _STRING_TYPE
        ),
        text,
    )


def _strip_to_null(cell: Column) -> Column:
    return empty_to_null(strip(cell))


def _build_list_pattern(string_pattern: str) -> str:
    """Build a regex for a list of any length. Possessive quantifiers stop Java's matcher from recursing per item."""
    return rf"\[(?:{string_pattern}(?:, {string_pattern})*+)?+\]"


def _build_groups_pattern(string_pattern: str) -> str:
    """Build a regex for a dictionary of lists with unique keys, since Spark would keep duplicate keys.

    Each entry captures its key, and later entries use a negative lookahead to reject the captured keys.
    """
    entries_pattern = ""
    for position in range(_MAX_PLAIN_ENTRIES, 0, -1):
        key_backrefs = "|".join(rf"\{group}" for group in range(1, position))
        prefix = rf""", (?!.(?:{key_backrefs})['"])""" if key_backrefs else ""
        entries_pattern = rf"""(?:{prefix}(?=.([^'"]*+)){string_pattern}: {_build_list_pattern(string_pattern)}{entries_pattern})?+"""
    return rf"\{{{entries_pattern}\}}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^(?:{pattern})\z")


def _parse_with_udf_fallback(
    is_plain: Column, text: Column, parser: Callable[[str], Any], return_type: DataType
) -> Column:
    """Apply a Python parser to cells where ``is_plain`` is false, returning null for the others.

    Spark evaluates a Python UDF even in an untaken branch, so the input is masked instead of the call.
    """
    arrow_type = to_arrow_type(return_type)

    def parse_irregular_cells(cells: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                [None if cell is None else parser(cell) for cell in cells.to_pylist()],
                arrow_type,
            )

    return arrow_udf(parse_irregular_cells, return_type)(when(~is_plain, text))
