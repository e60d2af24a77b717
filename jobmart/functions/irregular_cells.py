"""Fallback Python parsers for the few list and dictionary cells that Spark's JSON functions parse incorrectly.

Cell text is only parsed, never executed. The public parsers never return ``None``.
"""

import ast
import json
from typing import Any

from jobmart.functions.text import WHITE_SPACE

_PARSE_FAILED = object()
_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    RecursionError,
    MemoryError,
)
_encode_json = json.JSONEncoder(ensure_ascii=False, allow_nan=False).encode


def as_json(text: str) -> str:
    """Convert a cell to normalized JSON, returning the original text if it cannot be parsed or serialized."""
    return _try_encode_json(_parse_json_or_literal(text)) or text


def as_list(text: str) -> list[str]:
    """Parse the items from a list, a dictionary of lists or comma-separated text.

    Also falls back to splitting on commas if an item is not JSON-serializable. Ignored values are not validated.
    """
    match _parse_json_or_literal(text):
        case list(items) | tuple(items):
            pass
        case dict(groups):
            items = [
                item
                for group in _filter_list_entries(groups).values()
                for item in group
            ]
        case value:
            items = [value]
    item_texts = [_item_to_text(item) for item in items if item is not None]
    return (
        [part for part in text.split(",") if part.strip(WHITE_SPACE)]
        if None in item_texts
        else item_texts
    )


def as_groups(text: str) -> dict[str, list[str | None]]:
    """Parse a dictionary cell's list-valued entries with string keys. Non-JSON-serializable items become null."""
    return {
        key: [_item_to_text(item) for item in group]
        for key, group in _filter_list_entries(_parse_json_or_literal(text)).items()
        if isinstance(key, str) and _is_utf8_encodable(key)
    }


def json_text_groups(text: str) -> dict[str, list[str]]:
    """Return the string items of each list in a JSON object, or an empty dictionary for invalid JSON."""
    return {
        key: [
            item for item in group if isinstance(item, str) and _is_utf8_encodable(item)
        ]
        for key, group in _filter_list_entries(_parse_strict_json(text)).items()
        if _is_utf8_encodable(key)
    }


def as_json_document(text: str) -> str:
    """Return valid JSON unchanged, and encode any other text as a JSON string."""
    return _encode_json(text) if _parse_strict_json(text) is _PARSE_FAILED else text


def _parse_json_or_literal(text: str) -> Any:
    """Parse text as JSON, then as a Python literal. Return ``_PARSE_FAILED`` if both fail."""
    value = _parse_strict_json(text)
    try:
        return ast.literal_eval(text) if value is _PARSE_FAILED else value
    except _PARSE_ERRORS:
        return _PARSE_FAILED


def _try_encode_json(value: Any) -> str | None:
    """Serialize a value to JSON, returning ``None`` for unsupported values such as sets or infinity."""
    try:
        text = _encode_json(value)
    except _PARSE_ERRORS:
        return None
    return text if _is_utf8_encodable(text) else None


def _parse_strict_json(text: str) -> Any:
    try:
        # NaN and Infinity are not valid JSON; parsing them with int() rejects them.
        return json.loads(text, parse_constant=int)
    except _PARSE_ERRORS:
        return _PARSE_FAILED


def _filter_list_entries(value: Any) -> dict:
    entries = value.items() if isinstance(value, dict) else ()
    return {key: group for key, group in entries if isinstance(group, list | tuple)}


def _item_to_text(item: Any) -> str | None:
    return (
        item
        if item is None or isinstance(item, str) and _is_utf8_encodable(item)
        else _try_encode_json(item)
    )


def _is_utf8_encodable(text: str) -> bool:
    """Check that text has no lone surrogates, which escape sequences can produce but UTF-8 cannot encode."""
    return text.isascii() or text.encode(errors="replace").decode() == text
