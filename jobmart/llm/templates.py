"""Text normalization into templates, with numbers, names and units replaced by typed placeholders."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.llm.arrays import (
    ALPHANUMERIC,
    Ragged,
    byte_class,
    find_words,
    hash_strings,
    mix64,
)
from jobmart.llm.corpus import replace_unicode_punctuation
from jobmart.llm.stop_words import STOP_WORDS

WORD, NUMBER, UNIT, NAME = range(4)

# English numerals, and units of length, mass, volume, time, speed and currency, without the plural suffix.
_NUMERALS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen half""".split()
_UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
ft yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre cup
pint quart gallon second sec minute min hour hr h day week month year mph kph cent dollar euro rupee yen usd eur
percent degree""".split()
_MATH_OPERATORS = r"+\-*/=^<>%"
_UNICODE_OPERATORS = {"−": "-", "×": "*", "÷": "/"}
_ALPHANUMERIC_OR_OPERATOR = byte_class(
    rf"[0-9A-Za-z\x80-\xFF{_MATH_OPERATORS}]".encode()
)


class TokenizedTemplates(NamedTuple):
    """Tokenized texts: the hash of each word or placeholder, its type, and the hash of its original value."""

    tokens: Ragged
    types: np.ndarray
    values: np.ndarray


def build_canonical_forms(
    texts: pa.Array,
) -> tuple[TokenizedTemplates, TokenizedTemplates]:
    """Build two lowercased, punctuation-free templates per text. Only the second replaces names with placeholders.

    A number is a numeral or starts with a digit, a unit follows a number, and a name is any capitalised word that is
    not a stop word. Adjacent tokens of the same type share one placeholder, as in ``1,250.50`` or ``Mary Ann``. Names
    are detected by capitalisation alone, so the first form is needed to match duplicates that differ in case.
    """
    words = find_words(replace_unicode_punctuation(texts), ALPHANUMERIC)
    # Words and separators alternate, so the words are the even-indexed strings of an array over the same buffer.
    bounds = np.append(
        np.column_stack([words.starts, words.ends]).ravel(), len(words.text.values)
    )
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(words.text.values)
    )
    encoded = segments.take(np.arange(0, len(segments), 2)).dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    lower = pc.utf8_lower(vocabulary)
    is_number = _to_numpy_mask(
        pc.utf8_is_decimal(pc.utf8_slice_codeunits(lower, 0, 1))
    ) | _is_in(lower, _NUMERALS)
    is_unit = _is_in(lower, [*_UNITS, *(f"{unit}s" for unit in _UNITS)])
    is_name = _to_numpy_mask(pc.utf8_is_title(vocabulary)) & ~_is_in(lower, STOP_WORDS)

    types = np.select([is_number, is_name], [NUMBER, NAME], WORD).astype(np.int8)[
        word_ids
    ]
    follows_number = np.append(False, types == NUMBER)
    follows_number[words.offsets] = False
    types[follows_number[:-1] & is_unit[word_ids]] = UNIT
    values = Ragged(hash_strings(lower)[word_ids], words.offsets)
    return _insert_placeholders(
        values, np.where(types == NAME, WORD, types)
    ), _insert_placeholders(values, types)


def build_literal_form(texts: pa.Array) -> TokenizedTemplates:
    """Lowercase and tokenize texts without placeholders. Each word, number and run of math operators is one token."""
    for unicode_op, ascii_op in _UNICODE_OPERATORS.items():
        texts = pc.replace_substring(texts, unicode_op, ascii_op)
    spaced = pc.replace_substring_regex(
        replace_unicode_punctuation(texts), f"[{_MATH_OPERATORS}]+", r" \0 "
    )
    tokens = find_words(pc.utf8_lower(spaced), _ALPHANUMERIC_OR_OPERATOR).hashes()
    return TokenizedTemplates(
        tokens, np.full(len(tokens.values), WORD, np.int8), tokens.values
    )


def _insert_placeholders(words: Ragged, types: np.ndarray) -> TokenizedTemplates:
    token_starts = np.flatnonzero(
        (types == WORD) | words.with_values(types).run_starts()
    )
    types = types[token_starts]
    values = np.add.reduceat(words.values, token_starts)
    placeholders = mix64(np.arange(NAME + 1, dtype=np.uint64))
    tokens = np.where(types == WORD, values, placeholders[types])
    return TokenizedTemplates(
        Ragged(tokens, np.searchsorted(token_starts, words.offsets)), types, values
    )


def _is_in(words: pa.Array, value_set: Iterable[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(list(value_set), words.type)))


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
