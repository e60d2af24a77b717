"""Vectorized pre-tokenization: split texts into the spans within which byte-level BPE applies its merges."""

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from jobmart.llm.arrays import Ragged

# The pre-tokenization regex that the published vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [
    branch for branch in SPLIT_PATTERN.split("|") if branch.startswith("'")
]
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# The higher Unicode planes contain no letters, numbers or whitespace.
_CLASSIFIED_POINTS = 0x40000
_CODE_POINTS = 0x110000
_SURROGATES = range(0xD800, 0xE000)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to its character class in the split pattern.

    Uses the ``tokenizers`` regex engine because its Unicode version matches tiktoken's, unlike Python's and Arrow's.
    """
    characters = "".join(
        "\0" if code_point in _SURROGATES else chr(code_point)
        for code_point in range(_CLASSIFIED_POINTS)
    )
    classes = np.full(_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _WHITE: r"\s+",
    }.items():
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def split_texts(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of all ``SPLIT_PATTERN`` matches in order, and each text's offset into those matches."""
    utf8 = Ragged.of_bytes(texts)
    char_offsets = np.flatnonzero(np.append(utf8.values & 0xC0 != 0x80, True))
    code_points = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    token_offsets = char_offsets[
        _mark_boundaries(
            Ragged(code_points, np.searchsorted(char_offsets, utf8.offsets)),
            classes[code_points],
        )
    ]
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(utf8.values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(token_offsets) - 1, buffers
    ), np.searchsorted(token_offsets, utf8.offsets)


def _mark_boundaries(texts: Ragged, char_classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first code point of each pre-token and the end of the last text."""
    code_points = texts.values
    is_text_boundary = np.zeros(len(char_classes) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run if more text follows. A plain space prefixes the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_boundary[1:-1]
    )
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
        False
    )

    apostrophes = np.flatnonzero(is_token_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_token_start[starts + 1], is_token_start[starts + len(contraction)] = (
            False,
            True,
        )
    return is_token_start
