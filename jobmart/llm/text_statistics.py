"""Topic-independent document statistics that distinguish prose from spam, lists and markup."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.llm.arrays import Ragged, byte_class, find_words, hash_strings, translate
from jobmart.llm.stop_words import STOP_WORDS

_BYTE_CLASSES = {
    "lower_case": byte_class(rb"[a-z]"),
    "upper_case": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "beyond_ascii": byte_class(rb"[\x80-\xFF]"),
    "white_space": byte_class(rb"\s"),
    "control": byte_class(rb"[\x00-\x08\x0E-\x1F\x7F]"),
    "punctuation": byte_class(rb"[.,;:]"),
    "exclamation": byte_class(rb"[!?]"),
    "symbols": byte_class(rb"[#*$%&|<>=_~^@\\]"),
    "brackets": byte_class(rb"[(){}\[\]]"),
}
_NON_NEWLINE = byte_class(rb"[^\n]")

STATISTICS = (
    "bytes",
    "words",
    "lines",
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "mean_word_length",
    "longest_word",
    "words_per_line",
    "share_of_one_letter_words",
    "share_of_stop_words",
    "share_of_distinct_words",
    "share_of_commonest_word",
    "share_of_doubled_words",
    "share_of_repeated_triples",
    "share_of_repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are zero for an empty text."""
    text_bytes = Ragged.of_bytes(texts)
    spans = find_words(pc.ascii_lower(texts))
    words = spans.hashes()
    lines = find_words(texts, _NON_NEWLINE).hashes()
    word_lengths = words.with_values(spans.ends - spans.starts)
    stop_word_hashes = pa.array(hash_strings(pa.array(sorted(STOP_WORDS))))

    run_offsets = words.with_values(np.arange(len(words.values))).where(
        words.sorted().run_starts()
    )
    frequencies = run_offsets.with_values(
        np.diff(run_offsets.values, append=len(words.values))
    )
    columns = [
        text_bytes.lengths,
        words.lengths,
        lines.lengths,
        *(
            _share(text_bytes, translate(text_bytes.values, table).view(bool))
            for table in _BYTE_CLASSES.values()
        ),
        _safe_ratio(word_lengths.reduce(), words.lengths),
        word_lengths.reduce(np.maximum),
        _safe_ratio(words.lengths, lines.lengths),
        _share(words, word_lengths.values == 1),
        _share(
            words,
            pc.is_in(words.values, stop_word_hashes).to_numpy(zero_copy_only=False),
        ),
        _safe_ratio(frequencies.lengths, words.lengths),
        _safe_ratio(frequencies.reduce(np.maximum), words.lengths),
        _share(words, ~words.run_starts()),
        _duplicate_ratio(words.windows(3)),
        _duplicate_ratio(lines),
    ]
    return np.column_stack(columns)


def _safe_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return counts / np.maximum(totals, 1)


def _share(items: Ragged, mask: np.ndarray) -> np.ndarray:
    return _safe_ratio(items.with_values(mask).reduce(), items.lengths)


def _duplicate_ratio(items: Ragged) -> np.ndarray:
    return _share(items, ~items.sorted().run_starts())
