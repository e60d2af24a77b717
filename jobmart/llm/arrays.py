"""Vectorised tokenization, hashing and n-gram windows over batches of text, using flat numpy arrays within a task."""

import re
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes of an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from numeric Arrow lists, treating null lists as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation`` (sum by default). Empty rows yield zero."""
        result = np.zeros(
            len(self), np.int64 if self.values.dtype == bool else self.values.dtype
        )
        non_empty = self.lengths > 0
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        is_start[1:-1] = self.values[1:] != self.values[:-1]
        is_start[self.offsets] = True
        return is_start[:-1]

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def distinct(self) -> "Ragged":
        """Return a copy with each row deduplicated and sorted in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of ``width`` values fits within the row."""
        return (
            np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))
            >= width
        )

    def windows(self, width: int) -> "Ragged":
        """Hash every sliding window of ``width`` consecutive hashes within each row."""
        rolling_hashes = self.values.copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes[:-step] += self.values[step:]
        return self.with_values(mix64(rolling_hashes)).where(self.window_starts(width))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


class WordSpans(NamedTuple):
    """The byte ranges of the words in a batch of texts. ``offsets`` groups the words by text."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word."""
        return Ragged(
            hash_spans(self.text.values, self.starts, self.ends), self.offsets
        )


def translate(values: np.ndarray, table: bytes) -> np.ndarray:
    """Map bytes through a 256-byte translation table."""
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


def find_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> WordSpans:
    """Find the words in each text, defined as maximal runs of bytes in the ``word_bytes`` class."""
    text_bytes = Ragged.of_bytes(texts)
    in_word = translate(text_bytes.values, word_bytes).view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(
        text_bytes, starts, ends, np.searchsorted(starts, text_bytes.offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    tail_starts = lengths_to_offsets(tail_counts)[:-1]
    byte_offsets = 8 * (
        np.arange(len(span_indices)) - np.repeat(tail_starts, tail_counts) + 1
    )
    tail_blocks = (
        blocks[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + GOLDEN_GAMMA * byte_offsets.view(np.uint64)),
        tail_starts,
    )
    return mix64(hashes + GOLDEN_GAMMA * lengths.view(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string as a single word, consistent with ``WordSpans.hashes``."""
    text_bytes = Ragged.of_bytes(strings)
    return hash_spans(
        text_bytes.values, text_bytes.offsets[:-1], text_bytes.offsets[1:]
    )
