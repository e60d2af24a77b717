"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted from distributed n-gram counts.

Each byte is predicted bit by bit. Each of the 255 possible bit prefixes of a byte has its own tree, in which a
node at depth ``d`` represents the preceding ``d`` bytes. A node predicts the next bit with the Krichevsky-Trofimov
(KT) estimator, and its weighted probability is the average of that estimate and the product of its children's
weighted probabilities. The root is therefore a mixture over all prunings of the tree. These probabilities depend
only on the counts, not on the order of the text.

An n-gram is a byte and its preceding context, packed into an integer in big-endian order. A node is packed the
same way, with the last byte replaced by a 1 bit followed by the bits seen so far.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from jobmart.llm.arrays import Ragged
from jobmart.llm.corpus import map_groups

# This byte never occurs in UTF-8. It pads the context at the start of a text and is the end-of-text symbol.
BOUNDARY_BYTE = 0xFF
# Trees are partitioned at this depth, so each task holds whole subtrees. The two levels above have at most
# 257 * 255 nodes.
_SPLIT_DEPTH = 2
_MAX_DEPTH = 6


def extract_byte_ngrams(texts: pa.Array, depth: int) -> Ragged:
    """Return the packed n-gram ending at each byte of each text, plus one for the end-of-text symbol."""
    text_bytes = Ragged.of_bytes(texts)
    padded = np.insert(
        np.append(text_bytes.values, np.zeros(8, np.uint8)),
        np.repeat(text_bytes.offsets, depth),
        BOUNDARY_BYTE,
    )
    starts = text_bytes.offsets + depth * np.arange(len(text_bytes) + 1)
    blocks = np.ndarray(starts[-1], ">u8", padded, strides=(1,)).astype(np.uint64)
    cross_text_indices = (starts[1:, None] - np.arange(1, depth)).ravel()
    ngrams = np.delete(blocks, cross_text_indices) >> np.uint64(8 * (7 - depth))
    return Ragged(ngrams, text_bytes.offsets + np.arange(len(text_bytes) + 1))


def validate_depth(depth: int) -> None:
    """Raise ``ValueError`` if n-grams of this depth cannot be packed or partitioned into subtrees."""
    if not _SPLIT_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"the depth must be between {_SPLIT_DEPTH} and {_MAX_DEPTH} bytes"
        )


def compute_code_lengths(counts_df: DataFrame, depth: int) -> DataFrame:
    """Add ``bits``, the code length of each n-gram's last byte, to a materialized ``(key, count)`` table.

    The model is fitted on all the counts. N-grams with a zero count are scored but do not affect it. N-grams are
    partitioned by their two most recent context bytes, so a group has at most ``256 ** (depth - 1)`` rows
    regardless of corpus size.
    """
    ngrams_df = counts_df.select(
        "key",
        "count",
        shiftright("key", 8).bitwiseAND(256**_SPLIT_DEPTH - 1).alias("subtree"),
    )

    def compute_subtree_roots(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        keys = batch["key"].to_numpy()
        counts = batch["count"].to_numpy()
        roots = [
            _build_subtrees(*_get_leaves_and_bits(keys, bit_index), counts, depth)[-1]
            for bit_index in range(8)
        ]
        fields = [
            (_get_ancestors(root.nodes, 1), root.zeros, root.ones, root.log_weighted)
            for root in roots
        ]
        return [np.concatenate(parts) for parts in zip(*fields, strict=True)]

    roots_schema = "node long, zeros double, ones double, log_weighted double"
    roots_df = map_groups(
        ngrams_df, "subtree", compute_subtree_roots, roots_schema, then_by="key"
    )
    node_totals = (
        roots_df.groupBy("node").sum("zeros", "ones", "log_weighted").toArrow()
    )
    first_level = _Level.above(
        1, *(column.to_numpy() for column in node_totals.columns)
    )
    top_levels = [first_level, first_level.parents()]

    def score_ngrams(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        keys = batch["key"].to_numpy()
        counts = batch["count"].to_numpy()
        code_lengths = np.zeros(len(keys))
        for bit_index in range(8):
            leaves, bits = _get_leaves_and_bits(keys, bit_index)
            probabilities = np.zeros(len(keys))
            for level in [*_build_subtrees(leaves, bits, counts, depth), *top_levels]:
                probabilities = level.predict(leaves, bits, probabilities)
            code_lengths -= np.log2(probabilities)
        return keys, counts, code_lengths

    return map_groups(
        ngrams_df,
        "subtree",
        score_ngrams,
        "key long, count long, bits double",
        then_by="key",
    )


class _Level(NamedTuple):
    """The sorted nodes at one depth. ``trust`` is the posterior probability that the tree terminates at a node."""

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def above(
        cls,
        depth: int,
        children: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_weighted: np.ndarray | None,
    ) -> "_Level":
        """Aggregate child nodes into a level. If ``log_weighted`` is None, build the leaf level from raw counts."""
        nodes, parent_indices = np.unique(
            _get_ancestors(children, depth), return_inverse=True
        )
        zeros = np.bincount(parent_indices, zeros)
        ones = np.bincount(parent_indices, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_weighted is None:
            return cls(depth, nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, np.bincount(parent_indices, log_weighted))
        return cls(
            depth,
            nodes,
            zeros,
            ones,
            log_total - math.log(2),
            np.exp(log_kt - log_total),
        )

    def parents(self) -> "_Level":
        return self.above(
            self.depth - 1, self.nodes, self.zeros, self.ones, self.log_weighted
        )

    def predict(
        self, leaves: np.ndarray, bits: np.ndarray, child_probabilities: np.ndarray
    ) -> np.ndarray:
        """Mix this level's KT estimate for each bit with the probability from the deeper levels."""
        node_indices = np.searchsorted(self.nodes, _get_ancestors(leaves, self.depth))
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        weights = self.trust[node_indices]
        return (
            weights * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weights) * child_probabilities
        )


def _get_leaves_and_bits(
    ngrams: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf that predicts bit ``bit_index`` of each n-gram's last byte, and the value of that bit."""
    return (ngrams & ~0xFF) | ((ngrams & 0xFF | 0x100) >> (8 - bit_index)), ngrams >> (
        7 - bit_index
    ) & 1


def _get_ancestors(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & (256 ** (depth + 1) - 1)


def _build_subtrees(
    leaves: np.ndarray, bits: np.ndarray, counts: np.ndarray, depth: int
) -> list[_Level]:
    """Build the levels bottom-up, from the leaves to ``_SPLIT_DEPTH``."""
    levels = [_Level.above(depth, leaves, counts * (1 - bits), counts * bits, None)]
    while levels[-1].depth > _SPLIT_DEPTH:
        levels.append(levels[-1].parents())
    return levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
