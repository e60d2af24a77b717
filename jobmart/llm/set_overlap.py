"""Exact pairwise Jaccard comparison within a block of sets small enough for a single task."""

import numpy as np

from jobmart.llm.arrays import Ragged
from jobmart.operators.components import union_find

_MAX_MATRIX_CELLS = 1 << 22


def find_connected_components(sets: Ragged, min_percent: int) -> np.ndarray:
    """Return the lowest index in each set's component, connecting sets with Jaccard similarity >= ``min_percent``."""
    intersections = compute_intersection_sizes(sets)
    sizes = sets.lengths
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    return union_find(len(sets), np.argwhere(np.triu(adjacency, 1)))


def compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Each set is delta-encoded as its symmetric difference from the majority set, which preserves pairwise symmetric
    differences. Near duplicates then have only a few elements each, regardless of their original size.
    """
    _, element_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    set_ids = sets.owners()
    is_majority = 2 * frequencies > len(sets)
    delta_frequencies = np.where(is_majority, len(sets) - frequencies, frequencies)
    delta_sizes = (
        sets.lengths
        + is_majority.sum()
        - 2 * sets.with_values(is_majority[element_ids]).reduce()
    )

    # Only elements that occur in at least two deltas can contribute to an intersection between deltas.
    is_shared = delta_frequencies > 1
    column_ids = np.cumsum(is_shared) - 1
    majority_mask = is_majority[is_shared]
    set_ids = set_ids[is_shared[element_ids]]
    column_ids = column_ids[element_ids[is_shared[element_ids]]]
    delta_intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, len(majority_mask), chunk_size):
        deltas = np.tile(majority_mask[start : start + chunk_size], (len(sets), 1))
        in_chunk = (column_ids >= start) & (column_ids < start + chunk_size)
        deltas[set_ids[in_chunk], column_ids[in_chunk] - start] ^= True
        matrix = deltas.astype(np.float32)
        delta_intersections += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(delta_intersections, delta_sizes)

    hamming_distances = delta_sizes[:, None] + delta_sizes - 2 * delta_intersections
    return (sets.lengths[:, None] + sets.lengths - hamming_distances) // 2
