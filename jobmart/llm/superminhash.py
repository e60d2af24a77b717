"""Vectorized word shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    find_words,
    mix64,
    lengths_to_offsets,
)

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Shorter texts get one, or none if wordless."""
    word_hashes = find_words(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(width - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return (
        Ragged(padded, lengths_to_offsets(word_hashes.lengths + pad_lengths))
        .windows(width)
        .distinct()
    )


def fingerprint_sets(sets: Ragged) -> pa.Array:
    """Return a 16-byte fingerprint for each set."""
    hash_pairs = np.column_stack(
        [sets.reduce(), sets.with_values(mix64(sets.values)).reduce()]
    )
    return pa.Array.from_buffers(
        pa.binary(16), len(sets), [None, pa.py_buffer(hash_pairs)]
    ).cast(pa.binary())


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return a ``size``-slot signature per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element generates a Fisher-Yates permutation of the slots and hashes to ``rank + fraction`` in the slot at
    each rank. An element uses each rank once, so it is rarely the minimum in two slots, which lowers the variance.
    Ranks are processed in lockstep, and a set stops once all its slots are filled, as no later rank can lower them.
    """
    signatures = np.full((len(sets), size), _EMPTY)
    set_ids, (fractions, slots) = sets.owners(), random_draws(sets.values, 0, size)
    active = _update_minima(signatures, set_ids, slots, fractions)

    # Large sets finish after the first rank, so permutations are only materialized for the elements of small sets.
    elements = sets.values[active]
    set_ids = set_ids[active]
    offsets = size * np.arange(len(active))
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    permutations[offsets + slots[active]] = 0
    for rank in range(1, size):
        if not len(elements):
            break
        fractions, swap_indices = random_draws(elements, rank, size)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        active = _update_minima(
            signatures, set_ids, slots, fractions | np.uint64(rank << _FRACTION_BITS)
        )
        elements = elements[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
    return signatures


def random_draws(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's pseudorandom fraction for ``rank`` and its swap index from ``rank`` to ``size - 1``."""
    bits = mix64(elements + np.uint64(int(GOLDEN_GAMMA) * (rank + 1) % 2**64))
    swap_offsets = (bits >> np.uint64(_FRACTION_BITS)).view(np.int64) * (
        size - rank
    ) >> (64 - _FRACTION_BITS)
    return bits & np.uint64(2**_FRACTION_BITS - 1), swap_offsets + rank


def hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salting by position so that different bands have unrelated hashes."""
    salted = mix64(
        signatures + GOLDEN_GAMMA * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return salted.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def _update_minima(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    slots: np.ndarray,
    hash_values: np.ndarray,
) -> np.ndarray:
    """Update the slot minima in place, and return the indices of elements whose set still has an empty slot."""
    np.minimum.at(
        signatures.ravel(), set_ids * signatures.shape[1] + slots, hash_values
    )
    active_sets = np.flatnonzero(np.bincount(set_ids))
    has_empty_slot = np.zeros(len(signatures), bool)
    has_empty_slot[active_sets] = signatures[active_sets].max(axis=1) == _EMPTY
    return np.flatnonzero(has_empty_slot[set_ids])
