"""Vectorized MinHash signatures and LSH banding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from hedgerow.kernels.arrays import split_by_weight
from hedgerow.llm.hashing import GOLDEN, RaggedArray, mix_bits, hash_to_bucket

EMPTY_SLOT = np.uint64(2**64 - 1)
# A SuperMinHash value stores a rank in the high 16 bits and a random fraction in the remaining bits.
FRACTION_BITS = 48
# Number of partial permutation entries held in memory per batch.
_PERMUTATION_CELLS = 1 << 22


@dataclass(frozen=True)
class LshBanding:
    """LSH banding scheme: two sets are candidates if their signatures match in all ``rows`` of any of the ``bands``."""

    bands: int
    rows: int

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not become candidates."""
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a hash key for each band of each signature."""
        band_keys = np.tile(
            np.arange(self.bands, dtype=np.uint64), (len(signatures), 1)
        )
        for row in np.split(signatures, self.rows, axis=1):
            band_keys *= GOLDEN
            band_keys += row
        return mix_bits(band_keys)


def next_random(elements: np.ndarray, step: int) -> np.ndarray:
    """Return the value at ``step`` in the pseudorandom stream seeded by each element."""
    return mix_bits(elements + np.uint64((step + 1) * int(GOLDEN) % 2**64))


def super_min_hash(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a SuperMinHash (Ertl, 2017) signature of ``size`` values per set, all ``EMPTY_SLOT`` for an empty set.

    Each element permutes the positions and uses rank ``j`` plus a random fraction as its value for the
    ``j``-th one. An element is therefore rarely the minimum at two positions, which lowers the variance.
    A set stops early once all its positions are filled, because higher ranks cannot lower any minimum.
    """
    signatures = np.full((len(sets.sizes), size), EMPTY_SLOT)
    set_indices = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    random_values = next_random(sets.values, 0)
    np.minimum.at(
        signatures.ravel(),
        set_indices * size + hash_to_bucket(random_values, size),
        _encode_signature_value(random_values, 0),
    )

    # Most elements belong to large sets, whose signatures are already complete and need no permutations.
    is_incomplete = (signatures == EMPTY_SLOT).any(axis=1)
    elements = sets.values[is_incomplete[set_indices]]
    set_indices = set_indices[is_incomplete[set_indices]]
    for start, end in split_by_weight(
        sets.sizes * is_incomplete * size, _PERMUTATION_CELLS
    ):
        batch_slice = slice(*np.searchsorted(set_indices, [start, end]))
        _fill_signatures(
            signatures[start:end],
            elements[batch_slice],
            set_indices[batch_slice] - start,
        )
    return signatures


def _encode_signature_value(random_values: np.ndarray, rank: int) -> np.ndarray:
    return random_values * GOLDEN >> np.uint64(64 - FRACTION_BITS) | np.uint64(
        rank << FRACTION_BITS
    )


def _fill_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_indices: np.ndarray
) -> None:
    """Run a Fisher-Yates shuffle for all elements in lockstep, stopping each once its set's signature is full."""
    size = signatures.shape[1]
    num_elements = len(elements)
    permutations = np.repeat(np.arange(size, dtype=np.uint16), num_elements)
    element_indices = np.arange(num_elements)
    for rank in range(size):
        if not len(element_indices):
            return
        random_values = next_random(elements, rank)
        swap_indices = (
            rank + hash_to_bucket(random_values, size - rank)
        ) * num_elements + element_indices
        np.minimum.at(
            signatures.ravel(),
            set_indices * size + permutations[swap_indices],
            _encode_signature_value(random_values, rank),
        )
        permutations[swap_indices] = permutations[rank * num_elements + element_indices]
        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_indices]
        if not is_active.all():
            elements = elements[is_active]
            set_indices = set_indices[is_active]
            element_indices = element_indices[is_active]


def min_hash(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute one-permutation MinHash with optimal densification (Shrivastava, 2017) for non-empty sets.

    Duplicate elements are allowed. Each element hashes to one of ``size`` bins, which keeps its minimum. An empty
    bin copies the first non-empty bin in its own random probe sequence, which is the same for all sets.
    Signatures have the same dtype as the elements, which are 64-bit or 32-bit hashes.
    """
    empty_sentinel = np.iinfo(sets.values.dtype).max
    bins = np.full(len(sets.sizes) * size, empty_sentinel, dtype=sets.values.dtype)
    bin_indices = np.repeat(np.arange(0, len(bins), size), sets.sizes)
    bin_indices += hash_to_bucket(sets.values, size)
    np.minimum.at(bins, bin_indices, sets.values)

    signatures = bins.copy()
    empty_indices = np.flatnonzero(bins == empty_sentinel)
    local_indices = empty_indices % size
    for probe_offsets in _densification_offsets(size):
        if not len(empty_indices):
            break
        signatures[empty_indices] = probed_values = bins[
            empty_indices + probe_offsets[local_indices]
        ]
        still_empty = np.flatnonzero(probed_values == empty_sentinel)
        empty_indices = empty_indices[still_empty]
        local_indices = local_indices[still_empty]
    return signatures.reshape(-1, size)


@cache
def _densification_offsets(size: int) -> np.ndarray:
    """Return a matrix whose row ``i`` holds each bin's offset to the ``i``-th bin in its probe sequence."""
    probe_sequences = np.argsort(
        next_random(np.arange(size * size, dtype=np.uint64), 0).reshape(size, size)
    )
    return np.ascontiguousarray(probe_sequences.T - np.arange(size))
