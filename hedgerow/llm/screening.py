"""Bitmap filter that prunes false-positive LSH candidates before any text is shuffled for comparison.

Unrelated texts in the same language share many short shingles, so accidental band key collisions become
more common as the corpus grows. These candidates are filtered with a *bitmap* of about one bit per
shingle, in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020). Shared shingles flip the
same bits, so the Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
difference. The bound always holds, so the filter produces no false negatives.
"""

from __future__ import annotations

import numpy as np

from hedgerow.kernels.arrays import (
    split_by_weight,
    component_labels,
    expand_runs,
    sizes_to_offsets,
    run_start_mask,
)
from hedgerow.llm.hashing import RaggedArray

# Bitmap width in 64-bit words is the smallest power of two giving this many bits per shingle, clamped to these bounds.
BITS_PER_SHINGLE = 0.75
MIN_WORDS, MAX_WORDS = 2, 1 << 11
_WORDS_PER_BATCH = 1 << 18


def build_bitmaps(sets: RaggedArray) -> RaggedArray:
    """Build a bitmap for each set of distinct 64-bit hashes."""
    word_counts = 2 ** np.ceil(
        np.log2(np.clip(sets.sizes * BITS_PER_SHINGLE / 64, MIN_WORDS, MAX_WORDS))
    ).astype(np.int64)
    offsets = sizes_to_offsets(word_counts)
    bit_positions = sets.values.view(np.int64) & np.repeat(
        64 * word_counts - 1, sets.sizes
    )
    bit_positions += np.repeat(64 * offsets[:-1], sets.sizes)
    parity_bits = (
        np.bincount(bit_positions, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    )
    return RaggedArray(np.packbits(parity_bits).view(np.int64), offsets)


def find_candidate_groups(
    group_ids: np.ndarray, sizes: np.ndarray, bitmaps: RaggedArray, percent: int
) -> np.ndarray:
    """Return, for each set, the index of the first set in its group that may be in the same connected component.

    Sets are described by their sizes and bitmaps, and must be sorted by group and then by size.
    """
    labels = np.arange(len(sizes))
    widths = bitmaps.sizes
    group_offsets = np.cumsum(run_start_mask(group_ids)) * (100 * sizes.max() + 1)
    candidate_counts = (
        np.searchsorted(
            group_offsets + percent * sizes, group_offsets + 100 * sizes, side="right"
        )
        - labels
        - 1
    )
    for width in np.unique(widths[candidate_counts > 0]):
        probe_indices = np.flatnonzero((widths == width) & (candidate_counts > 0))
        in_size_range = (widths >= width) & (
            percent * sizes <= 100 * sizes[probe_indices].max()
        )
        folded = _fold_bitmaps(bitmaps, np.flatnonzero(in_size_range), width)
        row_index = np.cumsum(in_size_range) - 1
        for start, end in split_by_weight(
            candidate_counts[probe_indices] * width, _WORDS_PER_BATCH
        ):
            run_index, run_offset = expand_runs(
                candidate_counts[probe_indices[start:end]]
            )
            left = probe_indices[start:end][run_index]
            unmerged = np.flatnonzero(labels[left] != labels[left + 1 + run_offset])
            left, right = left[unmerged], left[unmerged] + 1 + run_offset[unmerged]
            hamming_distances = np.bitwise_count(
                folded[row_index[left]] ^ folded[row_index[right]]
            ).sum(axis=1, dtype=np.int64)
            is_candidate = (100 + percent) * hamming_distances <= (100 - percent) * (
                sizes[left] + sizes[right]
            )
            if is_candidate.any():
                labels = component_labels(
                    len(labels), labels[left[is_candidate]], labels[right[is_candidate]]
                )[labels]
    return labels


def _fold_bitmaps(bitmaps: RaggedArray, indices: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold the selected bitmaps to ``width`` words and return them as the rows of a matrix."""
    widths = bitmaps.sizes[indices]
    folded = np.empty((len(indices), width), dtype=np.int64)
    for source_width in np.unique(widths):
        words = bitmaps.values[
            bitmaps.bounds[indices[widths == source_width], None]
            + np.arange(source_width)
        ]
        folded[widths == source_width] = np.bitwise_xor.reduce(
            words.reshape(-1, source_width // width, width), axis=1
        )
    return folded.view(np.uint64)
