"""Index arithmetic for ragged arrays."""

from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any key."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def argsort_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by group, then value. Two plain sorts are several times faster than ``lexsort``."""
    value_order = np.argsort(values)
    packed = (groups[value_order].astype(np.int64) << 32) | np.arange(len(values))
    packed.sort()
    return value_order[packed & 0xFFFFFFFF]


def dense_rank_by_group(
    groups: np.ndarray, values: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank (group, value) pairs in ascending order, treating values within ``tolerance`` as equal.

    Returns each element's rank and, for each rank, the index of a representative element.
    """
    order = argsort_by_group(groups, values)
    is_new_rank = run_start_mask(groups[order])
    is_new_rank[1:] |= np.diff(values[order]) > tolerance
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks, order[is_new_rank]


def reduce_by_key(
    ufunc: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and each key's values reduced with ``ufunc``."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], ufunc.reduceat(values[order], starts)


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[tuple[int, int]]:
    """Split a sequence into contiguous index ranges, each with a total weight of about ``target_weight``."""
    cumulative_weights = sizes_to_offsets(weights)
    split_points = np.searchsorted(
        cumulative_weights, np.arange(0, cumulative_weights[-1] + 1, target_weight)
    ).tolist()
    return list(pairwise(sorted({*split_points, len(weights)})))


def component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given undirected edges ``src[i]``-``dst[i]``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels
