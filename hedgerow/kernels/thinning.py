"""Convex hulls (Quickhull) and ring simplification (Douglas-Peucker).

Both algorithms keep the vertex farthest from a chord and repeat on either side of it. The
implementations are vectorized over all chords in a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np

from hedgerow.kernels.arrays import (
    dense_rank_by_group,
    argsort_by_group,
    run_start_mask,
)
from hedgerow.kernels.pieces import distance_from_chord
from hedgerow.kernels.shapes import TOLERANCE, Shapes
from hedgerow.kernels.sweep import Trapezoids

# Computes the distance of points (px, py) from chords running from the origin to (cx, cy).
DistanceFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _signed_chord_distance(px, py, cx, cy):
    return (px * cy - py * cx) / np.maximum(np.hypot(cx, cy), TOLERANCE)


def _chord_distances(
    x, y, keep_mask, candidates, distance_fn: DistanceFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's preceding retained vertex and its distance from the chord starting there."""
    retained = np.flatnonzero(keep_mask)
    next_index = np.searchsorted(retained, candidates)
    a = retained[next_index - 1]
    b = retained[next_index]
    return a, distance_fn(
        x[candidates] - x[a], y[candidates] - y[a], x[b] - x[a], y[b] - y[a]
    )


def _argmax_by_group(
    group: np.ndarray, value: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first argmax of each ``group`` run whose maximum exceeds ``threshold``, and a mask of those runs."""
    starts = run_start_mask(group)
    group_max = np.maximum.reduceat(value, np.flatnonzero(starts))[
        np.cumsum(starts) - 1
    ]
    max_indices = np.flatnonzero(
        (group_max > threshold) & (value >= group_max - TOLERANCE / 10)
    )
    return max_indices[run_start_mask(group[max_indices])], group_max > threshold


def convex_hulls(trapezoids: Trapezoids, num_owners: int) -> Shapes:
    """Return the anticlockwise convex hull of each owner's trapezoids, without collinear vertices."""
    # Build two chains per owner: the lower one from left to right, then the upper one from right to left.
    owner = np.tile(trapezoids.owner, 2)
    x = np.concatenate([trapezoids.x0, trapezoids.x1])
    x_rank, source = dense_rank_by_group(owner, x)
    min_y = np.full(len(source), np.inf)
    max_y = np.full(len(source), -np.inf)
    np.minimum.at(min_y, x_rank, np.concatenate([trapezoids.floor0, trapezoids.floor1]))
    np.maximum.at(max_y, x_rank, np.concatenate([trapezoids.roof0, trapezoids.roof1]))
    chain = np.concatenate([2 * owner[source], 2 * owner[source] + 1])
    order = argsort_by_group(chain, np.concatenate([x[source], -x[source]]))
    chain = chain[order]
    x = np.tile(x[source], 2)[order]
    y = np.concatenate([min_y, max_y])[order]

    keep_mask = run_start_mask(chain) | np.roll(run_start_mask(chain), -1)
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        chord, distance = _chord_distances(
            x, y, keep_mask, candidates, _signed_chord_distance
        )
        keep_mask[candidates[_argmax_by_group(chord, distance, TOLERANCE)[0]]] = True
        candidates = candidates[(distance > TOLERANCE) & ~keep_mask[candidates]]

    # The two chains share an endpoint unless the hull has a vertical side there.
    first = np.flatnonzero(run_start_mask(chain))
    last = np.flatnonzero(np.roll(run_start_mask(chain), -1))
    keep_mask[last] = (
        np.abs(y[last] - y[first.reshape(-1, 2)[:, ::-1].ravel()]) > TOLERANCE
    )
    vertices = np.concatenate([np.flatnonzero(keep_mask), first[0::2]])
    vertices = vertices[np.argsort(chain[vertices] // 2, kind="stable")]
    sizes = np.bincount(chain[vertices] // 2, minlength=num_owners)
    hull_counts = np.sign(sizes)
    return Shapes.nested(
        x[vertices], y[vertices], sizes[sizes > 0], hull_counts[sizes > 0], hull_counts
    )


def simplify(shapes: Shapes, tolerance: float) -> tuple[Shapes, np.ndarray]:
    """Drop vertices within ``tolerance`` of the segment that replaces them.

    Every ring retains at least three distinct vertices if it has that many. Also returns the
    maximum deviation of any dropped vertex for each shape.
    """
    x = shapes.x
    y = shapes.y
    ring = shapes.vertex_ring
    keep_mask = run_start_mask(ring) | np.roll(run_start_mask(ring), -1)
    anchor = shapes.ring_starts.copy()
    distance_product = np.ones(len(x))
    for _ in range(2):
        distance_product *= np.hypot(x - x[anchor[ring]], y - y[anchor[ring]])
        farthest = _argmax_by_group(
            ring, np.where(distance_product > 0, distance_product, -1), 0
        )[0]
        keep_mask[farthest] = True
        anchor[ring[farthest]] = farthest

    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        farthest, needs_split = _argmax_by_group(
            *_chord_distances(x, y, keep_mask, candidates, distance_from_chord),
            tolerance,
        )
        keep_mask[candidates[farthest]] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]

    dropped = np.flatnonzero(~keep_mask)
    max_deviation = np.zeros(len(shapes))
    _, distances = _chord_distances(x, y, keep_mask, dropped, distance_from_chord)
    np.maximum.at(max_deviation, shapes.ring_shape[ring[dropped]], distances)
    ring_sizes = np.bincount(ring[keep_mask], minlength=len(shapes.ring_sizes))
    return (
        replace(shapes, x=x[keep_mask], y=y[keep_mask], ring_sizes=ring_sizes),
        max_deviation,
    )
