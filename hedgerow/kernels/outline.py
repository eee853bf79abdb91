"""Reassemble trapezoids: find their shared edges, trace their boundary and build valid polygons."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hedgerow.kernels.arrays import (
    component_labels,
    expand_runs,
    dense_rank_by_group,
    run_start_mask,
)
from hedgerow.kernels.shapes import TOLERANCE, Shapes
from hedgerow.kernels.sweep import Trapezoids, trapezoids


class BoundarySegments(NamedTuple):
    """Directed boundary segments between nodes, oriented with the interior on their left."""

    tail: np.ndarray
    head: np.ndarray
    heading: np.ndarray
    piece: np.ndarray
    """Index of the trapezoid whose bottom or top edge this is, or -1 for a vertical segment."""


class BoundaryGraph:
    """Graph of trapezoid corners, numbered bottom to top along each vertical line.

    Vertical interval ``n`` lies directly above node ``n``. An interval with interior on both sides
    is a seam (a shared internal edge); one with interior on only one side is part of the boundary.
    """

    def __init__(self, pieces: Trapezoids):
        self.pieces = pieces
        owner = np.tile(pieces.owner, 2)
        x = np.concatenate([pieces.x0, pieces.x1])
        y = np.concatenate([pieces.floor0, pieces.floor1, pieces.roof0, pieces.roof1])
        node_ids, corner_idx = dense_rank_by_group(
            np.tile(dense_rank_by_group(owner, x)[0], 2), y, TOLERANCE
        )
        self.owner = np.tile(owner, 2)[corner_idx]
        self.x = np.tile(x, 2)[corner_idx]
        self.y = y[corner_idx]
        self.floor0, self.floor1, self.roof0, self.roof1 = np.split(node_ids, 4)
        self.ground_east = np.cumsum(
            self._per_node(self.floor0) - self._per_node(self.roof0)
        )
        self.ground_west = np.cumsum(
            self._per_node(self.floor1) - self._per_node(self.roof1)
        )

    def _per_node(self, nodes: np.ndarray) -> np.ndarray:
        return np.bincount(nodes, minlength=len(self.x))

    def share_out_seams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each seam to one trapezoid, so that a point on it matches exactly once.

        Returns masks of the trapezoids that own their west and east edges, and the indices of the
        unassigned seams, which do not span a full edge of either neighbour.
        """
        unassigned = (self.ground_east > 0) & (self.ground_west > 0)
        owns_edge = []
        for bottom, top in ((self.floor0, self.roof0), (self.floor1, self.roof1)):
            owns_edge.append((top == bottom + 1) & unassigned[bottom])
            unassigned[bottom[owns_edge[-1]]] = False
        return owns_edge[0], owns_edge[1], np.flatnonzero(unassigned)

    def segments(self) -> BoundarySegments:
        """Return the boundary segments, split only at corners and where the boundary touches itself."""
        net_coverage = self.ground_west - self.ground_east
        interval_idx = np.repeat(np.arange(len(net_coverage)), np.abs(net_coverage))
        is_upward = net_coverage[interval_idx] > 0
        tail = np.concatenate([self.floor0, self.roof1, interval_idx + ~is_upward])
        head = np.concatenate([self.floor1, self.roof0, interval_idx + is_upward])
        bottom_angles = np.arctan(self.pieces.floor_slope)
        top_angles = np.arctan(self.pieces.roof_slope) + np.pi
        heading = np.concatenate(
            [bottom_angles, top_angles, np.where(is_upward, 0.5, 1.5) * np.pi]
        )
        piece_idx = np.concatenate(
            [np.tile(np.arange(len(bottom_angles)), 2), np.full(len(interval_idx), -1)]
        )

        segment_idx = np.arange(len(tail))
        successor = self._leaving(tail)[head]
        can_merge = (self._per_node(tail)[head] == 1) & (heading[successor] == heading)
        last = np.where(can_merge, successor, segment_idx)
        while not np.array_equal(next_last := last[last], last):
            last = next_last
        first = np.delete(segment_idx, successor[can_merge])
        return BoundarySegments(
            tail[first], head[last[first]], heading[first], piece_idx[first]
        )

    def _leaving(self, tail: np.ndarray) -> np.ndarray:
        outgoing = np.empty(len(self.x), dtype=np.int64)
        outgoing[tail] = np.arange(len(tail))
        return outgoing

    def polygons(self, num_shapes: int) -> Shapes:
        """Build one valid shape per owner, or null if it has no area. Shells run anticlockwise, holes clockwise."""
        segments = self.segments()
        loops = [loop for loop in self._loops(segments) if len(loop) > 2]
        sizes = np.array([len(loop) for loop in loops], dtype=np.int64)
        segment_idx = np.concatenate([np.empty(0, dtype=np.int64), *loops])
        rings = Shapes.from_rings(
            self.x[segments.tail[segment_idx]],
            self.y[segments.tail[segment_idx]],
            sizes,
        )

        # Each face becomes a polygon whose shell is the ring with the largest signed area.
        face = self._faces()[
            np.maximum.reduceat(segments.piece[segment_idx], rings.ring_starts)
        ]
        owner = self.pieces.owner[face]
        order = np.lexsort([-rings.ring_areas(), face, owner])
        shells = np.flatnonzero(run_start_mask(face[order]))
        ring_idx, offset = expand_runs(sizes[order] + 1)
        vertex_idx = (
            rings.ring_starts[order][ring_idx] + offset % sizes[order][ring_idx]
        )
        part_sizes = np.diff(shells, append=len(order)), np.bincount(
            owner[order][shells], minlength=num_shapes
        )
        return Shapes.nested(
            rings.x[vertex_idx], rings.y[vertex_idx], sizes[order] + 1, *part_sizes
        )

    def _faces(self) -> np.ndarray:
        """Label the connected components of trapezoids joined by seams."""
        neighbours = np.full((2, len(self.x)), -1)
        for side, (bottom, top) in zip(
            neighbours, ((self.floor0, self.roof0), (self.floor1, self.roof1))
        ):
            piece_idx, offset = expand_runs(np.maximum(top - bottom, 0))
            side[bottom[piece_idx] + offset] = piece_idx
        return component_labels(
            len(self.floor0), *neighbours[:, (neighbours >= 0).all(axis=0)]
        )

    def _successors(
        self, segments: BoundarySegments, is_junction: np.ndarray
    ) -> list[int | None]:
        """Return each segment's successor around the same face, taking the sharpest left turn at junctions."""
        tail, head, heading, _ = segments
        successor = self._leaving(tail)[head].tolist()
        outgoing_by_node = defaultdict(list)
        for segment in np.flatnonzero(is_junction[tail]).tolist():
            outgoing_by_node[tail[segment]].append(segment)
        for segment in np.flatnonzero(is_junction[head]).tolist():
            candidates = outgoing_by_node[head[segment]]
            turn_angles = (heading[candidates] - heading[segment] - np.pi) % (2 * np.pi)
            successor[segment] = candidates.pop(turn_angles.argmax())
        return successor

    def _loops(self, segments: BoundarySegments) -> Iterator[list[int]]:
        """Traverse the boundary of each face, yielding a ring whenever a node is revisited."""
        is_junction = self._per_node(segments.tail) > 1
        successor = self._successors(segments, is_junction)
        tail_junction = np.where(is_junction[segments.tail], segments.tail, -1).tolist()
        for segment in np.argsort(segments.tail, kind="stable").tolist():
            if successor[segment] is None:
                continue
            path, visited = [], {}
            while successor[segment] is not None:
                if (junction := tail_junction[segment]) >= 0:
                    start = visited.setdefault(junction, len(path))
                    yield path[start:]
                    del path[start:]
                    while next(reversed(visited)) != junction:
                        visited.popitem()
                path.append(segment)
                successor[segment], segment = None, successor[segment]
            yield path


def valid_shapes(shapes: Shapes, within: Shapes | None = None) -> Shapes:
    """Return valid shapes covering the same area, optionally clipped to ``within``. Empty results are null."""
    return BoundaryGraph(trapezoids(shapes, within)).polygons(len(shapes))


def has_self_intersecting_ring(
    shapes: Shapes, ring_trapezoids: Trapezoids | None = None
) -> np.ndarray:
    """Return whether each shape has a ring that crosses, touches or retraces itself.

    Each ring is checked on its own. One that crosses or retraces itself is longer than the boundary
    of its interior, and one that touches itself visits a node of that boundary twice.
    Pass ``ring_trapezoids`` to reuse an existing decomposition of the rings.
    """
    rings = shapes.rings_alone()
    graph = BoundaryGraph(ring_trapezoids or trapezoids(rings))
    tail, head, _, _ = graph.segments()
    segment_lengths = np.hypot(
        graph.x[head] - graph.x[tail], graph.y[head] - graph.y[tail]
    )
    boundary_lengths = np.bincount(graph.owner[tail], segment_lengths, len(rings))
    is_invalid = ~np.isclose(
        boundary_lengths, rings.ring_lengths(), rtol=1e-11, atol=TOLERANCE
    )
    is_invalid[graph.owner[np.flatnonzero(np.bincount(tail) > 1)]] = True
    return shapes.sum_per_shape(is_invalid) > 0
