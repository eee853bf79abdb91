"""Decompose polygon interiors into trapezoids with vertical sides using a plane sweep.

A vertical boundary through every vertex and edge intersection divides a shape into slabs in which
edges are ordered by y. Winding numbers accumulated from the bottom of a slab identify the interior
gaps, so spikes, self-intersections and overlapping parts need no separate repair.

In a highly concave shape, one boundary could cut thousands of edges. Such boundaries stop at the
nearest split gap (an exterior gap between edges), and winding numbers are propagated across it.
This allows a sweep to be partitioned into independent tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from hedgerow.kernels.arrays import (
    split_by_weight,
    expand_runs,
    dense_rank_by_group,
    argsort_by_group,
    run_start_mask,
)
from hedgerow.kernels.shapes import TOLERANCE, Shapes

# Number of edge fragments sorted per batch. Bounds memory usage regardless of shape size.
PIECES_PER_STEP = 1 << 15
# Number of edges a slab boundary may cut before it is split at gaps. Affects performance only, not the result.
EDGES_PER_WALL = 48
# Maximum number of rings whose winding numbers are propagated across a split gap. Gaps inside more are not used.
RINGS_PER_SPLIT_GAP = 16
# Contact tolerance when searching for split gaps; well above the rounding error of the sweep.
_SPLIT_GAP_MARGIN = 16 * TOLERANCE


class Edges(NamedTuple):
    """Non-vertical edges, each oriented from left to right."""

    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    slope: np.ndarray
    step: np.ndarray
    """Change in the ring's winding number from below the edge to above it."""
    ring: np.ndarray
    role: np.ndarray
    polygon: np.ndarray
    cuts: np.ndarray
    """Whether the edge belongs to the clip shape rather than the subject shape."""

    def take(self, indices: np.ndarray) -> Edges:
        return Edges(*(field[indices] for field in self))

    def height(self, edge: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Interpolate y at x; exact at both endpoints and at whole-metre points on whole-metre edges."""
        x0 = self.x0[edge]
        y0 = self.y0[edge]
        x1 = self.x1[edge]
        y1 = self.y1[edge]
        return np.where(x == x1, y1, y0 + (x - x0) * (y1 - y0) / (x1 - x0))

    def crossing_x(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the x coordinate at which the lines through two edges intersect."""
        ax = self.x1[a] - self.x0[a]
        ay = self.y1[a] - self.y0[a]
        bx = self.x1[b] - self.x0[b]
        by = self.y1[b] - self.y0[b]
        offset_cross = (self.x0[b] - self.x0[a]) * by - (self.y0[b] - self.y0[a]) * bx
        return self.x0[a] + ax * offset_cross / (ax * by - ay * bx)


class Trapezoids(NamedTuple):
    """Disjoint interior trapezoids. Fields ending in 0 describe the left side, and those ending in 1 the right."""

    owner: np.ndarray
    polygon: np.ndarray
    """The source polygon of the lower edge (``floor``). Trapezoids are ordered by their lower edge."""
    x0: np.ndarray
    x1: np.ndarray
    floor0: np.ndarray
    floor1: np.ndarray
    roof0: np.ndarray
    roof1: np.ndarray
    floor_slope: np.ndarray
    roof_slope: np.ndarray

    def corners(self) -> tuple[np.ndarray, ...]:
        return self.x0, self.x1, self.floor0, self.floor1, self.roof0, self.roof1

    def areas(self) -> np.ndarray:
        return (
            (self.x1 - self.x0)
            * ((self.roof0 - self.floor0) + (self.roof1 - self.floor1))
            / 2
        )


class _EdgeFragments(NamedTuple):
    """Edges split at slab boundaries, ordered by edge and then x."""

    edge: np.ndarray
    slab: np.ndarray
    x0: np.ndarray
    x1: np.ndarray


class Spans(NamedTuple):
    """Interior regions between two edges. A side is pinned where another edge touches its lower or upper edge."""

    floor: np.ndarray
    roof: np.ndarray
    x0: np.ndarray
    x1: np.ndarray
    pinned0: np.ndarray
    pinned1: np.ndarray


class Tile(NamedTuple):
    """A sweep, or a self-contained partition of one: edge segments running from a left to a right slab boundary."""

    edges: Edges
    numbers: np.ndarray
    """Each edge's index in the full sweep."""
    edge: np.ndarray
    west: np.ndarray
    east: np.ndarray
    wall_x: np.ndarray
    upright_wall: np.ndarray
    upright_y: np.ndarray
    """Start and end y coordinates of the vertical edges, each of which lies on a slab boundary."""
    sense: int
    """Clip mode: 1 for intersection with the clip shape, -1 for difference, and 0 for no clipping."""

    def depths(self) -> np.ndarray:
        """Count the segments crossing the slab to the right of each boundary."""
        return _depths(self.west, self.east, len(self.wall_x))

    def bands(self, target_segments: int) -> Iterator[Tile]:
        """Yield vertical bands in which about ``target_segments`` segments start (or as many as enter, to cut few)."""
        weights = np.bincount(self.west, minlength=len(self.wall_x)) / np.maximum(
            self.depths(), target_segments
        )
        return self._between(
            split_by_weight(np.diff(np.cumsum(weights).astype(np.int64), prepend=0), 1)
        )

    def parted(self) -> Tile:
        """Return an equivalent tile with slab boundaries split at gaps, repeating while that halves the cost."""
        tile, previous_cost = self, np.inf
        while (depth := tile.depths()).max(
            initial=0
        ) > EDGES_PER_WALL and 2 * depth.sum() < previous_cost:
            tile = _split_tile_at_gaps(tile)
            previous_cost = depth.sum()
        return tile

    def divided(self, pieces: int) -> Iterator[Tile]:
        """Partition into tiles that each have about ``pieces`` edge fragments to sort."""
        return self._between(split_by_weight(self.depths(), pieces))

    def spans(self) -> Spans:
        span_batches = []
        for fragments in _split_edges_at_slabs(
            self.edge, self.west, self.east, self.wall_x
        ):
            pending = [fragments]
            while pending:
                spans, unresolved = _sweep(pending.pop(), self.edges, self.sense)
                span_batches.append(_merge_adjacent_spans(spans))
                pending.extend(unresolved)
        spans = _combine_span_batches(span_batches)
        return spans._replace(
            floor=self.numbers[spans.floor], roof=self.numbers[spans.roof]
        )

    def _between(self, slab_ranges: Iterable[tuple[int, int]]) -> Iterator[Tile]:
        for low, high, active in _group_by_slab_range(
            self.west, self.east, slab_ranges
        ):
            used_edges, edge = np.unique(self.edge[active], return_inverse=True)
            bounds = (
                *(np.clip([self.west[active], self.east[active]], low, high) - low),
                self.wall_x[low : high + 1],
            )
            in_range = np.flatnonzero(
                (low <= self.upright_wall) & (self.upright_wall <= high)
            )
            verticals = self.upright_wall[in_range] - low, self.upright_y[:, in_range]
            yield Tile(
                self.edges.take(used_edges),
                self.numbers[used_edges],
                edge,
                *bounds,
                *verticals,
                self.sense,
            )


class PlaneSweep:
    """Computes each shape's interior, optionally clipped to ``within`` or else ``outside`` the same-index shape."""

    def __init__(
        self,
        shapes: Shapes,
        within: Shapes | None = None,
        outside: Shapes | None = None,
    ):
        self._owners = len(shapes)
        self._sense = (within is not None) - (outside is not None)
        self._shapes = (
            shapes + (outside if within is None else within) if self._sense else shapes
        )
        self._edges, self._west, self._east = _edges(self._shapes, self._owners)

    def tile(self) -> Tile:
        shapes = self._shapes
        boundary, boundary_vertex = dense_rank_by_group(
            shapes.ring_shape[shapes.vertex_ring] % self._owners, shapes.x
        )
        vertical = np.flatnonzero(shapes.x[shapes.next_vertex] == shapes.x)
        edge_ids = np.arange(len(self._west))
        verticals = (
            boundary[vertical],
            shapes.y[[vertical, shapes.next_vertex[vertical]]],
        )
        bounds = boundary[self._west], boundary[self._east], shapes.x[boundary_vertex]
        return Tile(self._edges, edge_ids, edge_ids, *bounds, *verticals, self._sense)

    def trapezoids(self, spans: Iterable[Spans] | None = None) -> Trapezoids:
        """Build trapezoids from the ``spans`` of all tiles, in any order. If omitted, run the sweep locally."""
        lower, upper, x0, x1, _, _ = (
            self.tile().parted().spans()
            if spans is None
            else _combine_span_batches(spans)
        )
        edges = self._edges
        corners = [edges.height(edge, x) for edge in (lower, upper) for x in (x0, x1)]
        owner = self._shapes.ring_shape[edges.ring[lower]] % self._owners
        return Trapezoids(
            owner,
            edges.polygon[lower],
            x0,
            x1,
            *corners,
            edges.slope[lower],
            edges.slope[upper],
        )


def trapezoids(shapes: Shapes, within: Shapes | None = None) -> Trapezoids:
    """Decompose each shape into trapezoids, optionally clipped to the ``within`` shape at the same index."""
    return PlaneSweep(shapes, within).trapezoids()


def _edges(shapes: Shapes, num_owners: int) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Return the edges that can bound the interior, with their left and right vertex indices."""
    x, y = shapes.x, shapes.y
    direction = np.sign(x[shapes.next_vertex] - x)
    step = (direction * np.sign(shapes.ring_areas())[shapes.vertex_ring]).astype(
        np.int8
    )
    start = np.flatnonzero(step)
    end = shapes.next_vertex[start]
    ring = shapes.vertex_ring[start]
    is_rightward = direction[start] > 0
    west = np.where(is_rightward, start, end)
    east = np.where(is_rightward, end, start)
    slope = (y[east] - y[west]) / (x[east] - x[west])
    ring_fields = (
        ring,
        shapes.ring_role[ring],
        shapes.ring_polygon[ring],
        shapes.ring_shape[ring] >= num_owners,
    )
    return (
        Edges(x[west], y[west], x[east], y[east], slope, step[start], *ring_fields),
        west,
        east,
    )


def _split_tile_at_gaps(tile: Tile) -> Tile:
    """Split a tile at exterior gaps into sections that each have their own slab boundaries.

    Dense slabs are grouped into strips narrow enough that many edges span their full width. A split
    gap is an exterior gap between two spanning edges that no other edge touches. A section depends
    on the others only through each ring's winding number at the split gaps on either side. These are
    cumulative sums up the strip, passed in as horizontal sentinel edges below and above all others.
    """
    edges, _, edge, west, east, boundary_x, boundary, (from_y, to_y), sense = tile
    depth = tile.depths()
    is_dense = depth > EDGES_PER_WALL
    churn = np.cumsum(
        is_dense
        * np.bincount(np.append(west, east), minlength=len(boundary_x))
        / np.maximum(depth, 1)
    )
    is_strip_start = run_start_mask(is_dense, churn.astype(np.int64))
    strip_at = np.cumsum(is_strip_start) - 1
    strip_bounds = np.append(np.flatnonzero(is_strip_start), len(boundary_x))

    segment, offset = expand_runs(strip_at[east - 1] - strip_at[west] + 1)
    edge = edge[segment]
    strip = strip_at[west[segment]] + offset
    west = np.maximum(west[segment], strip_bounds[strip])
    east = np.minimum(east[segment], strip_bounds[strip + 1])
    y0 = edges.height(edge, boundary_x[west])
    y1 = edges.height(edge, boundary_x[east])
    spans_strip = (west == strip_bounds[strip]) & (east == strip_bounds[strip + 1])
    spanning = np.flatnonzero(spans_strip)
    partial = np.flatnonzero(~spans_strip)
    spanning = spanning[argsort_by_group(strip[spanning], (y0 + y1)[spanning])]
    gaps = _StripGaps(
        edges,
        edge[spanning],
        np.searchsorted(strip[spanning], np.arange(len(strip_bounds))),
    )

    # Assign each segment to the gap below it, or to the lowest gap it touches.
    gap = np.empty_like(edge)
    gap[spanning] = np.arange(len(spanning)) + strip[spanning]
    gap[partial], gap_end = gaps.reached(
        strip[partial],
        boundary_x[west[partial]],
        y0[partial],
        boundary_x[east[partial]],
        y1[partial],
    )
    vertical_gap, vertical_end = gaps.reached(
        strip_at[boundary], boundary_x[boundary], from_y, boundary_x[boundary], to_y
    )
    entering = np.flatnonzero(west == strip_bounds[strip])
    entering = entering[np.argsort(gap[entering])]
    interior = np.flatnonzero(
        _is_interior_above(edges.step[edge[entering]], edges, edge[entering], sense)
    )
    interior_gaps = gap[entering[interior]] + 1, gap[entering[interior + 1]] + 1
    entering = entering[np.argsort(edges.ring[edge[entering]], kind="stable")]
    nonzero = np.flatnonzero(winding := np.cumsum(edges.step[edge[entering]]))
    enclosed_gaps = gap[entering[nonzero]] + 1, gap[entering[nonzero + 1]] + 1

    blocked = ((gap[partial], gap_end), (vertical_gap, vertical_end), interior_gaps)
    num_gaps = len(spanning) + len(strip_bounds)
    is_split = _depths(*map(np.concatenate, zip(*blocked)), num_gaps) == 0
    is_split &= _depths(*enclosed_gaps, num_gaps) <= RINGS_PER_SPLIT_GAP
    for y in y0, y1:
        rank, _ = dense_rank_by_group(strip[spanning], y[spanning], _SPLIT_GAP_MARGIN)
        is_split[gap[spanning[1:]]] &= (
            np.maximum.accumulate(rank)[:-1]
            < np.minimum.accumulate(rank[::-1])[::-1][1:]
        )
    # The lowest gap of each strip always starts a new section.
    is_split[gaps.bounds + np.arange(len(strip_bounds))] = True

    split_gaps = np.flatnonzero(is_split)
    first, end = np.searchsorted(split_gaps, enclosed_gaps)
    run, offset = expand_runs(end - first)
    split_gap = split_gaps[first[run] + offset]
    carry = winding[nonzero[run]]
    template = np.tile(entering[nonzero[run]], 2)
    y = np.repeat(
        [min(y0.min(), y1.min()) - 1, max(y0.max(), y1.max()) + 1], len(split_gap)
    )
    sentinels = edges.take(edge[template])._replace(
        y0=y, y1=y, slope=np.zeros(len(y)), step=np.append(carry, -carry)
    )
    edge_ids = np.append(tile.numbers, np.full(len(y), -1))
    edge = np.append(edge, len(tile.numbers) + np.arange(len(y)))
    gap = np.concatenate([gap, split_gap, split_gap - 1])

    endpoints = np.concatenate(
        [
            west,
            strip_bounds[strip[template]],
            east,
            strip_bounds[strip[template] + 1],
            boundary,
        ]
    )
    new_boundary, source = dense_rank_by_group(
        np.cumsum(is_split)[np.concatenate([gap, gap, vertical_gap])], endpoints
    )
    west, east, boundary = np.split(new_boundary, [len(edge), 2 * len(edge)])
    edges = Edges(*map(np.append, edges, sentinels))
    return Tile(
        edges,
        edge_ids,
        edge,
        west,
        east,
        boundary_x[endpoints[source]],
        boundary,
        tile.upright_y,
        sense,
    )


class _StripGaps(NamedTuple):
    """Gaps below, between and above the edges spanning each strip, indexed bottom to top, strip by strip."""

    edges: Edges
    through: np.ndarray
    bounds: np.ndarray
    """Strip ``i`` contains the edges ``through[bounds[i]:bounds[i + 1]]``, ordered bottom to top."""

    def reached(self, strip, x0, y0, x1, y1) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of gaps that each segment lies in or touches."""
        lowest = np.minimum(
            self._at(strip, x0, y0 - _SPLIT_GAP_MARGIN),
            self._at(strip, x1, y1 - _SPLIT_GAP_MARGIN),
        )
        highest = np.maximum(
            self._at(strip, x0, y0 + _SPLIT_GAP_MARGIN),
            self._at(strip, x1, y1 + _SPLIT_GAP_MARGIN),
        )
        return lowest, highest + 1

    def _at(self, strip: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        low = self.bounds[strip]
        high = self.bounds[strip + 1]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_above = y[active] > self.edges.height(self.through[middle], x[active])
            low[active[is_above]], high[active[~is_above]] = (
                middle[is_above] + 1,
                middle[~is_above],
            )
        return low + strip


def _depths(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open ranges that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )


def _group_by_slab_range(
    west: np.ndarray, east: np.ndarray, slab_ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple]:
    """Yield ``(low, high, segment_indices)`` for each consecutive slab range that any segment crosses."""
    order = np.argsort(west)
    sorted_starts, active = west[order], order[:0]
    for low, high in slab_ranges:
        starting = order[slice(*np.searchsorted(sorted_starts, [low, high]))]
        if len(active := np.sort(np.append(active[east[active] > low], starting))):
            yield low, high, active


def _split_edges_at_slabs(
    edge: np.ndarray, west: np.ndarray, east: np.ndarray, boundary_x: np.ndarray
) -> Iterator[_EdgeFragments]:
    """Split edges at every slab boundary between their endpoints, in bounded batches of slabs."""
    for low, high, active in _group_by_slab_range(
        west,
        east,
        split_by_weight(_depths(west, east, len(boundary_x)), PIECES_PER_STEP),
    ):
        first_slab = np.maximum(west[active], low)
        run, offset = expand_runs(np.minimum(east[active], high) - first_slab)
        slab = first_slab[run] + offset
        if len(slab):
            yield _EdgeFragments(
                edge[active][run], slab - low, boundary_x[slab], boundary_x[slab + 1]
            )


def _sweep(
    pieces: _EdgeFragments, edges: Edges, sense: int
) -> tuple[Spans, Iterator[_EdgeFragments]]:
    """Return the interior spans of slabs without edge crossings, and the other slabs split at their crossings."""
    slope = edges.slope[pieces.edge]
    y0 = edges.y0[pieces.edge] + (pieces.x0 - edges.x0[pieces.edge]) * slope
    y1 = y0 + (pieces.x1 - pieces.x0) * slope
    order = argsort_by_group(pieces.slab, y0 + y1)
    edge, slab, y0, y1 = pieces.edge[order], pieces.slab[order], y0[order], y1[order]
    same_slab = slab[1:] == slab[:-1]
    gap0 = np.diff(y0)
    gap1 = np.diff(y1)

    inversions = np.flatnonzero(same_slab & (np.minimum(gap0, gap1) < -TOLERANCE))
    split_x = edges.crossing_x(edge[inversions], edge[inversions + 1])
    in_slab = (pieces.x0[order[inversions]] < split_x) & (
        split_x < pieces.x1[order[inversions]]
    )
    split_slab = slab[inversions[in_slab]]
    has_crossing = np.bincount(split_slab, minlength=slab[-1] + 1) > 0
    to_split = np.flatnonzero(has_crossing[pieces.slab])
    remaining = _subdivide_slabs(
        _EdgeFragments(*(field[to_split] for field in pieces)),
        split_slab,
        split_x[in_slab],
    )

    # Treat coincident edges as one, so spikes and shared borders do not appear in the output.
    is_interior = _is_interior_above(
        np.where(has_crossing[slab], 0, edges.step[edge]), edges, edge, sense
    )
    topmost = np.flatnonzero(
        np.append(~same_slab | (np.maximum(gap0, gap1) > TOLERANCE), True)
    )
    border = topmost[np.diff(is_interior[topmost], prepend=False)]

    by_edge = np.argsort(order[border[0::2]])
    lower = order[border[0::2]][by_edge]
    upper = order[border[1::2]][by_edge]
    pinned = [
        _touches_adjacent_span(slab[border], y[border])[by_edge] for y in (y0, y1)
    ]
    return (
        Spans(
            pieces.edge[lower],
            pieces.edge[upper],
            pieces.x0[lower],
            pieces.x1[lower],
            *pinned,
        ),
        remaining,
    )


def _is_interior_above(
    step: np.ndarray, edges: Edges, edge: np.ndarray, sense: int
) -> np.ndarray:
    """Test whether the region above each fragment is interior: fill rings by winding, subtract holes, union polygons.

    Rings are closed, so every cumulative sum returns to zero at the top of a slab.
    """

    def compute_transitions(steps: np.ndarray, group: np.ndarray) -> np.ndarray:
        order = np.argsort(group, kind="stable")
        transitions = np.empty(len(steps), dtype=np.int8)
        transitions[order] = np.diff(
            (np.cumsum(steps[order]) > 0).view(np.int8), prepend=np.int8(0)
        )
        return transitions

    step = compute_transitions(step, edges.ring[edge])
    step = compute_transitions(step * edges.role[edge], edges.polygon[edge])
    if sense:
        step = compute_transitions(step, edges.cuts[edge]) * np.where(
            edges.cuts[edge], sense, 1
        )
    return np.cumsum(step) > max(sense, 0)


def _touches_adjacent_span(slab: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Flag spans that touch the span below or above, given alternating lower and upper y at a slab boundary."""
    touches = np.zeros(len(y) // 2 + 1, dtype=bool)
    touches[1:-1] = (slab[2::2] == slab[1:-1:2]) & (y[2::2] - y[1:-1:2] <= TOLERANCE)
    return touches[:-1] | touches[1:]


def _subdivide_slabs(
    pieces: _EdgeFragments, split_slab: np.ndarray, split_x: np.ndarray
) -> Iterator[_EdgeFragments]:
    """Subdivide slabs at additional x coordinates."""
    x = np.concatenate([pieces.x0, pieces.x1, split_x])
    boundary, source = dense_rank_by_group(
        np.concatenate([pieces.slab, pieces.slab, split_slab]), x
    )
    west, east, _ = np.split(boundary, [len(pieces.edge), 2 * len(pieces.edge)])
    return _split_edges_at_slabs(pieces.edge, west, east, x[source])


def _combine_span_batches(batches: Iterable[Spans]) -> Spans:
    empty = [
        np.empty(0, dtype=dtype)
        for dtype in (np.int64, np.int64, float, float, bool, bool)
    ]
    spans = Spans(*map(np.concatenate, zip(empty, *batches)))
    order = argsort_by_group(spans.floor, spans.x0)
    return _merge_adjacent_spans(Spans(*(field[order] for field in spans)))


def _merge_adjacent_spans(spans: Spans) -> Spans:
    """Merge consecutive spans between the same two edges, leaving about one span per vertex."""
    first = run_start_mask(spans.floor, spans.roof)
    first[1:] |= (
        (spans.x0[1:] != spans.x1[:-1]) | spans.pinned0[1:] | spans.pinned1[:-1]
    )
    first, last = np.flatnonzero(first), np.flatnonzero(np.roll(first, -1))
    lower, upper, x0, x1, pinned0, pinned1 = spans
    return Spans(
        lower[first], upper[first], x0[first], x1[last], pinned0[first], pinned1[last]
    )
