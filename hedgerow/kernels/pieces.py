"""Stored trapezoids (pieces): bounding-box intersection search and closed-form measures of candidate pairs.

A boundary segment is stored as a degenerate trapezoid whose bottom (floor) and top (roof) edges coincide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hedgerow.kernels.arrays import split_by_weight, expand_runs
from hedgerow.kernels.shapes import TOLERANCE

CORNER_FIELDS = ("x0", "x1", "floor0", "floor1", "roof0", "roof1")
# ``owns0`` and ``owns1`` flag whether points on the west and east edges count as inside this piece.
PIECE_DTYPE = np.dtype(
    [*((name, "<f8") for name in CORNER_FIELDS), ("owns0", "?"), ("owns1", "?")],
    align=True,
)

# Candidate pairs evaluated per batch. This bounds memory use regardless of box density.
PAIRS_PER_BATCH = 1 << 15
# Ratio of band height to mean box height, and the maximum number of bands per tile.
BAND_HEIGHT_RATIO = 2.5
MAX_BANDS = 1024
_EPSILON = 1e-300


def pieces_from_columns(*columns: np.ndarray) -> np.ndarray:
    """Build pieces from columns holding the leading fields of ``PIECE_DTYPE``, in order."""
    pieces = np.zeros(len(columns[0]), PIECE_DTYPE)
    for name, column in zip(PIECE_DTYPE.names, columns):
        pieces[name] = column
    return pieces


def boxes(pieces: np.ndarray) -> np.ndarray:
    """Return the bounding boxes as rows of xmin, ymin, xmax and ymax."""
    return np.array(
        [
            pieces["x0"],
            np.minimum(pieces["floor0"], pieces["floor1"]),
            pieces["x1"],
            np.maximum(pieces["roof0"], pieces["roof1"]),
        ]
    )


def corners(pieces: np.ndarray) -> list[np.ndarray]:
    """Return flat x and y arrays of each piece's four corners, in anticlockwise order."""
    names = ("x0", "x1", "x1", "x0"), ("floor0", "floor1", "roof1", "roof0")
    return [np.column_stack([pieces[name] for name in axis]).ravel() for axis in names]


class BandIntervals(NamedTuple):
    """Bounding boxes mapped to intervals by ``BandIndex``, sorted by ``start``."""

    box: np.ndarray
    start: np.ndarray
    end: np.ndarray
    south: np.ndarray
    north: np.ndarray
    is_lowest: np.ndarray
    """Whether the interval is in the lowest band that its box spans."""


class BandIndex:
    """Spatial index of horizontal bands, sized to the ``fitted`` boxes and concatenated along one axis.

    A box maps to one interval in each band it spans, so intersecting boxes can be found by binary
    search. With ``open_sides``, boxes that only share a vertical edge may be omitted.
    """

    def __init__(self, fitted: np.ndarray, open_sides: bool = False):
        self.low = fitted[:2].min(axis=1)
        self.high = fitted[2:].max(axis=1)
        self.width, height = self.high - self.low + TOLERANCE
        self.band_height = max(
            BAND_HEIGHT_RATIO * (fitted[3] - fitted[1]).mean(), height / MAX_BANDS
        )
        self.open_sides = open_sides

    def lay_out(
        self, bboxes: np.ndarray, mask: np.ndarray | bool = True
    ) -> BandIntervals:
        """Map the boxes selected by ``mask`` to band intervals, clipped to the extent of the index."""
        low, high = self.low[:, None], self.high[:, None]
        box_idx = np.flatnonzero(
            mask & ((bboxes[:2] <= high) & (bboxes[2:] >= low)).all(axis=0)
        )
        bboxes = bboxes.take(box_idx, axis=1)
        (west, south), (east, north) = (
            np.maximum(bboxes[:2], low) - low,
            np.minimum(bboxes[2:], high) - low,
        )
        min_band, max_band = (
            (side / self.band_height).astype(np.int64) for side in (south, north)
        )
        row, offset = expand_runs(max_band - min_band + 1)
        shift = (min_band[row] + offset) * (2 * self.width)
        start = west[row] + shift
        order = np.argsort(start)
        row = row[order]
        end = east[row] + shift[order]
        end = np.nextafter(end, -np.inf) if self.open_sides else end
        return BandIntervals(
            box_idx[row],
            start[order],
            end,
            bboxes[1][row],
            bboxes[3][row],
            offset[order] == 0,
        )


def meeting(
    a: BandIntervals, b: BandIntervals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of intersecting boxes from ``a`` and ``b`` exactly once, in bounded batches.

    Two intervals overlap when one starts within the other.
    """
    yield from _pairs_starting_within(a, b, "left")
    yield from (pair[::-1] for pair in _pairs_starting_within(b, a, "right"))


def _pairs_starting_within(
    outer: BandIntervals, inner: BandIntervals, search_side: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    first = np.searchsorted(inner.start, outer.start, search_side)
    counts = np.maximum(np.searchsorted(inner.start, outer.end, "right") - first, 0)
    for batch_start, batch_end in split_by_weight(counts, PAIRS_PER_BATCH):
        i, offset = expand_runs(counts[batch_start:batch_end])
        i += batch_start
        j = first[i] + offset
        is_first_shared_band = outer.is_lowest[i] | inner.is_lowest[j]
        matches = np.flatnonzero(
            is_first_shared_band
            & (outer.south[i] <= inner.north[j])
            & (inner.south[j] <= outer.north[i])
        )
        if len(matches):
            yield outer.box[i[matches]], inner.box[j[matches]]


def _y_bounds_at(pieces: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate the y coordinates of the bottom and top edges at ``x``."""
    t = (x - pieces["x0"]) / np.maximum(pieces["x1"] - pieces["x0"], _EPSILON)
    return (
        pieces["floor0"] + (pieces["floor1"] - pieces["floor0"]) * t,
        pieces["roof0"] + (pieces["roof1"] - pieces["roof0"]) * t,
    )


def _x_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.maximum(a["x0"], b["x0"]), np.minimum(a["x1"], b["x1"])])


def area_and_moments(pieces: np.ndarray) -> list[np.ndarray]:
    """Return each piece's area and first moments (area times centroid x, and area times centroid y)."""
    west_area, east_area = (
        (pieces["x1"] - pieces["x0"])
        * (pieces[f"roof{side}"] - pieces[f"floor{side}"])
        / 2
        for side in "01"
    )
    moment_x = west_area * (2 * pieces["x0"] + pieces["x1"]) + east_area * (
        pieces["x0"] + 2 * pieces["x1"]
    )
    moment_y = west_area * (
        pieces["floor0"] + pieces["roof0"] + pieces["floor1"]
    ) + east_area * (pieces["roof0"] + pieces["floor1"] + pieces["roof1"])
    return [west_area + east_area, moment_x / 3, moment_y / 3]


def holds(pieces: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return whether each piece contains its point. A point matches at most one piece per shape."""
    bottom, top = _y_bounds_at(pieces, x)
    inside_west = np.where(pieces["owns0"], x >= pieces["x0"], x > pieces["x0"])
    inside_east = np.where(pieces["owns1"], x <= pieces["x1"], x < pieces["x1"])
    return inside_west & inside_east & (y - bottom > TOLERANCE) & (top - y > TOLERANCE)


def distance_from_chord(
    px: np.ndarray, py: np.ndarray, cx: np.ndarray, cy: np.ndarray
) -> np.ndarray:
    """Return the distance from points (px, py) to segments running from the origin to (cx, cy)."""
    t = np.clip((px * cx + py * cy) / np.maximum(cx * cx + cy * cy, _EPSILON), 0, 1)
    return np.sqrt((px - t * cx) ** 2 + (py - t * cy) ** 2)


def distance(pieces: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the shortest distance from each point to its piece, or 0 if the point is inside."""
    xs = np.array(
        [pieces["x0"], pieces["x1"], pieces["x1"], pieces["x0"], pieces["x0"]]
    )
    ys = np.array(
        [
            pieces["floor0"],
            pieces["floor1"],
            pieces["roof1"],
            pieces["roof0"],
            pieces["floor0"],
        ]
    )
    edge_distance = distance_from_chord(
        x - xs[:-1], y - ys[:-1], np.diff(xs, axis=0), np.diff(ys, axis=0)
    ).min(axis=0)
    bottom, top = _y_bounds_at(pieces, np.clip(x, pieces["x0"], pieces["x1"]))
    return np.where(
        (pieces["x0"] <= x) & (x <= pieces["x1"]) & (bottom <= y) & (y <= top),
        0,
        edge_distance,
    )


def touch(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether pieces with overlapping x ranges intersect, i.e. neither lies entirely above the other."""
    x_range = _x_overlap(a, b)
    (a_bottom, a_top), (b_bottom, b_top) = _y_bounds_at(a, x_range), _y_bounds_at(
        b, x_range
    )
    return ((a_bottom - b_top).min(axis=0) <= TOLERANCE) & (
        (b_bottom - a_top).min(axis=0) <= TOLERANCE
    )


def shared_area(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the intersection area of pairs of pieces with overlapping x ranges.

    The overlap of two vertical intervals is half of ``|a_top - b_bottom| + |b_top - a_bottom| -
    |a_top - b_top| - |a_bottom - b_bottom|``, and the mean of each term over the x range has a closed form.
    """

    def mean_abs(diffs: np.ndarray) -> np.ndarray:
        abs_sum = np.abs(diffs[0]) + np.abs(diffs[1])
        return abs_sum / 2 + np.minimum(diffs[0] * diffs[1], 0) / np.maximum(
            abs_sum, _EPSILON
        )

    x_range = _x_overlap(a, b)
    (a_bottom, a_top), (b_bottom, b_top) = _y_bounds_at(a, x_range), _y_bounds_at(
        b, x_range
    )
    cross_terms = mean_abs(a_top - b_bottom) + mean_abs(b_top - a_bottom)
    return (
        (x_range[1] - x_range[0])
        * (cross_terms - mean_abs(a_top - b_top) - mean_abs(a_bottom - b_bottom))
        / 2
    )


def shared_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the collinear overlap between pairs of boundary segments."""
    a, b = (
        np.array([piece["x0"], piece["floor0"], piece["x1"], piece["floor1"]])
        for piece in (a, b)
    )
    a_length, b_length = (
        np.sqrt((seg[2] - seg[0]) ** 2 + (seg[3] - seg[1]) ** 2) for seg in (a, b)
    )
    # Project the shorter segment onto the longer one, whose direction is more accurate.
    longer = np.where(a_length >= b_length, a, b)
    shorter = np.where(a_length >= b_length, b, a)
    length = np.maximum(a_length, b_length)
    (ux, uy), x, y = (
        (longer[2:] - longer[:2]) / length,
        shorter[0::2] - longer[0],
        shorter[1::2] - longer[1],
    )
    start, end = np.clip(x * ux + y * uy, 0, length)
    overlap = np.abs(end - start)
    return np.where(
        (np.abs(y * ux - x * uy).max(axis=0) <= TOLERANCE) & (overlap > TOLERANCE),
        overlap,
        0,
    )
