"""A batch of polygons as flat coordinate arrays, read from and written to 2D WKB."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from hedgerow.kernels.arrays import expand_runs, sizes_to_offsets

# WKB geometry type codes.
POLYGON = 3
MULTIPOLYGON = 6

# Positions closer than this, in coordinate units, are treated as equal. It is well above float64
# rounding error and below any gap between a point and an edge with integer-metre coordinates, so
# predicates on such data are exact. In degrees it is about a centimetre.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class Shapes:
    """Flat vertex arrays in stored order, with size arrays that group them into rings, polygons and shapes."""

    x: np.ndarray
    y: np.ndarray
    ring_sizes: np.ndarray
    polygon_sizes: np.ndarray
    shape_sizes: np.ndarray
    kinds: np.ndarray
    """WKB geometry type of each shape, or 0 for null."""

    @classmethod
    def from_wkb(cls, values: Iterable[bytes | None]) -> Shapes:
        """Decode polygons and multipolygons of either byte order. Raise ValueError for other geometries."""
        rings = []
        polygon_sizes = []
        shape_sizes = []
        geom_types = []
        for wkb in values:
            geom_type, polygons = (0, []) if wkb is None else _parse_wkb(wkb)
            geom_types.append(geom_type)
            shape_sizes.append(len(polygons))
            for polygon in polygons:
                polygon_sizes.append(len(polygon))
                rings.extend(polygon)
        coords = np.concatenate([np.empty(0), *rings])
        if not np.isfinite(coords).all():
            raise ValueError("geometry has a coordinate that is not a finite number")
        int_columns = (
            [len(ring) // 2 for ring in rings],
            polygon_sizes,
            shape_sizes,
            geom_types,
        )
        return cls(
            coords[0::2].copy(),
            coords[1::2].copy(),
            *(np.array(column, dtype=np.int64) for column in int_columns),
        )

    @classmethod
    def nested(cls, x, y, ring_sizes, polygon_sizes, shape_sizes) -> Shapes:
        """Build shapes, inferring each type (null, polygon or multipolygon) from its polygon count."""
        geom_types = np.select(
            [shape_sizes == 0, shape_sizes == 1], [0, POLYGON], MULTIPOLYGON
        )
        return cls(x, y, ring_sizes, polygon_sizes, shape_sizes, geom_types)

    @classmethod
    def from_rings(cls, x: np.ndarray, y: np.ndarray, ring_sizes: np.ndarray) -> Shapes:
        """Build one shape per ring."""
        ones = np.ones(len(ring_sizes), dtype=np.int64)
        return cls.nested(x, y, ring_sizes, ones, ones)

    def rings_alone(self) -> Shapes:
        return Shapes.from_rings(self.x, self.y, self.ring_sizes)

    def to_wkb(self) -> list[bytes | None]:
        """Encode as little-endian WKB."""
        data = np.column_stack([self.x, self.y]).astype("<f8").tobytes()
        rings = [
            struct.pack("<I", end - start) + data[16 * start : 16 * end]
            for start, end in _spans(self.ring_sizes)
        ]
        polygons = [
            _encode_wkb(POLYGON, rings[start:end])
            for start, end in _spans(self.polygon_sizes)
        ]
        return [
            (
                None
                if not geom_type
                else (
                    polygons[start]
                    if geom_type == POLYGON
                    else _encode_wkb(MULTIPOLYGON, polygons[start:end])
                )
            )
            for geom_type, (start, end) in zip(
                self.kinds.tolist(), _spans(self.shape_sizes)
            )
        ]

    def __len__(self) -> int:
        return len(self.kinds)

    def __add__(self, other: Shapes) -> Shapes:
        return Shapes(
            *(
                np.concatenate([getattr(self, f.name), getattr(other, f.name)])
                for f in fields(self)
            )
        )

    @cached_property
    def ring_starts(self) -> np.ndarray:
        return sizes_to_offsets(self.ring_sizes)[:-1]

    @cached_property
    def vertex_ring(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ring_sizes)), self.ring_sizes)

    @cached_property
    def ring_polygon(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.polygon_sizes)), self.polygon_sizes)

    @cached_property
    def ring_shape(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.shape_sizes)[self.ring_polygon]

    @cached_property
    def ring_role(self) -> np.ndarray:
        """Role of each ring: 1 for a shell, -1 for a hole."""
        return np.where(expand_runs(self.polygon_sizes)[1] == 0, 1, -1)

    @cached_property
    def next_vertex(self) -> np.ndarray:
        """Index of each vertex's successor, wrapping around at the end of each ring."""
        successor = np.arange(1, len(self.x) + 1)
        non_empty = self.ring_sizes > 0
        successor[(self.ring_starts + self.ring_sizes - 1)[non_empty]] = (
            self.ring_starts[non_empty]
        )
        return successor

    def sum_per_ring(self, vertex_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.vertex_ring, vertex_values, len(self.ring_sizes)
        ).astype(float)

    def sum_per_shape(self, ring_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.ring_shape, ring_values, len(self)).astype(float)

    def boxes(self) -> np.ndarray:
        """Return the bounding boxes as rows of xmin, ymin, xmax and ymax, with NaN for shapes without vertices."""
        bboxes = np.full((4, len(self)), np.nan)
        shape_idx = self.ring_shape[self.vertex_ring]
        for bound, ufunc, coords in zip(
            bboxes, (np.fmin, np.fmin, np.fmax, np.fmax), (self.x, self.y) * 2
        ):
            ufunc.at(bound, shape_idx, coords)
        return bboxes

    def ring_lengths(self) -> np.ndarray:
        return self.sum_per_ring(
            np.hypot(
                self.x[self.next_vertex] - self.x, self.y[self.next_vertex] - self.y
            )
        )

    def ring_areas(self) -> np.ndarray:
        """Return the net signed area of each ring, positive for anticlockwise rings."""
        return self.sum_per_ring(self.fan_areas())

    def fan_areas(self) -> np.ndarray:
        """Return the signed area of the triangle formed by each edge and its ring's first vertex.

        The result is exact for integer-metre coordinates.
        """
        first_vertex = self.ring_starts[self.vertex_ring]
        x = self.x - self.x[first_vertex]
        y = self.y - self.y[first_vertex]
        return (x * y[self.next_vertex] - x[self.next_vertex] * y) / 2


def _spans(sizes: np.ndarray) -> Iterable[tuple[int, int]]:
    offsets = sizes_to_offsets(sizes).tolist()
    return zip(offsets, offsets[1:])


def _encode_wkb(geom_type: int, parts: list[bytes]) -> bytes:
    return b"".join([struct.pack("<BII", 1, geom_type, len(parts)), *parts])


def _read_wkb_header(
    wkb: bytes, offset: int, allowed_types: tuple[int, ...]
) -> tuple[str, int, int]:
    byte_order = "><"[wkb[offset]]
    geom_type, count = struct.unpack_from(byte_order + "II", wkb, offset + 1)
    if geom_type not in allowed_types:
        raise ValueError(f"WKB type {geom_type} is not a 2D polygon or multipolygon")
    return byte_order, geom_type, count


def _parse_wkb(wkb: bytes) -> tuple[int, list[list[np.ndarray]]]:
    try:
        _, geom_type, count = _read_wkb_header(wkb, 0, (POLYGON, MULTIPOLYGON))
        offset, polygon_count = (0, 1) if geom_type == POLYGON else (9, count)
        polygons = []
        for _ in range(polygon_count):
            byte_order, _, ring_count = _read_wkb_header(wkb, offset, (POLYGON,))
            offset += 9
            rings = []
            for _ in range(ring_count):
                (vertex_count,) = struct.unpack_from(byte_order + "I", wkb, offset)
                rings.append(
                    np.frombuffer(wkb, byte_order + "f8", 2 * vertex_count, offset + 4)
                )
                offset += 4 + 16 * vertex_count
            polygons.append(rings)
    except (IndexError, struct.error) as error:
        raise ValueError("WKB is cut short or malformed") from error
    return geom_type, polygons
