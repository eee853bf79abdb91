"""Column functions for WKB geometry. Each processes its input in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions import projection
from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.kernels.arrays import split_by_weight, sizes_to_offsets
from hedgerow.kernels.outline import valid_shapes
from hedgerow.kernels.shapes import MULTIPOLYGON, POLYGON, Shapes
from hedgerow.operators.batches import BYTES_PER_CALL, bytes_per_row
from hedgerow.session import ship_package

BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
EXTENT_COLUMNS = ("vertex_count", *BBOX_COLUMNS)


def _batched_geometry_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF whose memory use is independent of Spark's batch size.

    Each batch is split into chunks by the byte size of the first argument, the geometry column.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        ranges = split_by_weight(bytes_per_row(columns[0]), BYTES_PER_CALL) or [(0, 0)]
        return pa.concat_arrays(
            [func(*(column[start:end] for column in columns)) for start, end in ranges]
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def summary(geometry: Column | str) -> Column:
    """Return a struct of polygon, hole and vertex counts and the bounding box (null if there are no vertices)."""

    def summarize(wkb: pa.Array) -> pa.Array:
        shapes = Shapes.from_wkb(wkb.to_pylist())
        vertex_counts = shapes.sum_per_shape(shapes.ring_sizes).astype(np.int64)
        ring_counts = [
            shapes.sum_per_shape(shapes.ring_role == role).astype(np.int32)
            for role in (1, -1)
        ]
        bbox = [pa.array(bound, mask=vertex_counts == 0) for bound in shapes.boxes()]
        return pa.StructArray.from_arrays(
            [*ring_counts, vertex_counts, *bbox],
            ["polygon_count", "hole_count", *EXTENT_COLUMNS],
        )

    schema = "polygon_count int, hole_count int, vertex_count bigint, " + ", ".join(
        f"{name} double" for name in BBOX_COLUMNS
    )
    return _batched_geometry_udf(summarize, schema)(geometry)


def with_geometry_summary(df: DataFrame) -> DataFrame:
    """Add the ``summary`` fields of the ``geometry`` column as top-level columns."""
    return df.withColumn("_summary", summary("geometry")).select(
        *df.columns, "_summary.*"
    )


def area_and_centroid(geometry: Column | str, repair: bool = False) -> Column:
    """Return a struct of ``area`` (shells minus holes) and centroid ``x`` and ``y``.

    The centroid is null unless the area is positive. Unless ``repair`` is set, rings are measured as
    stored, so a reversed loop in a self-intersecting ring subtracts from the area.
    """

    def measure(wkb: pa.Array) -> pa.Array:
        shapes = Shapes.from_wkb(wkb.to_pylist())
        return _compute_area_and_centroid(valid_shapes(shapes) if repair else shapes)

    return _batched_geometry_udf(measure, "area double, x double, y double")(geometry)


def _compute_area_and_centroid(shapes: Shapes) -> pa.StructArray:
    triangle_areas = (
        shapes.fan_areas()
        * (np.sign(shapes.ring_areas()) * shapes.ring_role)[shapes.vertex_ring]
    )
    first_vertex = shapes.ring_starts[shapes.vertex_ring]

    def sum_by_shape(values: np.ndarray) -> np.ndarray:
        return shapes.sum_per_shape(shapes.sum_per_ring(values))

    area = sum_by_shape(triangle_areas)
    moments = (
        sum_by_shape(triangle_areas * (c[first_vertex] + c + c[shapes.next_vertex]))
        for c in (shapes.x, shapes.y)
    )
    centroid = [
        pa.array(moment / np.where(area > 0, 3 * area, 1), mask=area <= 0)
        for moment in moments
    ]
    return pa.StructArray.from_arrays(
        [pa.array(area, mask=shapes.kinds == 0), *centroid], ["area", "x", "y"]
    )


def measure_and_reproject(geometry: Column | str, source_crs: Column) -> Column:
    """Return a struct of ``ground`` and ``geometry``.

    ``ground`` is the ``area_and_centroid`` of the repaired geometry in the British National Grid, and
    ``geometry`` is the input reprojected to WGS 84.
    """

    def process_batch(wkb: pa.Array, epsg: pa.Array) -> pa.Array:
        shapes = Shapes.from_wkb(wkb.to_pylist())
        grid_metrics = _compute_area_and_centroid(
            valid_shapes(_reproject_shapes(shapes, epsg, EPSG_BRITISH_GRID))
        )
        wgs84_wkb = pa.array(
            _reproject_shapes(shapes, epsg, EPSG_WGS84).to_wkb(), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [grid_metrics, wgs84_wkb], ["ground", "geometry"]
        )

    return _batched_geometry_udf(
        process_batch,
        "ground struct<area: double, x: double, y: double>, geometry binary",
    )(geometry, source_crs)


def reproject(
    geometry: Column | str,
    source_crs: Column | int | str,
    target_crs: int,
    digits: int | None = None,
) -> Column:
    """Reproject each vertex to ``target_crs``, optionally rounding to ``digits`` decimal places.

    ``source_crs`` is an EPSG code, a WKT definition (as in a ``.prj`` file), or a column of either.
    """
    projection.require_supported_crs(target_crs)
    if not isinstance(source_crs, Column):
        projection.require_supported_crs(source_crs)
        if source_crs == target_crs and digits is None:
            return F.col(geometry) if isinstance(geometry, str) else geometry

    def reproject_batch(wkb: pa.Array, declared: pa.Array) -> pa.Array:
        return pa.array(
            _reproject_shapes(
                Shapes.from_wkb(wkb.to_pylist()), declared, target_crs, digits
            ).to_wkb(),
            pa.binary(),
        )

    return _batched_geometry_udf(reproject_batch, "binary")(geometry, F.lit(source_crs))


def _reproject_shapes(
    shapes: Shapes, declared: pa.Array, target_crs: int, digits: int | None = None
) -> Shapes:
    encoded_crs = declared.dictionary_encode()
    vertex_crs_index = encoded_crs.indices.to_numpy()[
        shapes.ring_shape[shapes.vertex_ring]
    ]
    points = np.empty((2, len(vertex_crs_index)))
    for crs_index, source_crs in enumerate(encoded_crs.dictionary.to_pylist()):
        mask = vertex_crs_index == crs_index
        points[:, mask] = projection.transform_arrays(
            shapes.x[mask], shapes.y[mask], source_crs, target_crs
        )
    x, y = points if digits is None else points.round(digits)
    return replace(shapes, x=x, y=y)


def from_coordinates(polygons: Column, is_multi: Column) -> Column:
    """Build WKB from arrays nested by polygon, ring, vertex and coordinate."""

    def encode(nested: pa.Array, multi_flags: pa.Array) -> pa.Array:
        geometry_types = np.where(
            multi_flags.fill_null(True), MULTIPOLYGON, POLYGON
        ) * np.asarray(nested.is_valid())
        sizes = []
        for _ in range(4):
            sizes.append(nested.value_lengths().fill_null(0).to_numpy())
            nested = nested.flatten()
        shape_sizes, polygon_sizes, ring_sizes, dimensions = sizes
        coords = nested.to_numpy()
        offsets = sizes_to_offsets(dimensions)[:-1]
        shapes = Shapes(
            coords[offsets],
            coords[offsets + 1],
            ring_sizes,
            polygon_sizes,
            shape_sizes,
            geometry_types,
        )
        return pa.array(shapes.to_wkb(), pa.binary())

    return _batched_geometry_udf(encode, "binary")(polygons, is_multi)


def to_coordinates(geometry: Column | str) -> Column:
    """Convert WKB to nested coordinate arrays; the inverse of ``from_coordinates``."""

    def decode(wkb: pa.Array) -> pa.Array:
        shapes = Shapes.from_wkb(wkb.to_pylist())
        nested = pa.array(np.column_stack([shapes.x, shapes.y]).ravel())
        for sizes in (
            np.full(len(shapes.x), 2),
            shapes.ring_sizes,
            shapes.polygon_sizes,
        ):
            nested = pa.ListArray.from_arrays(sizes_to_offsets(sizes), nested)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(shapes.shape_sizes),
            nested,
            mask=pa.array(shapes.kinds == 0),
        )

    return _batched_geometry_udf(decode, "array<array<array<array<double>>>>")(geometry)
