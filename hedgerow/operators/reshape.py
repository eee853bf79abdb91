"""Operators that transform area geometries: repair, convex hull, simplify and dissolve."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels import thinning
from hedgerow.kernels.outline import (
    BoundaryGraph,
    has_self_intersecting_ring,
    valid_shapes,
)
from hedgerow.kernels.shapes import Shapes
from hedgerow.kernels.sweep import PlaneSweep, Trapezoids, trapezoids
from hedgerow.operators.batches import (
    KernelOutput,
    map_shapes,
    spread,
    repartition_if_small,
)
from hedgerow.operators.ranking import with_row_numbers
from hedgerow.operators.sweeping import map_shapes_with_sweep
from hedgerow.storage import scratch

# Maximum number of shapes to union in one step.
FAN_IN = 128
# Schema for a valid shape's statistics and geometry.
SHAPE_STATS_SCHEMA = (
    "area double, outline double, polygon_count int, hole_count int, vertex_count bigint, "
    "min_x double, min_y double, max_x double, max_y double, geometry binary"
)
_COLLECT_GEOMETRIES_EXPR = "array_sort(collect_list(geometry)) AS geometry"


def describe_shapes(shapes: Shapes, *extra_columns: np.ndarray) -> KernelOutput:
    """Return the ``SHAPE_STATS_SCHEMA`` columns and any ``extra_columns`` for valid shapes, skipping empty ones."""
    row_indices = np.flatnonzero(shapes.shape_sizes)
    wkb = shapes.to_wkb()
    area, perimeter, hole_count, vertex_count = map(
        shapes.sum_per_shape,
        (
            shapes.ring_areas(),
            shapes.ring_lengths(),
            shapes.ring_role < 0,
            shapes.ring_sizes,
        ),
    )
    stats = [
        column[row_indices]
        for column in (
            area,
            perimeter,
            shapes.shape_sizes,
            hole_count,
            vertex_count,
            *shapes.boxes(),
        )
    ]
    return row_indices, [
        *stats,
        [wkb[i] for i in row_indices],
        *(column[row_indices] for column in extra_columns),
    ]


def make_valid(areas: DataFrame) -> DataFrame:
    """Make each row's geometry valid, dropping rows with no area. An array of shapes is replaced by its union."""
    return _make_valid_without_shuffle(spread(areas))


def _make_valid_without_shuffle(areas: DataFrame) -> DataFrame:
    return map_shapes(
        areas, lambda shapes: describe_shapes(valid_shapes(shapes)), SHAPE_STATS_SCHEMA
    )


def repair(areas: DataFrame) -> DataFrame:
    """Like ``make_valid`` for materialised input, adding ``had_fault`` to flag self-intersecting or retraced rings."""

    def build_sweeps(shapes: Shapes) -> list[PlaneSweep]:
        return [PlaneSweep(shapes), PlaneSweep(shapes.rings_alone())]

    def finalize(
        shapes: Shapes, interior: Trapezoids, ring_interiors: Trapezoids
    ) -> KernelOutput:
        return describe_shapes(
            BoundaryGraph(interior).polygons(len(shapes)),
            has_self_intersecting_ring(shapes, ring_interiors),
        )

    return map_shapes_with_sweep(
        areas, build_sweeps, finalize, f"{SHAPE_STATS_SCHEMA}, had_fault boolean"
    )


def cut(areas: DataFrame, mask_col: str, keep_within: bool) -> DataFrame:
    """Clip each row to the shapes in ``mask_col`` if ``keep_within`` is set, otherwise subtract them.

    The input must be materialised. Results are valid geometries, and rows with an empty result are
    dropped. ``ground_area`` is added as the row's area before clipping.
    """

    def build_sweeps(shapes: Shapes, masks: Shapes) -> list[PlaneSweep]:
        return [
            PlaneSweep(shapes),
            (
                PlaneSweep(shapes, within=masks)
                if keep_within
                else PlaneSweep(shapes, outside=masks)
            ),
        ]

    def finalize(
        shapes: Shapes, original: Trapezoids, clipped: Trapezoids
    ) -> KernelOutput:
        return describe_shapes(
            BoundaryGraph(clipped).polygons(len(shapes)),
            np.bincount(original.owner, original.areas(), len(shapes)),
        )

    return map_shapes_with_sweep(
        areas,
        build_sweeps,
        finalize,
        f"{SHAPE_STATS_SCHEMA}, ground_area double",
        [mask_col],
    )


def convex_hulls(areas: DataFrame) -> DataFrame:
    """Compute a single convex hull around each row's interior, dropping rows with no area."""

    def kernel(shapes: Shapes) -> KernelOutput:
        return describe_shapes(thinning.convex_hulls(trapezoids(shapes), len(shapes)))

    return map_shapes(repartition_if_small(areas), kernel, SHAPE_STATS_SCHEMA)


def simplify(areas: DataFrame, tolerance: float) -> DataFrame:
    """Remove vertices that lie within ``tolerance`` of the simplified boundary, dropping rows with no area."""

    def kernel(shapes: Shapes) -> KernelOutput:
        row_indices = np.unique(trapezoids(shapes).owner)
        simplified, max_shift = thinning.simplify(shapes, tolerance)
        vertex_counts = [
            version.sum_per_shape(version.ring_sizes)[row_indices]
            for version in (shapes, simplified)
        ]
        wkb = simplified.to_wkb()
        return row_indices, [
            *vertex_counts,
            max_shift[row_indices],
            [wkb[i] for i in row_indices],
        ]

    schema = "vertices_before bigint, vertices_after bigint, max_shift_m double, geometry binary"
    return map_shapes(repartition_if_small(areas), kernel, schema)


def collect_shapes(
    shapes: DataFrame, keys: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Collect each group into a ``geometry`` array of at most ``fan_in`` shapes with the same union.

    Larger groups are first unioned by tree reduction. Shapes are sorted along a Z-order curve on
    ``min_x`` and ``min_y``, so each step merges neighbours and removes their shared borders.
    """
    return (
        _reduce_to_fan_in(shapes, keys, fan_in)
        .groupBy(*keys)
        .agg(F.expr(_COLLECT_GEOMETRIES_EXPR))
    )


def _reduce_to_fan_in(shapes: DataFrame, keys: Sequence[str], fan_in: int) -> DataFrame:
    max_group_size = shapes.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size > fan_in:
        # Parsing the low 30 bits as base 4 spaces them out, so the two axes interleave into a Morton code.
        x, y = (
            f"bigint(conv(bin(floor({axis}) & {2**30 - 1}), 4, 10))"
            for axis in ("min_x", "min_y")
        )
        with_z_order = shapes.select(
            *keys, "geometry", F.expr(f"{x} + 2 * {y} AS _curve")
        ).distinct()
        shapes = with_row_numbers(
            with_z_order, keys, ["_curve", F.xxhash64("geometry")], "_branch"
        )
    while max_group_size > fan_in:
        branches = shapes.groupBy(
            *keys, F.expr(f"(_branch - 1) DIV {fan_in} + 1 AS _branch")
        ).agg(F.expr(_COLLECT_GEOMETRIES_EXPR))
        shapes = make_valid(branches)
        max_group_size = math.ceil(max_group_size / fan_in)
    return shapes.select(*keys, "geometry")


def dissolve(
    areas: DataFrame,
    keys: Sequence[str],
    fan_in: int = FAN_IN,
    attributes: DataFrame | None = None,
    is_distributed: bool = False,
) -> DataFrame:
    """Union each group's areas into a valid geometry and count the non-empty ones in ``area_count``.

    Groups with no area are dropped. ``attributes`` holds extra columns for each group, which are
    aggregated with the shapes because a join would shuffle the geometries again. Set ``is_distributed``
    if the input is already partitioned across all cores, to repair it without repartitioning.
    """
    shapes = areas.select(*keys, "geometry")
    valid = scratch.checkpoint(
        _make_valid_without_shuffle(shapes) if is_distributed else make_valid(shapes),
        "valid",
    )
    group_attributes = valid.groupBy(*keys).agg(F.count("*").alias("area_count"))
    group_attributes = (
        group_attributes.unionByName(attributes, allowMissingColumns=True)
        if attributes
        else group_attributes
    )
    attribute_cols = group_attributes.drop(*keys).columns
    combined = spread(
        _reduce_to_fan_in(valid, keys, fan_in).unionByName(
            group_attributes, allowMissingColumns=True
        ),
        *keys,
    )
    dissolved = _make_valid_without_shuffle(
        combined.groupBy(*keys).agg(
            F.expr(_COLLECT_GEOMETRIES_EXPR),
            *(F.max(name).alias(name) for name in attribute_cols),
        )
    )
    return dissolved.select(*dissolved.drop(*attribute_cols).columns, *attribute_cols)
