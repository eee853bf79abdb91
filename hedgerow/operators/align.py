"""Snap one layer's borders to the nearly identical borders of a reference layer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.functions import geometry, planar
from hedgerow.kernels.outline import valid_shapes
from hedgerow.kernels.shapes import TOLERANCE, Shapes
from hedgerow.operators import reshape
from hedgerow.operators.batches import KernelOutput, map_shapes, repartition_if_small
from hedgerow.operators.grid import Grid, CellSizing, expand_boxes
from hedgerow.operators.layers import Layers

# Edges are compared pairwise within a cell, so keep cells small.
CELL_SIZING = CellSizing(cell_to_box=3.0, crowded=500)
_EDGE_SCHEMA = "polygon int, ring int, place int, area_before double, x0 double, y0 double, x1 double, y1 double"


def align_borders(layer: Layers, reference: Layers, tolerance: float) -> DataFrame:
    """Snap borders to the reference layer within ``tolerance`` and return the areas that remain non-empty.

    Each vertex snaps to the nearest reference vertex within the tolerance, falling back to the nearest
    reference edge. Reference vertices near an edge are inserted into it. Both steps depend only on
    coordinates, so edges shared by neighbours stay shared. No border moves by more than the tolerance.
    """
    layer.require_metric()
    reference.require_metric()
    buffered = expand_boxes(
        _extract_edges(reference).select(
            "x0", "y0", "x1", "y1", *geometry.BBOX_COLUMNS
        ),
        tolerance,
    )
    reference_edges, grid = Grid.store_and_fit(buffered, CELL_SIZING)
    snapped = (
        grid.pairs(_extract_edges(layer), reference_edges, how="left")
        .groupBy("area_code", "area_before", "polygon", "ring", "place")
        .agg(
            F.min(_target(tolerance)).alias("target"),
            F.collect_set(_corner_to_insert(tolerance)).alias("detours"),
        )
    )

    # Rebuild the nested coordinates: edges into rings, rings into polygons, polygons into areas.
    nested = snapped.repartition("area_code").selectExpr(
        "*",
        "concat(array(array(target.x, target.y)), transform(sort_array(detours), d -> array(d.x, d.y))) AS part",
        f"bigint(target.shift > {TOLERANCE}D) AS moved",
        "size(detours) AS added",
        "greatest(target.shift, array_max(detours.shift)) AS shift",
    )
    levels = (
        (["polygon", "ring"], "place", "flatten"),
        (["polygon"], "ring", ""),
        ([], "polygon", ""),
    )
    for keys, order_col, wrapper_fn in levels:
        nested = nested.groupBy("area_code", "area_before", *keys).agg(
            F.expr(
                f"{wrapper_fn}(sort_array(collect_list(struct({order_col}, part))).part) AS part"
            ),
            *map(
                F.expr,
                ("sum(moved) AS moved", "sum(added) AS added", "max(shift) AS shift"),
            ),
        )
    shapes = nested.withColumn(
        "geometry", geometry.from_coordinates(F.col("part"), F.lit(True))
    ).drop("part")
    renames = {
        "moved": "vertices_moved",
        "added": "vertices_added",
        "shift": "max_shift_m",
    }
    return reshape.make_valid(shapes.withColumnsRenamed(renames))


def _extract_edges(layer: Layers) -> DataFrame:
    edges = map_shapes(
        repartition_if_small(layer.areas.select("area_code", "geometry")),
        _edges,
        _EDGE_SCHEMA,
    )
    bound_fns = {"min": "least", "max": "greatest"}
    return edges.selectExpr(
        "*",
        *(
            f"{fn}({c}0, {c}1) AS {bound}_{c}"
            for bound, fn in bound_fns.items()
            for c in "xy"
        ),
    )


def _edges(shapes: Shapes) -> KernelOutput:
    """Repair the shapes and return their edges, indexed within each shape."""
    valid = valid_shapes(shapes)
    start = np.flatnonzero(valid.next_vertex > np.arange(len(valid.x)))
    ring = valid.vertex_ring[start]
    rows = valid.ring_shape[ring]
    local_ids = [
        ids - ids[np.searchsorted(rows, rows)]
        for ids in (valid.ring_polygon[ring], ring, start)
    ]
    area = valid.sum_per_shape(valid.ring_areas())[rows]
    return rows, [
        *local_ids,
        area,
        valid.x[start],
        valid.y[start],
        valid.x[start + 1],
        valid.y[start + 1],
    ]


def _target(tolerance: float) -> Column:
    """Return the snap candidate on reference segment ``b`` for the start of edge ``a``; the minimum struct is best.

    Every reference vertex starts a segment, so checking segment starts covers them all.
    """
    vertex_distance = F.expr("hypot(b.x0 - a.x0, b.y0 - a.y0)")
    edge_distance = planar.distance_to_segment("b", "a.x0", "a.y0")
    fraction = planar.segment_fraction("b", "a.x0", "a.y0")
    projection = (
        F.col(f"b.{axis}0") + fraction * F.expr(f"b.{axis}1 - b.{axis}0")
        for axis in "xy"
    )

    def make_candidate(rank: int, shift: Column, x: Column, y: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"), shift.alias("shift"), x.alias("x"), y.alias("y")
        )

    return (
        F.when(
            vertex_distance <= tolerance,
            make_candidate(0, vertex_distance, F.col("b.x0"), F.col("b.y0")),
        )
        .when(edge_distance <= tolerance, make_candidate(1, edge_distance, *projection))
        .otherwise(make_candidate(2, F.lit(0.0), F.col("a.x0"), F.col("a.y0")))
    )


def _corner_to_insert(tolerance: float) -> Column:
    """Return the start of reference segment ``b`` if it is within tolerance of edge ``a`` but not of its endpoints."""
    edge_distance = planar.distance_to_segment("a", "b.x0", "b.y0")
    endpoint_distance = F.expr(
        "least(hypot(b.x0 - a.x0, b.y0 - a.y0), hypot(b.x0 - a.x1, b.y0 - a.y1))"
    )
    fraction = planar.segment_fraction("a", "b.x0", "b.y0")
    vertex = F.struct(
        fraction.alias("along"),
        edge_distance.alias("shift"),
        F.expr("b.x0 AS x"),
        F.expr("b.y0 AS y"),
    )
    return F.when(
        (edge_distance <= tolerance) & (endpoint_distance > tolerance), vertex
    )
