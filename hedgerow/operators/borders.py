"""Compute area outlines and the borders shared by adjacent areas."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hedgerow.kernels import pieces, sweep
from hedgerow.kernels.outline import BoundaryGraph
from hedgerow.kernels.shapes import Shapes
from hedgerow.operators.batches import KernelOutput, map_shapes, repartition_if_small
from hedgerow.operators.bundles import (
    BUNDLE_SCHEMA,
    TILES,
    pack_bundles,
    sum_over_pairs,
)
from hedgerow.operators.grid import Grid
from hedgerow.operators.layers import Layers


def outlines(layers: Layers) -> tuple[DataFrame, Grid]:
    """Return materialised bundles of every outline's segments, including holes, and a grid fitted to them."""
    layers.require_metric()

    def bundle_segments(shapes: Shapes) -> KernelOutput:
        outline = BoundaryGraph(sweep.trapezoids(shapes))
        tail, head, _, piece = outline.segments()
        # Order bottom and top edges by their trapezoid, since consecutive trapezoids are spatially adjacent.
        order = np.lexsort([piece, outline.owner[tail]])
        west = np.minimum(tail, head)[order]
        east = np.maximum(tail, head)[order]
        piece = piece[order]
        segments = pieces.pieces_from_columns(
            outline.x[west], outline.x[east], *(outline.y[west], outline.y[east]) * 2
        )
        return pack_bundles(
            segments,
            outline.owner[west],
            np.where(piece < 0, -1, outline.pieces.polygon[piece]),
        )

    return Grid.store_and_fit(
        map_shapes(repartition_if_small(layers.areas), bundle_segments, BUNDLE_SCHEMA),
        TILES,
    )


def compute_adjacency(bundles: DataFrame, grid: Grid) -> DataFrame:
    """Return adjacent pairs ``code_a`` < ``code_b`` in each ``layer``, with their shared border length ``border_m``.

    Takes the output of ``outlines``. The two areas need not have the same vertices along the border.
    Areas that touch only at points are not adjacent.
    """
    shared = sum_over_pairs(bundles, grid, pieces.shared_length, None, touching=True)
    return shared.selectExpr(
        "left_layer AS layer",
        "left_code AS code_a",
        "right_code AS code_b",
        "total AS border_m",
    )
