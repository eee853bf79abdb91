"""Layer masks. A layer's mask is the union of its areas' convex hulls.

Clipping to the mask removes sea that only the other layer of an overlay includes. The mask is never
built as a single geometry. It is partitioned into tiles, each holding only the hulls that overlap it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.functions import geometry
from hedgerow.functions.geometry import BBOX_COLUMNS
from hedgerow.kernels import sweep
from hedgerow.kernels.outline import valid_shapes
from hedgerow.kernels.shapes import Shapes
from hedgerow.operators import reshape
from hedgerow.operators.batches import KernelOutput, map_shapes, spread
from hedgerow.operators.bundles import BUNDLE_SCHEMA, pack_trapezoid_bundles
from hedgerow.operators.grid import Grid, CellSizing
from hedgerow.operators.layers import Layers
from hedgerow.storage import scratch

TILES = CellSizing(cell_to_box=3.0, crowded=4000)


def _boxes_to_rectangles(*bbox: pa.Array) -> Shapes:
    west, south, east, north = (bound.to_numpy() for bound in bbox)
    x = np.column_stack([west, east, east, west])
    y = np.column_stack([south, south, north, north])
    return Shapes.from_rings(x.ravel(), y.ravel(), np.full(len(west), 4))


@dataclass(frozen=True)
class Mask:
    """The masks of one or more layers: the materialised convex hulls, and those hulls grouped by layer and tile."""

    hulls: DataFrame
    tiles: DataFrame
    grid: Grid

    @classmethod
    def of(cls, layers: Layers) -> Mask:
        layers.require_metric()
        return cls.of_hulls(reshape.convex_hulls(layers.areas))

    @classmethod
    def of_hulls(cls, hulls: DataFrame) -> Mask:
        hulls, grid = Grid.store_and_fit(hulls, TILES)
        tiled_hulls = grid.tile(hulls, "layer", "geometry")
        keys = ["layer", *BBOX_COLUMNS]
        if grid.stacked:
            return cls(
                hulls, spread(reshape.collect_shapes(tiled_hulls, keys), *keys), grid
            )
        distinct_hulls = F.expr("sort_array(collect_set(geometry)) AS geometry")
        return cls(
            hulls, spread(tiled_hulls, *keys).groupBy(*keys).agg(distinct_hulls), grid
        )

    def bundles(self) -> DataFrame:
        """Return each ``layer``'s mask as disjoint trapezoids."""

        def kernel(hulls: Shapes, *bbox: pa.Array) -> KernelOutput:
            return pack_trapezoid_bundles(
                sweep.trapezoids(hulls, within=_boxes_to_rectangles(*bbox))
            )

        return map_shapes(self.tiles, kernel, BUNDLE_SCHEMA, BBOX_COLUMNS)

    def polygons(self) -> DataFrame:
        """Return each ``layer``'s mask as valid, non-overlapping geometries, one per tile."""

        def kernel(hulls: Shapes, *bbox: pa.Array) -> KernelOutput:
            return reshape.describe_shapes(
                valid_shapes(hulls, within=_boxes_to_rectangles(*bbox))
            )

        return map_shapes(self.tiles, kernel, reshape.SHAPE_STATS_SCHEMA, BBOX_COLUMNS)

    def clip(self, layers: Layers) -> DataFrame:
        """Clip each area to these masks, returning its valid part, if any, and its unclipped ``ground_area``."""
        layers.require_metric()
        boxes = geometry.with_geometry_summary(layers.areas).select(
            "layer", "area_code", *BBOX_COLUMNS
        )
        candidates = self.grid.pairs(boxes, self.polygons())
        clip_shapes = candidates.groupBy("a.layer", "a.area_code").agg(
            F.array_sort(F.collect_list("b.geometry")).alias("window")
        )
        joined = scratch.checkpoint(
            layers.areas.join(clip_shapes.hint("merge"), ["layer", "area_code"]),
            "framed",
        )
        return reshape.cut(joined, "window", keep_within=True)
