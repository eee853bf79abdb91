"""Trapezoidal decomposition of polygon layers, used for containment, overlay and distance operations.

An area's interior is the union of its polygons, each a shell minus its holes. A ring covers the region
it winds around in the direction of its signed area, so spikes and reversed loops cover nothing.
Trapezoids are disjoint and every query on one has a closed-form solution, so results for a whole
area are sums and minima that can be aggregated across partitions in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.functions.geometry import BBOX_COLUMNS
from hedgerow.functions.sql_text import is_in_sql
from hedgerow.kernels import pieces, sweep, thinning
from hedgerow.kernels.outline import BoundaryGraph
from hedgerow.kernels.shapes import Shapes
from hedgerow.operators.batches import KernelOutput, map_shapes, repartition_if_small
from hedgerow.operators.bundles import BUNDLE_SCHEMA, TILES, pack_bundles
from hedgerow.operators.grid import Grid
from hedgerow.operators.layers import Layers


def trapezoids(layers: Layers, hull_layers: Sequence[str] = ()) -> DataFrame:
    """Decompose each area into bundles of disjoint trapezoids, with about one trapezoid per vertex.

    An internal vertical edge not assigned to any trapezoid's side becomes a zero-width piece. For layers
    in ``hull_layers``, each area's first bundle also holds its convex ``hull``, computed from the same sweep.
    """

    def decompose(shapes: Shapes, wants_hull: pa.Array) -> KernelOutput:
        traps = sweep.trapezoids(shapes)
        boundary = BoundaryGraph(traps)
        *side_flags, seams = boundary.share_out_seams()
        x = boundary.x[seams]
        low = boundary.y[seams]
        high = boundary.y[seams + 1]
        owned = np.ones(len(seams), dtype=bool)
        seam_pieces = (
            boundary.owner[seams],
            -1 - seams,
            x,
            x,
            low,
            low,
            high,
            high,
            owned,
            owned,
        )
        shape_ids, part_ids, *columns = map(
            np.concatenate,
            zip(
                (traps.owner, traps.polygon, *traps.corners(), *side_flags), seam_pieces
            ),
        )
        rows, bundles = pack_bundles(
            pieces.pieces_from_columns(*columns), shape_ids, part_ids
        )
        return rows, [
            *bundles,
            _hull_column(traps, wants_hull.to_numpy(zero_copy_only=False), rows),
        ]

    areas = repartition_if_small(layers.areas).selectExpr(
        "*", f"{is_in_sql('layer', hull_layers)} AS wants_hull"
    )
    hull_ddl = f"hull struct<{', '.join(f'{bound}: double' for bound in BBOX_COLUMNS)}, geometry: binary>"
    return map_shapes(areas, decompose, f"{BUNDLE_SCHEMA}, {hull_ddl}", ["wants_hull"])


def _hull_column(
    traps: sweep.Trapezoids, hull_mask: np.ndarray, rows: np.ndarray
) -> pa.Array:
    """Build a column with the convex hull of each shape in ``hull_mask`` on its first bundle, and null elsewhere.

    ``rows`` holds the shape index of each bundle.
    """
    hulls = thinning.convex_hulls(
        sweep.Trapezoids(*(field[hull_mask[traps.owner]] for field in traps)),
        len(hull_mask),
    )
    hull_structs = pa.StructArray.from_arrays(
        [*hulls.boxes(), pa.array(hulls.to_wkb(), pa.binary())],
        [*BBOX_COLUMNS, "geometry"],
    )
    is_first = np.isin(np.arange(len(rows)), np.unique(rows, return_index=True)[1])
    return hull_structs.take(pa.array(rows, mask=~(is_first & hull_mask[rows])))


def extract_hulls(bundles: DataFrame) -> DataFrame:
    """Return the ``layer``, bounding box and ``geometry`` of the convex hulls computed by ``trapezoids``."""
    return bundles.where("hull.geometry IS NOT NULL").select("layer", "hull.*")


def compute_centroids(bundles: DataFrame) -> DataFrame:
    """Compute the ``area`` and centroid ``x`` and ``y`` per ``layer`` and ``area_code`` with non-empty geometry."""
    centroid_cols = (
        F.expr(f"try_divide(sum(moment_{axis}), sum(area)) AS {axis}") for axis in "xy"
    )
    return bundles.groupBy("layer", "area_code").agg(
        F.sum("area").alias("area"), *centroid_cols
    )


@dataclass(frozen=True)
class PreparedLayers:
    """Layers with checkpointed trapezoids and a fitted grid, reusable across spatial joins."""

    layers: Layers
    bundles: DataFrame
    grid: Grid

    @classmethod
    def of(cls, layers: Layers) -> PreparedLayers:
        return cls(layers, *Grid.store_and_fit(trapezoids(layers), TILES))

    def bundles_of(self, *names: str) -> DataFrame:
        return self.bundles.where(is_in_sql("layer", names))
