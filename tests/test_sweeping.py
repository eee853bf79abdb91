"""Test geometries with high vertex counts, which are partitioned across tasks."""

import re

import pytest

from hedgerow.kernels import sweep
from hedgerow.kernels.shapes import Shapes
from hedgerow.operators import reshape, sweeping
from hedgerow.operators.mask import Mask
from tests import brute
from tests.brute import box
from tests.shapes import jagged_coast, rectangle
from tests.support import make_layers

FRAME = box(340_000, 840_000, 460_000, 960_000)


def find_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(_shape#\w+, place#", plan)


def test_polygon_with_320000_vertex_hole_is_repaired_and_clipped_in_balanced_tiles(
    spark,
):
    coast = jagged_coast(320_000)
    with_hole, hole_only = (
        Shapes.from_wkb([brute.to_wkb([rings])]) for rings in ([FRAME, coast], [coast])
    )
    bands = list(sweep.PlaneSweep(with_hole).tile().bands(sweeping.EDGES_PER_BAND))
    assert len(bands) > 20 and sum(len(band.edge) for band in bands) < 2 * 320_000
    tile_workloads = [
        tile.depths().sum()
        for band in bands
        for tile in band.parted().divided(sweeping.PIECES_PER_TILE)
    ]
    assert (
        max(tile_workloads) < 1.01 * sweeping.PIECES_PER_TILE
        and sum(tile_workloads) < sweep.EDGES_PER_WALL * 320_000
    )

    land_area = 120_000**2 - sweep.trapezoids(hole_only).areas().sum()
    layers = make_layers(spark, A={"lake": [[FRAME, coast]]})
    assert reshape.repair(layers.areas).select("area").collect()[
        0
    ].area == pytest.approx(land_area, rel=1e-10)
    mask = Mask.of(
        make_layers(spark, B={"most": rectangle(345_000, 830_000, 470_000, 970_000)})
    )
    (clipped_row,) = mask.clip(layers).select("ground_area", "area").collect()
    assert tuple(clipped_row) == pytest.approx(
        (land_area, land_area - 5_000 * 120_000), rel=1e-10
    )
