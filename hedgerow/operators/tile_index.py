"""A persisted spatial index of polygon layers, for small point-in-polygon lookups without a full table scan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hedgerow.kernels import packing
from hedgerow.operators.grid import Grid
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.layers import Layers
from hedgerow.session import memoize, run_concurrently
from hedgerow.storage import scratch
from hedgerow.storage.blocks import HashPartitionedTable
from hedgerow.storage.stages import StageCache

# Number of base grid cells along each side of a coarse cell. A coarse cell's tiles share a partition.
CELLS_PER_SIDE = 4


@dataclass(frozen=True)
class TileIndex:
    """The layers' geometry bundles, replicated for each ``cell`` they touch and partitioned by coarse cell.

    The prepared layers it returns are valid for containment tests only.
    """

    layers: Layers
    tiles: HashPartitionedTable
    grid: Grid

    @classmethod
    def kept(
        cls,
        layers: Layers,
        folder: str,
        prepare: Callable[[Layers], PreparedLayers] = PreparedLayers.of,
    ) -> TileIndex:
        """Load the index cached in a job's folder, building it on the first run or when an area has changed."""
        spark = layers.areas.sparkSession

        def write_index(version_dir: str) -> None:
            prepared_layers = prepare(layers)
            tiles = prepared_layers.grid.cover(
                prepared_layers.bundles,
                "layer",
                "area_code",
                "pieces",
                corner=("x", "y"),
            )
            HashPartitionedTable.write(
                tiles,
                _coarse_cell_expr(prepared_layers.grid, "x", "y"),
                f"{version_dir}/tiles",
            )
            prepared_layers.grid.write(spark, f"{version_dir}/grid")

        get_cache_key = memoize(
            lambda: [CELLS_PER_SIDE, packing.FORMAT, sorted(layers.digests().items())]
        )
        path, _ = run_concurrently(
            spark,
            lambda: StageCache(spark, folder, get_cache_key).run(
                "_stages/tile_index", write_index
            ),
            get_cache_key,
        )
        return cls(
            layers,
            HashPartitionedTable.read(spark, f"{path}/tiles"),
            Grid.read(spark, f"{path}/grid"),
        )

    def whole(self) -> PreparedLayers:
        return PreparedLayers(self.layers, self.tiles.whole(), self.grid)

    def around(
        self, points: DataFrame, position_columns: tuple[str, str]
    ) -> PreparedLayers:
        """Return only the tiles that contain the given materialised points, pruning all other partitions."""
        cells = scratch.checkpoint(
            self.grid.place(points, *position_columns).select("cell").distinct(),
            "cells",
        )
        candidate_tiles = self.tiles.near(
            points, _coarse_cell_expr(self.grid, *position_columns)
        )
        return PreparedLayers(
            self.layers, candidate_tiles.join(cells, "cell", "left_semi"), self.grid
        )


def _coarse_cell_expr(grid: Grid, x: str, y: str) -> str:
    return f"floor({x} / {CELLS_PER_SIDE * grid.width}D), floor({y} / {CELLS_PER_SIDE * grid.height}D)"
