"""Spatial joins on bundles: rows that each pack a few neighbouring pieces of one area.

Bundle size is bounded regardless of an area's complexity, so a very large area is split across many tasks.
Bundles and points are shuffled to the grid tiles they intersect, and each tile's pieces are then
compared with vectorised operations. Shuffling bundles is what makes this fast: with one row per piece,
sorting costs several times more than the geometry computation itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hedgerow.functions.geometry import BBOX_COLUMNS
from hedgerow.kernels import packing
from hedgerow.kernels import pieces as planar
from hedgerow.kernels.arrays import (
    split_by_weight,
    expand_runs,
    reduce_by_key,
    run_start_mask,
)
from hedgerow.kernels.sweep import Trapezoids
from hedgerow.operators.batches import (
    BYTES_PER_CALL,
    KernelOutput,
    bytes_per_row,
    distinct_rows,
    coalesce_batches,
    runs,
    spread,
    deduplicate_within_batches,
)
from hedgerow.operators.grid import Grid, CellSizing
from hedgerow.operators.layers import require_columns
from hedgerow.operators.pairs import PAIR_KEY, Pair
from hedgerow.operators.skew import salted
from hedgerow.session import ship_package

PIECES_PER_BUNDLE = 128
# Work per tile grows roughly linearly, so tiles are large. The `crowded` threshold is at most 30 MB of pieces.
TILES = CellSizing(cell_to_box=6.0, crowded=4000)
# Number of points from one tile to buffer per kernel call.
POINTS_PER_CALL = 1 << 17
# Packed pieces expand to several times their size when unpacked.
PACKED_BYTES_PER_CALL = BYTES_PER_CALL // 4

BUNDLE_SCHEMA = """min_x double, min_y double, max_x double, max_y double,
            area double, moment_x double, moment_y double, pieces binary"""
_PACKED_COLUMNS = ("layer", "area_code", "pieces")

Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]
PointKernel = Callable[["Tile", np.ndarray, np.ndarray], Sequence[pa.Array]]


def pack_bundles(
    pieces: np.ndarray, owner: np.ndarray, part: np.ndarray
) -> KernelOutput:
    """Pack consecutive pieces with the same owner and part into the columns of ``BUNDLE_SCHEMA``."""
    sizes = np.diff(np.flatnonzero(run_start_mask(owner, part)), append=len(pieces))
    starts = np.flatnonzero(expand_runs(sizes)[1] % PIECES_PER_BUNDLE == 0)
    mins, maxs = np.split(planar.boxes(pieces), 2)
    bbox = [
        *np.minimum.reduceat(mins, starts, axis=1),
        *np.maximum.reduceat(maxs, starts, axis=1),
    ]
    sums = [
        np.add.reduceat(values, starts) for values in planar.area_and_moments(pieces)
    ]
    return owner[starts], [
        *bbox,
        *sums,
        packing.pack(pieces, np.diff(starts, append=len(pieces))),
    ]


def pack_trapezoid_bundles(trapezoids: Trapezoids) -> KernelOutput:
    """Pack trapezoids into bundles for overlays only: points on a vertical side are not treated as inside."""
    return pack_bundles(
        planar.pieces_from_columns(*trapezoids.corners()),
        trapezoids.owner,
        trapezoids.polygon,
    )


def filter_pieces_to_box(tiles: DataFrame, margin: float) -> DataFrame:
    """Filter each row's ``pieces`` to those within ``margin`` of its bounding box, or null if none remain."""

    def filter_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        pieces, sizes = packing.unpack(rows["pieces"].to_pylist())
        row_idx = expand_runs(sizes)[0]
        boxes = planar.boxes(pieces)
        mins, maxs = np.split(
            np.array([rows[name].to_numpy()[row_idx] for name in BBOX_COLUMNS]), 2
        )
        nearby_idx = np.flatnonzero(
            ((boxes[:2] <= maxs + margin) & (boxes[2:] >= mins - margin)).all(axis=0)
        )
        sizes = np.bincount(row_idx[nearby_idx], minlength=len(rows))
        packed = iter(packing.pack(pieces.take(nearby_idx), sizes[sizes > 0]))
        filtered = pa.array(
            [next(packed) if size else None for size in sizes], pa.binary()
        )
        return rows.set_column(
            rows.schema.get_field_index("pieces"), "pieces", filtered
        )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_weight(
                bytes_per_row(batch["pieces"]), PACKED_BYTES_PER_CALL
            ):
                yield filter_batch(batch[start:end])

    ship_package(tiles.sparkSession)
    return tiles.mapInArrow(filter_partition, tiles.schema.toNullable())


@dataclass(frozen=True)
class Tile:
    """The unpacked bundles of one tile. Areas are indexed in order of layer and code."""

    pieces: np.ndarray
    boxes: np.ndarray
    area: np.ndarray
    """The area index of each piece."""
    layers: np.ndarray
    codes: pa.Array

    @classmethod
    def unpack(cls, bundles: pa.Table) -> Tile:
        """Build a tile from a table of layer, area code and packed pieces, in that order."""
        layers, codes, packed = (column.to_pylist() for column in bundles.columns)
        areas = sorted(set(zip(layers, codes)))
        area_to_index = {area: index for index, area in enumerate(areas)}
        pieces, sizes = packing.unpack(packed)
        area = np.repeat(
            np.array(
                [area_to_index[area] for area in zip(layers, codes)], dtype=np.int64
            ),
            sizes,
        )
        area_keys = np.array(areas, dtype=object).reshape(-1, 2)
        return cls(
            pieces,
            planar.boxes(pieces),
            area,
            area_keys[:, 0],
            pa.array(area_keys[:, 1], pa.string()),
        )

    def pair_totals(
        self,
        bbox: Sequence[float],
        measure: Measure,
        pairs: Sequence[Pair] | None,
        touching: bool,
    ) -> dict[str, pa.Array]:
        """Compute this tile's partial sums for ``sum_over_pairs``."""
        mins, maxs = np.reshape(bbox, (2, 2, 1))
        in_tile = ((self.boxes[:2] < maxs) & (self.boxes[2:] >= mins)).all(axis=0)
        starts_x, starts_y = self.boxes[:2] >= mins
        bands = planar.BandIndex(self.boxes, open_sides=not touching)
        layouts = {
            layer: bands.lay_out(
                self.boxes, in_tile & (self.layers == layer)[self.area]
            )
            for layer in set(self.layers)
        }
        layer_pairs = [
            pair
            for pair in pairs or zip(layouts, layouts)
            if set(pair) <= layouts.keys()
        ]

        partial_sums = [(self.area[:0], np.empty(0))]
        for left, right in layer_pairs:
            for i, j in planar.meeting(layouts[left], layouts[right]):
                # Avoid double counting: a pair belongs to the tile containing the south-west corner of its box overlap.
                owned = (starts_x[i] | starts_x[j]) & (starts_y[i] | starts_y[j])
                owned = np.flatnonzero(
                    owned if pairs else owned & (self.area[i] < self.area[j])
                )
                i, j = i[owned], j[owned]
                values = measure(self.pieces.take(i), self.pieces.take(j))
                positive = np.flatnonzero(values > 0)
                keys = self.area[i[positive]] * len(self.codes) + self.area[j[positive]]
                partial_sums.append(
                    reduce_by_key(np.add, keys, values[positive].astype(float))
                )
        keys, totals = reduce_by_key(np.add, *map(np.concatenate, zip(*partial_sums)))
        sides = np.divmod(keys, len(self.codes))
        key_arrays = *(
            pa.array(self.layers[side], pa.string()) for side in sides
        ), *map(self.codes.take, sides)
        return dict(zip(PAIR_KEY, key_arrays), total=pa.array(totals))


def sum_over_pairs(
    bundles: DataFrame,
    grid: Grid,
    measure: Measure,
    pairs: Sequence[Pair] | None,
    touching: bool = False,
) -> DataFrame:
    """Sum the positive values of a measure over pieces with intersecting boxes, as a ``total`` per left and right area.

    If no layer ``pairs`` are given, each layer is self-joined, with the smaller code on the left.
    Set ``touching`` if the measure can be positive for pieces that only share a vertical side.
    """
    tiles, block_cols = grid.tile(bundles, *_PACKED_COLUMNS), ()
    if grid.stacked:
        # Stacked areas cannot be partitioned spatially. Hash them into blocks instead
        # and process each pair of blocks as a separate group.
        tiles = tiles.join(
            grid.stacked.drop("cell"), list(BBOX_COLUMNS), "left"
        ).fillna(1, "times")
        block_cols = "times", "low", "high"
        salt = _salt_expr("area_code")
        replicated = tiles.selectExpr("*", "explode(sequence(0, times - 1)) AS other")
        tiles = replicated.selectExpr(
            "*", f"least({salt}, other) AS low", f"greatest({salt}, other) AS high"
        )

    def join_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sums = Tile.unpack(rows.select(_PACKED_COLUMNS)).pair_totals(
            [k.as_py() for k in key[:4]], measure, pairs, touching
        )
        return pa.table(
            sums
            | {
                name: pa.repeat(value, len(sums["total"]))
                for name, value in zip(block_cols, key[4:])
            }
        )

    ship_package(bundles.sparkSession)
    columns = (
        *(f"{name} string" for name in PAIR_KEY),
        "total double",
        *(f"{name} bigint" for name in block_cols),
    )
    totals = (
        spread(tiles, *BBOX_COLUMNS, *block_cols)
        .groupBy(*BBOX_COLUMNS, *block_cols)
        .applyInArrow(join_tile, ", ".join(columns))
    )
    if block_cols:
        left, right = map(_salt_expr, PAIR_KEY[2:])
        totals = totals.where(
            f"least({left}, {right}) = low AND greatest({left}, {right}) = high"
        )
    return totals.groupBy(*PAIR_KEY).agg(F.expr("sum(total) AS total"))


def _salt_expr(code: str) -> str:
    return f"pmod(xxhash64({code}), times)"


def match_points(
    points: DataFrame,
    position: tuple[str, str],
    bundles: DataFrame,
    grid: Grid,
    kernel: PointKernel,
    columns: str,
    like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add the array ``columns`` that a kernel computes from each point's tile, x and y (nulls are passed as NaN).

    Each tile's bundles are sorted before its points, which are then streamed in batches, so memory stays
    bounded however many points share a location. Skewed tiles are salted across several tasks. If given,
    ``like`` is a cheaper table with a similar spatial distribution that is used to detect the skew.
    With ``distinct``, points are deduplicated. Duplicates land in the same tile, which avoids an extra shuffle.
    """
    require_columns(points, position, "the point table")
    if distinct:
        points = (
            distinct_rows(points)
            if grid.stacked
            else deduplicate_within_batches(points)
        )
    point_cells = grid.place(points, *position)
    bundle_cells = grid.cover(
        bundles, *(f"{name} AS _{name}" for name in _PACKED_COLUMNS)
    )
    sample = None if like is None else grid.place(like, *position)
    if not grid.stacked:
        return _match_in_cells(
            point_cells, position, bundle_cells, kernel, columns, sample, distinct
        )

    # Hash stacked areas into blocks, replicate each distinct point in those cells to every
    # block, then merge the per-block matches.
    stacked = grid.stacked.select("cell", "times")
    unstacked = [
        side.join(stacked, "cell", "left_anti") for side in (point_cells, bundle_cells)
    ]
    distinct = (
        point_cells.join(stacked, "cell")
        .groupBy(*point_cells.columns, "times")
        .agg(F.count("*").alias("_copies"))
    )
    replicated = distinct.withColumn(
        "cell",
        F.expr("explode(transform(sequence(0L, times - 1), b -> xxhash64(cell, b)))"),
    )
    blocks = bundle_cells.join(stacked, "cell").withColumn(
        "cell", F.expr(f"xxhash64(cell, {_salt_expr('_area_code')})")
    )
    matches = _match_in_cells(
        replicated.drop("times"), position, blocks.drop("times"), kernel, columns
    )
    merge_aggs = (
        F.sort_array(F.flatten(F.collect_list(name))).alias(name)
        for name in StructType.fromDDL(columns).names
    )
    merged = matches.groupBy(*points.columns, "_copies").agg(*merge_aggs)
    with_duplicates = merged.withColumn(
        "_copies", F.expr("explode(sequence(1L, _copies))")
    ).drop("_copies")
    return _match_in_cells(
        unstacked[0], position, unstacked[1], kernel, columns, sample
    ).unionByName(with_duplicates)


def _match_in_cells(
    point_cells: DataFrame,
    position: tuple[str, str],
    bundle_cells: DataFrame,
    kernel: PointKernel,
    columns: str,
    sample: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    passthrough_fields = [
        field for field in point_cells.schema.toNullable() if field.name != "cell"
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(columns).fields)
    point_cols = [field.name for field in passthrough_fields]
    bundle_cols = [f"_{name}" for name in _PACKED_COLUMNS]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_runs in groupby(
            runs(batches, "_order"), key=lambda run: run[0] >> 1
        ):
            bundle_tables, tile = [], None
            for is_point, group in groupby(tile_runs, key=lambda run: run[0] & 1):
                for rows in coalesce_batches(
                    (batch for _, batch in group), lambda b: len(b) / POINTS_PER_CALL
                ):
                    if not is_point:
                        bundle_tables.append(rows)
                        continue
                    tile = tile or Tile.unpack(
                        pa.concat_tables([rows[:0], *bundle_tables]).select(bundle_cols)
                    )
                    x, y = (rows[name].to_numpy().astype(float) for name in position)
                    yield from pa.table(
                        [*rows.select(point_cols).columns, *kernel(tile, x, y)],
                        schema.names,
                    ).to_batches()

    point_cells, bundle_cells = salted(
        point_cells, bundle_cells, "cell", sample, copies_meet=distinct
    )
    # A single integer key orders by tile, with bundles before points, which lets Spark use radix sort.
    sort_key = "shiftleft(salted_key, 1) | int(_pieces IS NULL) AS _order"
    combined = point_cells.unionByName(
        bundle_cells, allowMissingColumns=True
    ).selectExpr("* EXCEPT (cell, salted_key)", sort_key)
    tile_key = F.shiftright("_order", 1)
    combined = spread(combined, tile_key)
    if distinct:
        # The tile key tells Spark that duplicates are already co-located; a unique ID exempts bundles from deduplication.
        bundle_id = (
            "IF(_pieces IS NULL, NULL, monotonically_increasing_id()) AS _number"
        )
        combined = (
            combined.select("*", tile_key.alias("_tile"), F.expr(bundle_id))
            .distinct()
            .select(combined.columns)
        )
    ship_package(point_cells.sparkSession)
    return combined.sortWithinPartitions("_order").mapInArrow(match_partition, schema)
