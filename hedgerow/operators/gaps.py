"""Detect gaps: regions enclosed by a layer but not covered by any of its areas.

This avoids computing the union of the whole layer. Each tile subtracts the area geometry from its own
rectangle, and the uncovered parts are merged across tiles wherever they share a border segment. Only
the areas and postcodes near an enclosed part are then shuffled for comparison with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.functions.geometry import BBOX_COLUMNS
from hedgerow.kernels.outline import valid_shapes
from hedgerow.kernels.packing import unpack
from hedgerow.kernels.pieces import corners
from hedgerow.kernels.shapes import Shapes
from hedgerow.operators import borders, graph, reshape
from hedgerow.operators.batches import spread
from hedgerow.operators.bundles import filter_pieces_to_box
from hedgerow.operators.grid import Grid, CellSizing, expand_boxes
from hedgerow.operators.ground import PreparedLayers, trapezoids
from hedgerow.operators.layers import Layers, require_columns
from hedgerow.operators.locate import POSITION_COLUMNS, locate
from hedgerow.operators.skew import prefilter_by_keys
from hedgerow.session import run_concurrently
from hedgerow.storage import scratch

TILES = CellSizing(cell_to_box=3.0, crowded=300)
# Offset tiles from their cells so that no whole-metre vertex or postcode lies on a tile boundary.
_GRID_OFFSET = 0.38196
# Geometry further than this from a cell cannot intersect its tile.
_SEARCH_MARGIN = 1.0
# Shorter shared borders are point contacts with rounding error.
_MIN_BORDER_LENGTH = 1e-6
# Prefix for the codes of uncovered parts, chosen to sort before all area codes.
_PART_MARKER = "\t"


def find_enclosed_gaps(layers: Layers, points: DataFrame, min_area: float) -> DataFrame:
    """Return each ``layer``'s gaps larger than ``min_area`` with their area, bounds, neighbours and postcode count.

    Gaps that touch only at a point are separate, and a bay closed off at a single point counts as a gap.
    """
    layers.require_metric()
    buffered = expand_boxes(
        trapezoids(layers).select("layer", "area_code", "pieces", *BBOX_COLUMNS),
        _SEARCH_MARGIN,
    )
    bundles, grid = Grid.store_and_fit(buffered, TILES)
    parts = scratch.checkpoint(_find_uncovered_parts(bundles, grid), "parts")

    is_sea = F.max("is_open").alias("is_sea")
    components = graph.connected_components(
        parts.drop("geometry"), _find_adjacent_pairs(parts), is_sea
    )
    enclosed = scratch.checkpoint(components.where("NOT is_sea"), "enclosed")
    bbox_aggs = (F.expr(f"{bound[:3]}({bound}) AS {bound}") for bound in BBOX_COLUMNS)
    gaps = enclosed.groupBy("layer", "group_code").agg(
        F.sum("area").alias("gap_area"), *bbox_aggs
    )
    shapes = prefilter_by_keys(
        parts.select(layers.areas.columns), enclosed, "area_code"
    )
    shapes = scratch.checkpoint(
        shapes.join(enclosed, "area_code", "left_semi"), "shapes"
    )

    adjacency, gap_points = run_concurrently(
        points.sparkSession,
        lambda: _find_adjacent_pairs(
            shapes.unionByName(_find_candidate_areas(enclosed, layers, bundles, grid))
        ),
        lambda: _find_points_in_parts(shapes, points),
    )
    gap_borders = adjacency.where(~F.col("code_b").startswith(_PART_MARKER)).join(
        enclosed, F.expr("code_a = area_code")
    )
    neighbours = gap_borders.groupBy("group_code").agg(
        F.count_distinct("code_b").alias("neighbour_count"),
        F.min("code_b").alias("first_neighbour"),
    )
    gap_points = gap_points.join(enclosed, "area_code")
    counts = gap_points.groupBy("group_code").agg(
        F.count_distinct("postcode").alias("postcode_count")
    )
    gap_stats = (
        gaps.join(neighbours, "group_code")
        .join(counts, "group_code", "left")
        .fillna(0, "postcode_count")
    )
    return gap_stats.where(F.round("gap_area", 8) > min_area).drop("group_code")


def _find_adjacent_pairs(shapes: DataFrame) -> DataFrame:
    """Return pairs of parts or areas in the same layer that share a border segment, with ``code_a`` < ``code_b``."""
    outlines = borders.outlines(Layers.declare(shapes, "area_code", F.col("layer")))
    return borders.compute_adjacency(*outlines).where(
        F.col("border_m") > _MIN_BORDER_LENGTH
    )


def _find_candidate_areas(
    parts: DataFrame, layers: Layers, bundles: DataFrame, grid: Grid
) -> DataFrame:
    """Return the areas that may border the given parts, based on the bounding boxes of their bundles."""
    bbox_matches = grid.pairs(
        parts.select("layer", *BBOX_COLUMNS), bundles.drop("pieces")
    ).where("a.layer = b.layer")
    candidate_keys = scratch.checkpoint(
        bbox_matches.select("b.layer", "b.area_code"), "near"
    )
    return prefilter_by_keys(layers.areas, candidate_keys, "layer", "area_code")


def _find_points_in_parts(parts: DataFrame, points: DataFrame) -> DataFrame:
    """Return the points inside the given parts, each with its part's ``area_code``.

    Points far from every part are filtered out before the shuffle.
    """
    require_columns(points, POSITION_COLUMNS, "the point table")
    prepared = PreparedLayers.of(Layers.declare(parts, "area_code", "gaps"))
    candidates = prefilter_by_keys(
        prepared.grid.place(points, *POSITION_COLUMNS),
        prepared.grid.cover(prepared.bundles),
        "cell",
    )
    return locate(candidates.drop("cell"), prepared, {"gaps": "area_code"}).where(
        "area_code IS NOT NULL"
    )


def _find_uncovered_parts(bundles: DataFrame, grid: Grid) -> DataFrame:
    """Return the connected parts of each tile that a layer does not cover. ``is_open`` flags known open sea."""
    cells = Grid(grid.width, grid.height).tile(bundles, "layer").distinct()

    # Each run of empty cells in a grid column becomes one tile. Tiles beyond the outermost occupied cells are sea.
    window = "OVER (PARTITION BY layer, min_x ORDER BY min_y)"
    windowed = cells.selectExpr(
        "*", f"lag(max_y) {window} AS below", f"lead(min_y) {window} AS above"
    )
    run_exprs = "max_y, coalesce(above, max_y + 1), above IS NULL, IF(below IS NULL, min_y - 1, min_y), min_y, true"
    empty_tiles = windowed.selectExpr(
        "layer", "min_x", "max_x", f"stack(2, {run_exprs}) AS (south, north, is_open)"
    )
    empty_tiles = empty_tiles.withColumnsRenamed(
        {"south": "min_y", "north": "max_y"}
    ).where("min_y < max_y")
    tiles = filter_pieces_to_box(grid.tile(bundles, "layer", "pieces"), _SEARCH_MARGIN)
    # A subdivided cell may also contain empty subcells.
    tiles = tiles.unionByName(grid.tile(expand_boxes(cells, -0.5), "layer"), True)
    tiles = tiles.unionByName(empty_tiles, allowMissingColumns=True).fillna(
        False, "is_open"
    )

    schema_ddl = (
        f"layer string, area_code string, is_open boolean, {reshape.SHAPE_STATS_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def subtract_pieces(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        layer, is_open, *bbox = (value.as_py() for value in key)
        pieces, _ = unpack(sorted(table["pieces"].drop_null().to_pylist()))
        indices, stats = reshape.describe_shapes(
            _uncovered_polygons(np.add(bbox, _GRID_OFFSET), pieces)
        )
        codes = [
            f"{_PART_MARKER}{layer} {bbox[0]} {bbox[1]} {index}" for index in indices
        ]
        return pa.table(
            [[layer] * len(codes), codes, [is_open] * len(codes), *stats],
            schema=arrow_schema,
        )

    group_keys = "layer", "is_open", *BBOX_COLUMNS
    return (
        spread(tiles, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(subtract_pieces, schema_ddl)
    )


def _uncovered_polygons(bbox: np.ndarray, pieces: np.ndarray) -> Shapes:
    """Subtract trapezoids from a rectangle and return one valid shape per connected part."""
    x, y = map(np.append, (bbox[[0, 2, 2, 0]], bbox[[1, 1, 3, 3]]), corners(pieces))
    ring_count = len(pieces) + 1
    diff = valid_shapes(
        Shapes.nested(
            x, y, np.full(ring_count, 4), np.array([ring_count]), np.array([1])
        )
    )
    return Shapes.nested(
        diff.x,
        diff.y,
        diff.ring_sizes,
        diff.polygon_sizes,
        np.ones_like(diff.polygon_sizes),
    )
