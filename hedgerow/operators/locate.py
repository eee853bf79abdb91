"""Spatial joins of points to areas: point-in-polygon, within-radius and nearest-area lookups.

An area contains a point if the point lies in its interior and not on its boundary. The points are
shuffled once regardless of the number of layers, and each input row produces one output row until
``locate`` explodes it into one row per area.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels import pieces
from hedgerow.kernels.arrays import sizes_to_offsets, reduce_by_key, run_start_mask
from hedgerow.operators.bundles import TILES, PointKernel, Tile, match_points
from hedgerow.operators.grid import Grid, expand_boxes
from hedgerow.operators.ground import PreparedLayers

POSITION_COLUMNS = ("eastings", "northings")
# Fractions of the radius that the nearest-area search tries in turn until it finds a match.
SEARCH_STEPS = (1 / 64, 1 / 16, 1 / 4, 1)
_MILLIMETRE = 0.001
_NEARBY_SCHEMA = "nearby array<struct<distance_m: double, area_code: string>>"


def containing_areas(
    points: DataFrame,
    ground: PreparedLayers,
    columns: Mapping[str, str],
    position: tuple[str, str] = POSITION_COLUMNS,
    like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add a column per layer with the sorted codes of the areas that contain each point.

    ``columns`` maps layer names to output column names. The points are scanned an extra time to
    detect spatial skew. If they are expensive to compute, pass a cheaper DataFrame with similar
    positions as ``like`` for that scan. With ``distinct``, duplicate points produce a single row.
    """
    layers = list(columns)

    def kernel(tile: Tile, x: np.ndarray, y: np.ndarray) -> list[pa.Array]:
        point_idx, area_idx = _find_containing_areas(tile, x, y)
        layer_masks = ((tile.layers == layer)[area_idx] for layer in layers)
        return [
            _group_by_point(point_idx[mask], tile.codes.take(area_idx[mask]), len(x))
            for mask in layer_masks
        ]

    added_schema = ", ".join(f"`{name}` array<string>" for name in columns.values())
    return match_points(
        points,
        position,
        ground.bundles_of(*layers),
        ground.grid,
        kernel,
        added_schema,
        like,
        distinct,
    )


def explode_area_codes(df: DataFrame, *columns: str) -> DataFrame:
    """Explode arrays of area codes into one row per combination. An empty array becomes null."""
    explode_exprs = {name: f"explode_outer(`{name}`) AS `{name}`" for name in columns}
    return df.selectExpr(*(explode_exprs.get(name, f"`{name}`") for name in df.columns))


def locate(
    points: DataFrame,
    ground: PreparedLayers,
    columns: Mapping[str, str],
    position: tuple[str, str] = POSITION_COLUMNS,
) -> DataFrame:
    """Add a column per layer with the containing area's code, or null. Overlapping areas produce one row each."""
    return explode_area_codes(
        containing_areas(points, ground, columns, position), *columns.values()
    )


def locate_single_area(
    points: DataFrame,
    ground: PreparedLayers | None,
    columns: Mapping[str, str],
    position: tuple[str, str] = POSITION_COLUMNS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Like ``locate``, but keep only the smallest code where areas overlap.

    If ``ground`` is None, ``points`` must already have an array of codes per layer, in a column named after it.
    """
    located = (
        containing_areas(points, ground, columns, position, like)
        if ground
        else points.withColumnsRenamed(columns)
    )
    return located.withColumns({name: F.array_min(name) for name in columns.values()})


def with_areas_in_radius(
    points: DataFrame,
    ground: PreparedLayers,
    layer: str,
    radius: float,
    position: tuple[str, str] = POSITION_COLUMNS,
) -> DataFrame:
    """Add ``inside``, the sorted codes of the containing areas, and ``nearby``, the areas within ``radius`` metres.

    ``nearby`` holds structs of ``distance_m`` and ``area_code``. Distances are rounded to
    millimetres before being compared with the radius.
    """

    def kernel(tile: Tile, x: np.ndarray, y: np.ndarray) -> list[pa.Array]:
        point_idx, area_idx = _find_containing_areas(tile, x, y)
        nearby = _build_nearby_lists(
            tile, *_distances_within_radius(tile, x, y, radius), len(x)
        )
        return [_group_by_point(point_idx, tile.codes.take(area_idx), len(x)), nearby]

    return _match_within_radius(
        points,
        position,
        ground,
        layer,
        radius,
        kernel,
        f"inside array<string>, {_NEARBY_SCHEMA}",
    )


def with_nearest_area(
    points: DataFrame, ground: PreparedLayers, layer: str, radius: float
) -> DataFrame:
    """Add the nearest ``area_code`` within ``radius`` and its ``distance_m``; ties go to the smaller code."""

    def kernel(tile: Tile, x: np.ndarray, y: np.ndarray) -> list[pa.Array]:
        best_area = np.full(len(x), -1)
        best_distance = np.zeros(len(x))
        for fraction in SEARCH_STEPS:
            unmatched = np.flatnonzero(best_area < 0)
            point_idx, area_idx, distance = _distances_within_radius(
                tile, x[unmatched], y[unmatched], radius * fraction
            )
            order = np.lexsort([area_idx, distance, point_idx])
            best = order[run_start_mask(point_idx[order])]
            (
                best_area[unmatched[point_idx[best]]],
                best_distance[unmatched[point_idx[best]]],
            ) = (area_idx[best], distance[best])
        matched = np.flatnonzero(best_area >= 0)
        return [
            _build_nearby_lists(
                tile, matched, best_area[matched], best_distance[matched], len(x)
            )
        ]

    nearby_df = _match_within_radius(
        points, POSITION_COLUMNS, ground, layer, radius, kernel, _NEARBY_SCHEMA
    )
    nearest_df = nearby_df.withColumn("nearest", F.array_min("nearby"))
    return nearest_df.select(*points.columns, "nearest.area_code", "nearest.distance_m")


def find_points_near_other_areas(
    points: DataFrame, ground: PreparedLayers, layer: str, radius: float
) -> DataFrame:
    """Pair each point that is inside an area with every other ``area_code`` within ``radius``.

    ``own_code`` is the code of the containing area, or the smallest code if there are several.
    """
    nearby_df = with_areas_in_radius(points, ground, layer, radius)
    exploded_df = nearby_df.selectExpr(
        *points.columns, "array_min(inside) AS own_code", "inline(nearby)"
    )
    return exploded_df.where("area_code != own_code")


def _match_within_radius(
    points: DataFrame,
    position: tuple[str, str],
    ground: PreparedLayers,
    layer: str,
    radius: float,
    kernel: PointKernel,
    columns: str,
) -> DataFrame:
    """Run ``match_points`` against a layer's pieces within ``radius``, on a grid fitted to the expanded boxes."""
    ground.layers.require_metric()
    bundles, grid = Grid.store_and_fit(
        expand_boxes(ground.bundles_of(layer), radius + _MILLIMETRE), TILES
    )
    return match_points(points, position, bundles, grid, kernel, columns)


def _distances_within_radius(
    tile: Tile, x: np.ndarray, y: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return the sorted point and area indices of pairs within ``radius``, and their distances rounded to 1 mm."""
    candidates = _iter_candidates(tile, x, y, radius + _MILLIMETRE)
    batch_minima = [
        reduce_by_key(np.minimum, key, pieces.distance(*pair))
        for key, *pair in candidates
    ]
    key, distance = reduce_by_key(np.minimum, *map(np.concatenate, zip(*batch_minima)))
    in_radius = distance.round(3) <= radius
    return *np.divmod(key[in_radius], max(len(tile.codes), 1)), distance[
        in_radius
    ].round(3)


def _build_nearby_lists(
    tile: Tile,
    point_idx: np.ndarray,
    area: np.ndarray,
    distance: np.ndarray,
    points: int,
) -> pa.Array:
    matches = pa.StructArray.from_arrays(
        [distance, tile.codes.take(area)], ["distance_m", "area_code"]
    )
    return _group_by_point(point_idx, matches, points)


def _iter_candidates(
    tile: Tile, x: np.ndarray, y: np.ndarray, reach: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(key, pieces, x, y)`` batches for points within ``reach`` of a piece's bounding box.

    ``key`` encodes each (point, area) pair as a single integer.
    """
    yield tile.area[:0], tile.pieces[:0], x[:0], y[:0]
    if len(tile.pieces):
        expanded_boxes = tile.boxes + np.array([[-reach], [-reach], [reach], [reach]])
        band_index = pieces.BandIndex(expanded_boxes)
        for piece_idx, point_idx in pieces.meeting(
            band_index.lay_out(expanded_boxes),
            band_index.lay_out(np.array([x, y, x, y])),
        ):
            yield point_idx * len(tile.codes) + tile.area[piece_idx], tile.pieces.take(
                piece_idx
            ), x[point_idx], y[point_idx]


def _find_containing_areas(
    tile: Tile, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted point and area indices of all pairs where the area contains the point."""
    keys = [
        key[pieces.holds(*pair)] for key, *pair in _iter_candidates(tile, x, y, 0.0)
    ]
    return np.divmod(np.sort(np.concatenate(keys)), max(len(tile.codes), 1))


def _group_by_point(point_idx: np.ndarray, values: pa.Array, points: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(point_idx, minlength=points)), values
    )
