import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedgerow.kernels import packing, pieces
from hedgerow.operators import borders, bundles, gaps, reshape, skew
from hedgerow.operators.grid import CellSizing
from hedgerow.plans import overlaps
from hedgerow.session import create_local_dataframe
from hedgerow.sources.inputs import InputTables
from tests import brute
from tests.shapes import DONUT, SELF_TOUCHING, rectangle
from tests.support import assert_same_rows, make_layers, to_tuples

NEIGHBOUR_OFFSETS = ((0, 1), (1, 0), (0, -1), (-1, 0))


def flood_fill_gaps(covered, size):
    """Flood-fill the gaps enclosed by covered unit cells and yield one row per gap, with coordinates scaled by 10."""
    unvisited = set(product(range(-1, size + 1), repeat=2)) - covered
    while unvisited:
        gap, stack = set(), [unvisited.pop()]
        while stack:
            gap.add(cell := stack.pop())
            neighbours = unvisited & {
                (cell[0] + dx, cell[1] + dy) for dx, dy in NEIGHBOUR_OFFSETS
            }
            unvisited -= neighbours
            stack += neighbours
        adjacent_codes = [
            f"{x} {y}"
            for x, y in covered
            & {(x + dx, y + dy) for x, y in gap for dx, dy in NEIGHBOUR_OFFSETS}
        ]
        xs, ys = zip(*gap)
        if (-1, -1) not in gap:
            bbox = (
                10.0 * bound for bound in (min(xs), min(ys), max(xs) + 1, max(ys) + 1)
            )
            yield "squares", 100.0 * len(gap), *bbox, len(adjacent_codes), min(
                adjacent_codes
            )


def test_finds_gaps_across_small_and_subdivided_tiles(spark, monkeypatch):
    monkeypatch.setattr(gaps, "TILES", CellSizing(cell_to_box=0.7, crowded=3))
    covered = set(random.Random(0).sample(list(product(range(14), repeat=2)), 105))
    corners = product(range(0, 105, 5), repeat=2)
    shore = {
        f"r{x} {y}": rectangle(x, y, x + 5, y + 5)
        for x, y in corners
        if {x, y} & {0, 100}
    }
    layers = make_layers(
        spark,
        squares={
            f"{x} {y}": rectangle(10 * x, 10 * y, 10 * x + 10, 10 * y + 10)
            for x, y in covered
        },
        island={"land": DONUT, "isle": rectangle(40, 40, 60, 60)},
        pinched={"bay": SELF_TOUCHING},
        lake=shore,
    )
    point_rows = [
        ("in", 50, 30),
        ("in", 50, 30),
        ("on the isle", 50, 50),
        ("on the shore", 25, 30),
        ("out", -3, 2),
    ]
    points_df = create_local_dataframe(
        spark, point_rows, "postcode string, eastings bigint, northings bigint"
    )
    actual = to_tuples(gaps.find_enclosed_gaps(layers, points_df, 0.01))
    assert_same_rows(
        [row[:-1] for row in actual if row[0] == "squares"],
        flood_fill_gaps(covered, 14),
    )
    assert_same_rows(
        [row for row in actual if row[0] != "squares"],
        [
            ("island", 2100.0, 25.0, 25.0, 75.0, 75.0, 2, "isle", 1),
            ("pinched", 800.0, 30.0, 0.0, 70.0, 40.0, 1, "bay", 1),
            ("lake", 9025.0, 5.0, 5.0, 100.0, 100.0, 76, "r0 10", 3),
        ],
    )


def test_every_dissolved_layer_hole_has_a_gap_with_matching_bbox(spark, data):
    gap_rows = overlaps.layer_gap_audit(spark, data.folder).collect()
    dissolved_df = reshape.dissolve(
        InputTables(spark, data.folder).layers().areas, ["layer"]
    ).where(F.col("hole_count") > 0)
    polygons = [
        (row.layer, rings)
        for row in dissolved_df.collect()
        for rings in brute.from_wkb(row.geometry)
    ]
    holes = [(layer, hole) for layer, rings in polygons for hole in rings[1:]]
    assert holes
    for layer, hole in holes:
        xs, ys = zip(*hole)
        bbox = pytest.approx((min(xs), min(ys), max(xs), max(ys)), abs=1e-4)
        assert any(gap.layer == layer and gap[2:6] == bbox for gap in gap_rows)


def test_prunes_areas_and_postcodes_far_from_any_gap(spark, monkeypatch):
    area_dfs = []
    point_dfs = []
    original_outlines = borders.outlines
    original_locate = gaps.locate
    monkeypatch.setattr(
        borders,
        "outlines",
        lambda layers: area_dfs.append(layers.areas) or original_outlines(layers),
    )
    monkeypatch.setattr(
        gaps,
        "locate",
        lambda points, *args: point_dfs.append(points)
        or original_locate(points, *args),
    )
    corners = list(product(range(0, 300, 10), repeat=2))
    layers = make_layers(
        spark,
        A={
            f"{x} {y}": rectangle(x, y, x + 10, y + 10)
            for x, y in corners
            if not x == y == 70
        },
    )
    point_rows = [(f"{x} {y}", x + 5, y + 5) for x, y in corners]
    points_df = create_local_dataframe(
        spark, point_rows, "postcode string, eastings bigint, northings bigint"
    )
    assert_same_rows(
        gaps.find_enclosed_gaps(layers, points_df, 0.01),
        [("A", 100.0, 70.0, 70.0, 80.0, 80.0, 4, "60 70", 1)],
    )
    assert sum(df.where("area_code RLIKE '^[0-9]'").count() for df in area_dfs) == 8
    assert sum(df.count() for df in point_dfs) < len(point_rows) / 10


def test_filter_keeps_only_pieces_that_intersect_the_tile(spark):
    left_x = np.arange(0.0, 1000, 10)
    ones = np.ones(100)
    strip = pieces.pieces_from_columns(
        left_x, left_x + 10, ones, ones, 5 * ones, 5 * ones, left_x > 300
    )
    (packed,) = packing.pack(strip, np.array([100]))
    rows = [(packed, 300.5, min_y, 339.5, min_y + 40) for min_y in (0.0, 5.5, 6.5)]
    tiles_df = create_local_dataframe(
        spark,
        rows,
        "pieces binary, min_x double, min_y double, max_x double, max_y double",
    )
    for input_df in tiles_df, tiles_df.coalesce(1):
        pieces_by_min_y = dict(
            to_tuples(
                bundles.filter_pieces_to_box(input_df, 1.0).select("min_y", "pieces")
            )
        )
        assert pieces_by_min_y.pop(6.5) is None
        assert [
            packing.unpack([data])[0].tolist() for data in pieces_by_min_y.values()
        ] == [strip[29:35].tolist()] * 2


@pytest.mark.parametrize("words, most", [(1 << 18, 21), (1, 400)])
def test_key_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "SCREEN_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("coalesce(key, 0) % 50 = 0")
    actual = to_tuples(skew.prefilter_by_keys(df, keys_df.union(keys_df), "key"))
    assert (
        set(actual) >= set(to_tuples(keys_df))
        and len(set(actual)) == len(actual) <= most
    )
