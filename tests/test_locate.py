import random
from collections import Counter
from functools import reduce
from itertools import product

import pytest
from pyspark.sql import functions as F

from hedgerow.functions.systems import EPSG_WGS84
from hedgerow.operators import lookups
from hedgerow.operators.grid import Grid, CellSizing
from hedgerow.operators.ground import PreparedLayers, trapezoids
from hedgerow.operators.layers import Layers
from hedgerow.operators.locate import (
    with_areas_in_radius,
    containing_areas,
    locate,
    locate_single_area,
    with_nearest_area,
)
from hedgerow.operators.skew import skew_join, salted
from hedgerow.session import create_local_dataframe
from tests import brute
from tests.shapes import (
    DIAMOND,
    DONUT,
    L_SHAPE,
    ORIGIN,
    SLIT,
    SPIKED,
    SQUARE,
    SELF_INTERSECTING,
    non_empty_areas,
    rectangle,
    random_degenerate_areas,
)
from tests.support import assert_same_rows, make_layers, to_tuples

LATTICE = list(product(*(range(start - 1, start + 18) for start in ORIGIN)))


def make_points(spark, positions):
    return create_local_dataframe(spark, positions, "eastings bigint, northings bigint")


def test_containment_includes_interior_and_excludes_boundary(spark):
    shapes = dict(
        donut=DONUT,
        ell=L_SHAPE,
        diamond=DIAMOND,
        spiked=SPIKED,
        slit=SLIT,
        twisted=SELF_INTERSECTING,
    )
    cases = {
        ("donut", 10, 10): True,
        ("donut", 50, 50): False,
        ("donut", 25, 50): False,
        ("donut", 0, 0): False,
        ("ell", 60, 60): False,
        ("ell", 25, 50): True,
        ("ell", 50, 25): True,
        ("diamond", 10, 50): True,
        ("diamond", 25, 25): False,
        ("spiked", 125, -15): False,
        ("slit", 80, 20): True,
        ("twisted", 102, -2): False,
    }
    points = make_points(spark, {case[1:] for case in cases})
    matches = {
        (code, x, y)
        for x, y, code in to_tuples(
            locate(points, PreparedLayers.of(make_layers(spark, A=shapes)), {"A": "a"})
        )
    }
    assert {case: case in matches for case in cases} == cases


def test_locate_fans_out_on_overlaps_and_keeps_unmatched_and_duplicate_points(spark):
    prepared = PreparedLayers.of(
        make_layers(
            spark, A={"a2": SQUARE, "a1": L_SHAPE}, B={"b1": SQUARE, "b2": SQUARE}
        )
    )
    points = make_points(spark, [(10, 10), (500, 500), (500, 500), (None, 10)])
    columns = {"A": "a", "B": "b", "absent": "c"}
    unmatched_rows = [(500, 500, None, None, None)] * 2 + [(None, 10, None, None, None)]
    matched_rows = [(10, 10, a, b, None) for a in ("a1", "a2") for b in ("b1", "b2")]
    assert_same_rows(locate(points, prepared, columns), matched_rows + unmatched_rows)
    assert_same_rows(
        locate_single_area(points, prepared, columns), matched_rows[:1] + unmatched_rows
    )


def test_containment_is_exact_on_degenerate_polygons(spark, any_tiling):
    layers = {
        "A": random_degenerate_areas(1, "a", 40),
        "B": random_degenerate_areas(2, "b", 40),
    }
    actual = containing_areas(
        make_points(spark, LATTICE),
        PreparedLayers.of(make_layers(spark, **layers)),
        {"A": "a", "B": "b"},
    )

    def get_containing_codes(areas, point):
        return [
            code
            for code, shape in non_empty_areas(areas).items()
            if brute.inside(shape, point)
        ]

    assert_same_rows(
        actual,
        [
            (*point, *(get_containing_codes(areas, point) for areas in layers.values()))
            for point in LATTICE
        ],
    )


def test_point_to_area_distances_match_brute_force(spark, any_tiling):
    areas = random_degenerate_areas(3, "a", 12)
    radius = 2.0
    points = make_points(spark, LATTICE)
    prepared = PreparedLayers.of(make_layers(spark, A=areas))
    nearby_df = with_areas_in_radius(points, prepared, "A", radius)
    expected = []
    for code, shape in non_empty_areas(areas).items():
        boundary = brute.outline(shape)
        for point in LATTICE if boundary else []:
            distance = (
                0.0
                if brute.inside(shape, point)
                else min(brute.distance_to_edge(point, *edge) for edge in boundary)
            )
            expected += [(*point, round(distance, 3), code)] * (
                round(distance, 3) <= radius
            )
    assert_same_rows(
        nearby_df.selectExpr("eastings", "northings", "inline(nearby)"), expected
    )
    expected_nearest = [
        min((row for row in expected if row[:2] == point), default=(*point, None, None))
        for point in LATTICE
    ]
    nearest_df = with_nearest_area(points, prepared, "A", radius)
    assert_same_rows(
        nearest_df.select(*points.columns, "distance_m", "area_code"), expected_nearest
    )


def test_stacked_areas_are_joined_in_blocks_and_duplicate_points_are_preserved(spark):
    layers = make_layers(
        spark,
        A={f"a{i}": SQUARE for i in range(10)} | {"far": rectangle(900, 0, 999, 99)},
    )
    prepared = PreparedLayers(
        layers,
        *Grid.store_and_fit(trapezoids(layers), CellSizing(cell_to_box=2.0, crowded=3)),
    )
    assert to_tuples(prepared.grid.stacked.select("times")) == [(4,)]
    actual = containing_areas(
        make_points(spark, [(5, 5), (5, 5), (0, 5), (950, 5), (None, 5)]),
        prepared,
        {"A": "a"},
    )
    stacked_rows = [(5, 5, [f"a{i}" for i in range(10)])] * 2
    assert_same_rows(
        actual, [*stacked_rows, (0, 5, []), (950, 5, ["far"]), (None, 5, [])]
    )


def test_proxy_points_are_truncated_centroids(spark):
    shapes = {
        "ell": L_SHAPE,
        "whole": rectangle(400_001, 900_003, 400_007, 900_009),
        "twisted": SELF_INTERSECTING,
        "empty": [],
    }
    actual = lookups.proxy_points(
        trapezoids(make_layers(spark, A=shapes | {"west": rectangle(-5, -5, 0, 0)}))
    )
    assert_same_rows(
        actual,
        [
            ("ell", 41, 41),
            ("whole", 400_004, 900_006),
            ("twisted", 50, 50),
            ("west", -2, -2),
        ],
    )


def test_merge_lookups_keeps_all_postcodes_and_rejects_empty_list(spark):
    first = create_local_dataframe(
        spark, [("p1", "a"), ("p2", "b")], "postcode string, first string"
    )
    second = create_local_dataframe(
        spark, [("p2", "x"), ("p3", "y")], "postcode string, second string"
    )
    assert_same_rows(
        lookups.merge_lookups([first, second]),
        [("p1", "a", None), ("p2", "b", "x"), ("p3", None, "y")],
    )
    with pytest.raises(ValueError, match="no lookup"):
        lookups.merge_lookups([])


def test_merge_lookups_matches_chained_full_joins_with_one_shuffle(spark):
    rng = random.Random(0)

    def make_lookup(index):
        keys = [None, *"abcdefghij"]
        codes = [None, "x", "y", "z"]
        rows = [
            (rng.choice(keys), rng.choice(codes), rng.choice([None, 1]))
            for _ in range(16)
        ]
        return create_local_dataframe(
            spark, rows, f"postcode string, `layer.{index}` string, rank{index} int"
        )

    lookup_dfs = [make_lookup(index) for index in range(4)]
    merged = lookups.merge_lookups(lookup_dfs)
    joined = reduce(
        lambda left, right: left.join(right, "postcode", "full"), lookup_dfs
    )
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert merged.dtypes == joined.dtypes and Counter(merged.collect()) == Counter(
        joined.collect()
    )


def test_layers_require_id_column_and_common_crs(spark):
    layers = make_layers(spark, A={"a": SQUARE})
    with pytest.raises(ValueError, match="lacks the columns"):
        Layers.declare(layers.areas, "code")
    with pytest.raises(ValueError, match="common coordinate system"):
        layers + layers.converted_to(EPSG_WGS84)


def test_dense_cells_are_subdivided_until_within_threshold(spark):
    sparse_boxes = [
        (x, y, x + 1000, y + 1000) for x, y in product(range(0, 20_000, 1000), repeat=2)
    ]
    dense_boxes = [(x, y, x + 1, y + 1) for x, y in product(range(20), repeat=2)]
    boxes = create_local_dataframe(
        spark,
        sparse_boxes + dense_boxes,
        "min_x double, min_y double, max_x double, max_y double",
    )
    stored, grid = Grid.store_and_fit(boxes, CellSizing(cell_to_box=2.0, crowded=30))
    assert grid.divisions
    assert (
        max(
            Counter(
                row[-1] for row in to_tuples(grid.place(stored, "min_x", "min_y"))
            ).values()
        )
        <= 30
    )
    expected_pair_count = sum(
        brute.bounding_boxes_intersect(a, b)
        for a, b in product(sparse_boxes + dense_boxes, repeat=2)
    )
    assert grid.pairs(stored, stored).count() == expected_pair_count


def test_salting_splits_hot_key_and_preserves_join_result(spark, salting):
    facts = spark.range(90).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END")
    )
    dimension = spark.range(-1, 40).selectExpr("id AS key", "id * 2 AS value")
    rows_per_key = Counter(
        row[0]
        for row in to_tuples(salted(facts, dimension, "key")[0].select("salted_key"))
    )
    assert max(rows_per_key.values()) < 10
    assert_same_rows(
        skew_join(facts, dimension, "key"), facts.join(dimension, "key", "left")
    )
