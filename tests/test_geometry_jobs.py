"""Check jobs that cannot be expressed in SQL against exact reference results or their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from hedgerow.functions.systems import EPSG_BRITISH_GRID
from hedgerow.operators.ground import PreparedLayers
from hedgerow.plans import converter, lookups, overlaps, people, seats
from hedgerow.sources.inputs import PUBLISHERS
from tests import brute
from tests.geodesy import grid_to_degrees
from tests.shapes import non_empty_areas
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def shapes(tiny):
    return non_empty_areas(tiny.shapes())


@pytest.fixture(scope="module")
def outlines(shapes):
    return {code: brute.outline(shape) for code, shape in shapes.items()}


def non_empty_small_areas(dataset):
    return [
        row["area_code"]
        for row in dataset.defined("ground_measures").to_pylist()
        if row["layer"] == "LSOA11"
    ]


def distinct_points(dataset):
    return {
        (row["postcode"], row["eastings"], row["northings"])
        for row in dataset.rows("postcode_points")
    }


def test_polygon_intersects_join_matches_brute_force(spark, tiny, shapes, outlines):
    expected = []
    new_seats = non_empty_areas(tiny.shapes("PARL25"))
    for code, shape in tiny.shapes("LSOA11").items():
        candidates = [
            s
            for s in new_seats
            if shape
            and brute.bounding_boxes_intersect(
                brute.bounding_box(shape), brute.bounding_box(shapes[s])
            )
        ]
        matches = [
            seat
            for seat in candidates
            if brute.intersects(shape, shapes[seat], (outlines[code], outlines[seat]))
        ]
        expected += [(code, seat) for seat in matches or [None]]
    assert_same_rows(overlaps.polygon_intersects_join(spark, tiny.folder), expected)


def test_postcode_to_seat_distances_match_brute_force(spark, tiny, shapes, outlines):
    bboxes = {
        code: brute.bounding_box(shapes[code])
        for code in non_empty_areas(tiny.shapes("PARL25"))
    }
    fallbacks = []
    near_border = []
    containment = {
        (x, y, code) for x, y, _, code in to_tuples(tiny.defined("containment"))
    }
    for postcode, x, y in distinct_points(tiny):
        if None in (x, y) or x == y == 0:
            continue
        containing = [code for code in bboxes if (x, y, code) in containment]
        candidates = [
            code
            for code in bboxes
            if not containing
            or brute.bounding_boxes_intersect(bboxes[code], (x, y) * 2, 11)
        ]
        distances = {
            code: round(
                min(brute.distance_to_edge((x, y), *e) for e in outlines[code]), 3
            )
            for code in candidates
        }
        if containing:
            distances |= dict.fromkeys(containing, 0.0)
            near_border += [
                (postcode, min(containing), c, dist)
                for c, dist in distances.items()
                if dist <= 10 and c != min(containing)
            ]
        else:
            nearest = min(
                ((dist, code) for code, dist in distances.items() if dist <= 500),
                default=(None, None),
            )
            fallbacks.append((postcode, *nearest[::-1]))
    assert_same_rows(lookups.near_border_postcodes(spark, tiny.folder), near_border)
    assert_same_rows(lookups.nearest_area_fallback(spark, tiny.folder), fallbacks)


def test_points_are_reprojected_and_assigned_to_published_seats(spark, tiny):
    def reproject(x, y):
        return (None, None) if None in (x, y) else grid_to_degrees(x, y)

    points = [
        (row["postcode"], *reproject(row["eastings"], row["northings"]))
        for row in tiny.rows("postcode_points")
    ]
    assert_same_rows(lookups.reproject_points(spark, tiny.folder), points)

    published_seats = [
        (publisher, row[publisher.name], brute.from_wkb(row["geometry"]))
        for table, publisher in PUBLISHERS.items()
        for row in tiny.rows(table)
    ]
    assignments = {
        row.postcode: row
        for row in lookups.assign_points_in_degrees(spark, tiny.folder).collect()
    }
    assert_same_rows([row[:3] for row in assignments.values()], set(points))
    for postcode, x, y in distinct_points(tiny):
        row, matches, near_boundary = assignments[postcode], [], False
        for publisher, name, shape in (
            published_seats if row.longitude is not None else []
        ):
            point, tolerance = (
                ((x, y), 0.1)
                if publisher.epsg == EPSG_BRITISH_GRID
                else (row[1:3], 9e-7)
            )
            if shape and brute.bounding_boxes_intersect(
                brute.bounding_box(shape), point * 2, tolerance
            ):
                matches += [(publisher.nation, name is None, name)] * brute.covers(
                    shape, point
                )
                near_boundary |= (
                    min(
                        brute.distance_to_edge(point, *edge)
                        for edge in brute.edges(shape)
                    )
                    < tolerance
                )
        assert (
            near_boundary
            or (row.nation, row.seat_name) == min(matches, default=(None,) * 3)[::2]
        )


def test_regions_are_the_union_of_their_seats(spark, tiny, out):
    seats_by_region = {}
    for row in tiny.rows("review_england"):
        seats_by_region.setdefault(row["region"], []).extend(
            filter(None, [brute.from_wkb(row["geometry"])])
        )
    unions = {
        region: sum(geometries, [])
        for region, geometries in seats_by_region.items()
        if geometries
    }
    expected = [
        (
            region,
            len(seats_by_region[region]),
            float(brute.area(union)) / 1e6,
            brute.length(brute.outline(union)),
        )
        for region, union in unions.items()
    ]
    assert_same_rows(
        seats.dissolve_regions(spark, tiny.folder, out).drop("geometry"), expected
    )


def test_approx_area_overlap_is_within_error_bound(spark, data):
    exact = {
        row[:2]: row[2] for row in to_tuples(data.defined("unclipped_seat_shares"))
    }
    approx = {
        row[:2]: row[2]
        for row in to_tuples(overlaps.approx_area_overlap(spark, data.folder))
    }
    assert all(0 < share <= 1 for share in approx.values())
    assert (
        max(abs(approx.get(pair, 0) - exact.get(pair, 0)) for pair in exact | approx)
        <= 0.02
    )


def test_approx_distinct_postcodes_is_within_error_bound(spark, data):
    exact = {
        area: counts
        for area, *counts in to_tuples(data.defined("converted_postcode_counts"))
    }
    approx = {
        area: counts
        for area, *counts in to_tuples(
            converter.approx_distinct_postcodes(spark, data.folder)
        )
    }
    assert approx.keys() == exact.keys()
    for area, (row_count, distinct_count) in exact.items():
        assert approx[area] == [
            row_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        ]


def test_approx_weight_quantiles_have_correct_ranks(spark, data):
    weights_by_district = {}
    for district, weight in sorted(
        to_tuples(data.defined("weighted_rows").select(["lad23", "weight"]).drop_null())
    ):
        weights_by_district.setdefault(district, []).append(weight)
    actual = {
        district: stats
        for district, *stats in to_tuples(
            people.approx_weight_quantiles(spark, data.folder)
        )
    }
    assert actual.keys() == weights_by_district.keys()
    for district, (count, max_weight, *quantiles) in actual.items():
        weights = weights_by_district[district]
        assert (count, max_weight) == (len(weights), weights[-1])
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value in weights
                and bisect_left(weights, value)
                <= q * count
                <= bisect_right(weights, value) + 1e-9
            )


def test_balance_crosswalk_matches_iterative_proportional_fitting(spark, data):
    filters = {"metric": "households", "stat_year": 2023}.items()
    totals = {
        row["area_code"]: row["amount"] or 0
        for row in data.rows("area_statistics")
        if filters <= row.items()
    }
    overlap_rows = [
        row
        for row in to_tuples(data.defined("population_overlap"))
        if row[:2] == ("PARL10", "LAD23")
    ]
    seed = {
        row[2:4]: row[5]
        for row in overlap_rows
        if all(totals.get(code, 0) > 0 for code in row[2:4])
    }
    fitted = dict(seed)
    for axis in [0, 1] * 30:
        marginals = dict.fromkeys(totals, 0)
        for pair, value in fitted.items():
            marginals[pair[axis]] += value
        fitted = {
            pair: value * totals[pair[axis]] / marginals[pair[axis]]
            for pair, value in fitted.items()
        }
    assert_same_rows(
        people.balance_crosswalk(spark, data.folder),
        [(*pair, seed[pair], fitted[pair]) for pair in seed],
    )
