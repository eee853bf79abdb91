"""Check the batch kernels against exact arithmetic, using rings with self-intersections, spikes and touching edges."""

import struct
from itertools import product
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hedgerow.kernels import sweep
from hedgerow.kernels.arrays import component_labels
from hedgerow.kernels.outline import BoundaryGraph, has_self_intersecting_ring
from hedgerow.kernels.pieces import BandIndex, meeting
from hedgerow.kernels.shapes import Shapes
from hedgerow.kernels.thinning import convex_hulls, simplify
from tests import brute
from tests.brute import box, ring
from tests.shapes import jagged_coast

# A tiny grid makes degenerate cases common; the offset gives coordinates a realistic magnitude.
points = st.tuples(st.integers(400_000, 400_005), st.integers(900_000, 900_005))
rings = st.lists(points, min_size=1, max_size=8).map(lambda vertices: ring(*vertices))
shapes = st.lists(st.lists(rings, min_size=1, max_size=2), max_size=2)
batches = st.lists(shapes, max_size=3)
thorough_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def load(batch):
    return Shapes.from_wkb(
        brute.to_wkb(shape, "<>"[i % 2]) for i, shape in enumerate(batch)
    )


def to_exact_shapes(result):
    return [brute.to_exact_shape(brute.from_wkb(wkb), 1000) for wkb in result.to_wkb()]


def test_wkb_round_trips_in_both_byte_orders():
    batch = [
        [[box(0, 0, 9, 9), box(1, 1, 2.5, 2)]],
        [[box(0, 0, 1, 1)], [box(5, 5, 6, 6)]],
        None,
        [],
        [[]],
        [[[]]],
    ]
    assert load(batch).to_wkb() == [brute.to_wkb(shape) for shape in batch]


@pytest.mark.parametrize(
    "wkb",
    [
        b"",
        struct.pack("<BIdd", 1, 1, 0, 0),
        brute.to_wkb([[box(0, 0, 1, 1)]])[:-3],
        brute.to_wkb([[box(0, 0, float("nan"), 1)]]),
    ],
    ids=["no bytes", "a point", "cut short", "not a number"],
)
def test_rejects_malformed_or_unsupported_wkb(wkb):
    with pytest.raises(ValueError):
        Shapes.from_wkb([wkb])


@thorough_settings
@given(batches)
def test_trapezoid_decomposition_preserves_area(batch):
    pieces = sweep.trapezoids(load(batch))
    areas = np.bincount(pieces.owner, pieces.areas(), len(batch))
    assert areas == pytest.approx(
        [float(brute.area(shape)) for shape in batch], abs=1e-7
    )


@thorough_settings
@given(shapes, shapes)
def test_clipped_trapezoids_match_intersection_area(first, second):
    pieces = sweep.trapezoids(load([first]), within=load([second]))
    assert pieces.areas().sum() == pytest.approx(
        float(brute.area(first, second)), abs=1e-7
    )


def test_trapezoids_are_independent_of_step_size(monkeypatch):
    vertices = np.random.default_rng(1).integers(0, 100, (40, 2)).tolist()
    batch = load([[[ring(*vertices)]], [[box(0, 0, 9, 9), box(1, 1, 2, 2)]]])
    expected = sweep.trapezoids(batch)
    monkeypatch.setattr(sweep, "PIECES_PER_STEP", 7)
    np.testing.assert_array_equal(expected, sweep.trapezoids(batch))


def swept(edges_per_wall, *shapes):
    with mock.patch.object(sweep, "EDGES_PER_WALL", edges_per_wall):
        return sweep.trapezoids(*shapes)


@thorough_settings
@given(batches)
def test_partitioned_sweep_preserves_area_of_invalid_rings(batch):
    pieces = swept(0, load(batch))
    areas = np.bincount(pieces.owner, pieces.areas(), len(batch))
    assert areas == pytest.approx(
        [float(brute.area(shape)) for shape in batch], abs=1e-7
    )


@pytest.mark.parametrize("radius", [30, 300, 50_000])
@pytest.mark.parametrize("sway", [0, 0.5, 3])
def test_partitioned_sweep_preserves_boundary_of_jagged_coasts(radius, sway):
    coasts = [
        jagged_coast(300, seed, radius // (1 + seed % 2), sway) for seed in range(6)
    ]
    pier = box(
        400_000 + radius * 5 // 6, 900_000 - radius, 400_001 + radius * 5 // 6, 900_000
    )
    batch = load(
        [
            [[coasts[0]]],
            [coasts[2:4]],
            [[coasts[4]], [pier]],
            [[coasts[1]], [coasts[5]]],
        ]
    )
    actual = swept(0, batch)
    expected = swept(np.inf, batch)
    assert np.bincount(actual.owner, actual.areas()) == pytest.approx(
        np.bincount(expected.owner, expected.areas()), rel=1e-9
    )
    ring_areas = [
        np.sort(BoundaryGraph(pieces).polygons(len(batch)).ring_areas())
        for pieces in (actual, expected)
    ]
    assert ring_areas[0] == pytest.approx(ring_areas[1], abs=1e-3)


@thorough_settings
@given(shapes, shapes, st.sampled_from(["within", "outside"]))
def test_tiled_sweep_computes_intersection_and_difference(first, second, clip_mode):
    plane_sweep = sweep.PlaneSweep(load([first]), **{clip_mode: load([second])})
    with mock.patch.object(sweep, "EDGES_PER_WALL", 0):
        tiles = [
            tile
            for band in plane_sweep.tile().bands(3)
            for tile in band.parted().divided(20)
        ]
    intersection_area = brute.area(first, second)
    expected = float(
        intersection_area
        if clip_mode == "within"
        else brute.area(first) - intersection_area
    )
    pieces = plane_sweep.trapezoids(tile.spans() for tile in reversed(tiles))
    assert (
        pieces.areas().sum(),
        plane_sweep.trapezoids().areas().sum(),
    ) == pytest.approx((expected, expected), abs=1e-7)
    brute.assert_valid(*to_exact_shapes(BoundaryGraph(pieces).polygons(1)))


@pytest.mark.parametrize("role", ["hole", "island in a lake", "within", "outside"])
def test_winding_number_propagation_keeps_sweep_cost_linear(role):
    exterior = box(330_000, 830_000, 470_000, 970_000)
    lake = box(340_000, 840_000, 460_000, 960_000)

    def pieces_per_vertex(num_vertices):
        coast = jagged_coast(num_vertices)
        land_area = float(brute.signed_area(coast))
        total_area = 140_000**2
        shore_area = 140_000**2 - 120_000**2
        shape, clip_kwargs, expected = {
            "hole": ([[exterior, coast]], {}, total_area - land_area),
            "island in a lake": (
                [[exterior, lake], [coast]],
                {},
                shore_area + land_area,
            ),
            "within": ([[coast]], {"within": load([[[exterior]]])}, land_area),
            "outside": (
                [[exterior]],
                {"outside": load([[[coast]]])},
                total_area - land_area,
            ),
        }[role]
        with mock.patch.object(sweep, "_sweep", wraps=sweep._sweep) as sweep_spy:
            assert sweep.PlaneSweep(
                load([shape]), **clip_kwargs
            ).trapezoids().areas().sum() == pytest.approx(expected, rel=1e-9)
        return (
            sum(len(call.args[0].edge) for call in sweep_spy.call_args_list)
            / num_vertices
        )

    assert pieces_per_vertex(32_000) < 1.2 * pieces_per_vertex(4_000)


def test_sweep_cost_on_jagged_coast_is_linear_in_vertex_count():
    def pieces_per_vertex(num_vertices):
        coast = load([[[jagged_coast(num_vertices)]]])
        with mock.patch.object(sweep, "_sweep", wraps=sweep._sweep) as sweep_spy:
            assert sweep.trapezoids(coast).areas().sum() == pytest.approx(
                abs(coast.ring_areas()[0]), rel=1e-9
            )
        return (
            sum(len(call.args[0].edge) for call in sweep_spy.call_args_list)
            / num_vertices
        )

    assert pieces_per_vertex(32_000) < 1.2 * pieces_per_vertex(4_000)


@thorough_settings
@given(batches)
def test_traced_polygons_are_valid_and_cover_the_same_region(batch):
    for shape, traced in zip(
        batch,
        to_exact_shapes(
            BoundaryGraph(sweep.trapezoids(load(batch))).polygons(len(batch))
        ),
    ):
        brute.assert_valid(traced)
        assert brute.area(traced) == brute.area(shape) == brute.area(shape, traced)
        assert brute.length(brute.edges(traced)) == pytest.approx(
            brute.length(brute.outline(shape))
        )


@thorough_settings
@given(batches)
def test_detects_self_intersecting_rings(batch):
    expected = [
        not all(brute.is_simple(vertices) for polygon in shape for vertices in polygon)
        for shape in batch
    ]
    assert has_self_intersecting_ring(load(batch)).tolist() == expected


@thorough_settings
@given(batches)
def test_convex_hulls_match_brute_force(batch):
    for shape, hull in zip(
        batch, to_exact_shapes(convex_hulls(sweep.trapezoids(load(batch)), len(batch)))
    ):
        vertices = [point for segment in brute.outline(shape) for point in segment]
        assert hull == ([[brute.hull(vertices)]] if vertices else [])


@thorough_settings
@given(batches, st.sampled_from([0, 1, 2.5, 100]))
def test_simplified_rings_stay_within_tolerance(batch, tolerance):
    simplified, deviations = simplify(load(batch), tolerance)
    for shape, result, deviation in zip(batch, to_exact_shapes(simplified), deviations):
        assert [len(polygon) for polygon in result] == [
            len(polygon) for polygon in shape
        ]
        assert deviation <= tolerance
        for before, after in zip(sum(shape, []), sum(result, [])):
            assert after[0] == after[-1] and len(set(after)) >= min(3, len(set(before)))
            remaining = iter(before)
            assert all(point in remaining for point in after)
            distances = [
                min(brute.distance_to_edge(p, a, b) for a, b in zip(after, after[1:]))
                for p in before
            ]
            assert max(distances) <= deviation + 1e-9


boxes = st.lists(
    st.lists(points, min_size=2, max_size=2).map(
        lambda corners: brute.bounding_box([[corners]])
    ),
    min_size=1,
)


@thorough_settings
@given(boxes, boxes)
def test_intersecting_boxes_are_paired_exactly_once(first, second):
    a, b = (np.array(side, dtype=float).T for side in (first, second))
    band_index = BandIndex(a)
    actual = [
        pair
        for i, j in meeting(band_index.lay_out(a), band_index.lay_out(b))
        for pair in zip(i.tolist(), j.tolist())
    ]
    all_pairs = product(range(len(first)), range(len(second)))
    assert sorted(actual) == [
        (i, j)
        for i, j in all_pairs
        if brute.bounding_boxes_intersect(first[i], second[j])
    ]


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_components_are_labelled_by_smallest_node(edges):
    expected = list(range(20))
    for a, b in edges:
        merged = {expected[a], expected[b]}
        expected = [min(merged) if label in merged else label for label in expected]
    assert (
        component_labels(20, *np.array(edges, dtype=int).reshape(-1, 2).T).tolist()
        == expected
    )
