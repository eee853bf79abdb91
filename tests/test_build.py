"""Tests for incremental builds and the correction of overlapping areas."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hedgerow.operators import overlay
from hedgerow.operators.ground import PreparedLayers
from hedgerow.plans import build, overlaps, updates
from hedgerow.plans.geography import LOOKUP_LAYERS, PAIRS
from hedgerow.sources import geoparquet
from tests import brute
from tests.brute import ring
from tests.shapes import rectangle, random_degenerate_areas
from tests.support import (
    ReferenceDataset,
    assert_same_rows,
    make_layers,
    to_tuples,
    read_output_rows,
)

DISTRICT_PAIRS = {pair for pair in PAIRS if "LAD23" in pair}


@pytest.fixture
def work(monkeypatch):
    """Return a function that reports the overlaid pairs and point-in-polygon layers computed since its last call."""
    overlay_calls = []
    lookup_calls = []
    original_overlay = overlay.area_overlap
    original_lookup = build.containing_areas
    monkeypatch.setattr(
        overlay,
        "area_overlap",
        lambda *args: overlay_calls.append(set(args[1])) or original_overlay(*args),
    )
    monkeypatch.setattr(
        build,
        "containing_areas",
        lambda *args, **kwargs: lookup_calls.append(set(args[2]))
        or original_lookup(*args, **kwargs),
    )

    def drain_calls():
        calls = overlay_calls.copy(), lookup_calls.copy()
        overlay_calls.clear(), lookup_calls.clear()
        return calls

    return drain_calls


def test_changed_input_reruns_only_dependent_stages(spark, tiny, tmp_path, out, work):
    rows = {
        name: tiny.rows(name)
        for name in ("boundaries", "postcode_points", "small_area_population")
    }
    folder = tiny.copy_with(tmp_path / "data", **rows).folder

    def rerun_with(name, new_rows):
        path = f"{folder}/{name}.parquet"
        pq.write_table(pa.Table.from_pylist(new_rows, pq.read_schema(path)), path)
        assert_same_rows(
            overlaps.crosswalk_batch(spark, folder, out),
            ReferenceDataset(folder).defined("crosswalk_batch"),
        )
        return work()

    areas = rows["boundaries"]
    code = next(filter(None, tiny.defined("multi_layer_lookup")["lad23"].to_pylist()))
    assert rerun_with("boundaries", areas) == ([set(PAIRS)], [set(LOOKUP_LAYERS)])
    assert rerun_with(
        "boundaries", [area | {"area_name": "renamed"} for area in reversed(areas)]
    ) == ([], [])
    assert not list(Path(out).glob("_versions/*"))
    assert rerun_with("small_area_population", rows["small_area_population"][5:]) == (
        [],
        [],
    )
    assert rerun_with("postcode_points", rows["postcode_points"][::2]) == (
        [],
        [set(LOOKUP_LAYERS)],
    )
    assert rerun_with("boundaries", [a for a in areas if a["area_code"] != code]) == (
        [DISTRICT_PAIRS],
        [{"LAD23"}],
    )


def test_remove_overlaps_subtracts_areas_with_lower_codes(spark):
    areas = random_degenerate_areas(5, "a", 9, span=11) | {
        "copy1": rectangle(0, 0, 5, 5),
        "copy2": rectangle(0, 0, 5, 5),
    }
    layers = make_layers(spark, A=areas, B={"copy3": rectangle(0, 0, 5, 5)})
    original = {code: wkb for _, code, wkb in to_tuples(layers.areas)}
    actual = {
        code: wkb
        for _, code, wkb in to_tuples(
            overlay.remove_overlaps(PreparedLayers.of(layers)).areas
        )
    }
    assert (
        actual.keys() == original.keys()
        and actual["copy2"] is None
        and actual["copy3"] == original["copy3"]
    )
    for code, shape in areas.items():
        shape = shape or []
        remainder = brute.to_exact_shape(brute.from_wkb(actual[code]), 1000)
        preceding_polygons = [
            polygon for other in areas if other < code for polygon in areas[other] or []
        ]
        overlap_area = brute.area(shape, preceding_polygons)
        assert (
            brute.area(remainder)
            == brute.area(remainder, shape)
            == brute.area(shape) - overlap_area
        )
        assert not brute.area(remainder, preceding_polygons) and (
            overlap_area or actual[code] == original[code]
        )


def country(base_dataset, folder, districts):
    """Build a synthetic dataset with the given districts, two areas per other layer and a postcode every ten metres."""
    split_eastings = {"LSOA11": 100, "PARL10": 70, "PARL25": 120}
    shapes = {"LAD23": districts} | {
        layer: {
            f"{layer}w": rectangle(0, 0, easting, 100),
            f"{layer}e": rectangle(easting, 0, 200, 100),
        }
        for layer, easting in split_eastings.items()
    }
    return base_dataset.copy_with(
        folder,
        boundaries=[
            {"area_code": code, "layer": layer, "geometry": brute.to_wkb(shape)}
            for layer, areas in shapes.items()
            for code, shape in areas.items()
        ],
        postcode_points=[
            {"postcode": f"P{n}", "eastings": n % 20 * 10, "northings": n // 20 * 10}
            for n in range(200)
        ],
        small_area_population=[
            {"lsoa": "LSOA11w", "pop": "900"},
            {"lsoa": "LSOA11e", "pop": "1,234"},
        ],
    )


def test_overlap_correction_updates_tables_idempotently_and_reports_changes(
    spark, tiny, tmp_path, out, work
):
    west = {"d1": [[ring((0, 0), (120, 0), (140, 100), (0, 100))]]}
    old = country(
        tiny,
        tmp_path / "old",
        west | {"d2": rectangle(100, 0, 200, 100), "d3": rectangle(10, 10, 40, 40)},
    )
    east = {"d2": [[ring((120, 0), (200, 0), (200, 100), (140, 100))]]}
    new = country(tiny, tmp_path / "new", west | east | {"d3": None})
    before, after = (
        {row[:4]: row[4:] for row in to_tuples(dataset.defined("crosswalk_batch"))}
        for dataset in (old, new)
    )
    expected = [
        (
            *key,
            "changed" if key in after else "removed",
            old_values[0],
            old_values[4],
            *after.get(key, [None] * 6),
        )
        for key, old_values in before.items()
        if after.get(key) != old_values
    ]
    assert {row[:2] for row in expected} == set(PAIRS) and after.keys() < before.keys()

    assert_same_rows(updates.correct_layer_overlaps(spark, old.folder, out), expected)
    assert work() == ([set(PAIRS), DISTRICT_PAIRS], [set(LOOKUP_LAYERS), {"LAD23"}])
    assert_same_rows(
        read_output_rows(f"{out}/wide_lookup.parquet"),
        new.defined("multi_layer_lookup"),
    )
    corrected_df = geoparquet.read(spark, f"{out}/LAD23_corrected.parquet").where(
        "epsg = 27700"
    )
    assert_same_rows(
        corrected_df.selectExpr("area_code", "isnull(geometry)"),
        [("d1", 0), ("d2", 0), ("d3", 1)],
    )

    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(out).rglob("*") if file.is_file()
    }
    assert_same_rows(updates.correct_layer_overlaps(spark, old.folder, out), expected)
    assert mtimes == {
        file: file.stat().st_mtime_ns for file in Path(out).rglob("*") if file.is_file()
    }
    assert updates.correct_layer_overlaps(spark, new.folder).collect() == []
