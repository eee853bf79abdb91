import json
import random
from functools import cache

import pytest

from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.operators import harmonise, names
from hedgerow.plans import seats
from hedgerow.session import create_local_dataframe
from hedgerow.sources import geoparquet
from hedgerow.sources.inputs import PUBLISHERS, SCHEMAS
from tests import brute
from tests.geodesy import grid_to_degrees
from tests.shapes import L_SHAPE
from tests.support import assert_same_rows, to_tuples, list_output_files


@cache
def edits(a, b):
    if not (a and b):
        return len(a + b)
    return min(
        edits(a[1:], b[1:]) + (a[0] != b[0]), edits(a[1:], b) + 1, edits(a, b[1:]) + 1
    )


def brute_force_suggestions(seat_names, entries):
    """Yield the closest lookup match for each unmatched name. ``entries`` are (id, list, name, value) rows."""
    lookups = {
        kind: {
            name: value
            for _, entry_kind, name, value in sorted(entries)
            if entry_kind == kind
        }
        for kind in harmonise.LOOKUP_LISTS
    }
    for kind, overrides in (("gss", lookups["gss_override"]), ("three", {})):
        for name in seat_names - {None} - lookups[kind].keys() - overrides.keys():
            scored = [
                (edits(name.lower(), candidate.lower()), candidate)
                for candidate in lookups[kind].keys() - seat_names
            ]
            distance, best_match = min(
                (entry for entry in scored if entry[0] <= 5), default=(None, None)
            )
            yield kind, name, best_match, distance, lookups[kind].get(best_match)


def test_types_corrections_and_codes_use_latest_lookup_entries(spark):
    wkb = brute.to_wkb(L_SHAPE)
    england_rows = [
        ("Hill", 75.0, "North", "Borough Constituency", wkb),
        (None, None, None, None, None),
    ]
    sources = {
        "review_england": (
            england_rows,
            "constituen string, electorate double, region string, designatio string",
        ),
        "review_scotland": (
            [("Ynys Mon", 1.0, "BURGH", None)],
            "name string, electors double, designatio string",
        ),
        "review_wales": (
            [("Ynys Mon", 1.0, "Môn", None)],
            "official_n string, electors double, alternativ string",
        ),
    }
    source_dfs = {
        PUBLISHERS[table]: create_local_dataframe(
            spark, rows, f"{columns}, geometry binary"
        )
        for table, (rows, columns) in sources.items()
    }
    entries = [
        ("gss", "Hill", "G0"),
        ("gss_override", "Hill", None),
        ("three", "Hill", "OLD"),
        ("three", "Hill", "HIL"),
        ("borough", "Ynys Mon", None),
        ("correction", "Ynys Mon", "Ynys Môn"),
        ("gss", "Ynys Môn", "G1"),
    ]
    lookups_df = create_local_dataframe(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
        SCHEMAS["seat_lookups"],
    )
    merged_df = harmonise.with_measures(
        harmonise.with_codes(
            harmonise.union_deliveries(source_dfs), lookups_df, "P.", "N."
        )
    )
    null_measures = (None,) * 4
    expected = [
        (
            "n.p.hil",
            "P.HIL",
            "Hill",
            None,
            "North",
            "borough",
            0.0075,
            1e4,
            *grid_to_degrees(125 / 3, 125 / 3)[::-1],
        ),
        (None, None, None, None, None, None, *null_measures),
        (None, None, "Ynys Mon", None, "Scotland", "borough", *null_measures),
        (None, None, "Ynys Môn", "G1", "Wales", "borough", *null_measures),
    ]
    assert_same_rows(
        merged_df.drop("name_cy", "three_code", "nation", "electorate", "geometry"),
        expected,
    )


def test_conform_rejects_source_with_missing_columns(spark):
    with pytest.raises(ValueError, match="Wales lacks the columns"):
        PUBLISHERS["review_wales"].conform(spark.range(1))


def test_name_suggestions_match_brute_force(spark):
    rng = random.Random(10)
    words = ["".join(rng.choices("abAB ô𝔞", k=rng.randint(0, 16))) for _ in range(160)]
    kinds = rng.choices(["gss", "gss", "three", "gss_override"], k=120)
    entries = [
        (entry_id, kind, rng.choice(words[70:]), f"v{entry_id}")
        for entry_id, kind in enumerate(kinds)
    ]
    names_df = create_local_dataframe(
        spark, [(word,) for word in [*words[:90], None]], "name string"
    )
    lookups_df = create_local_dataframe(spark, entries, SCHEMAS["seat_lookups"])
    unmatched_df = names.find_unmatched_names(
        names_df, lookups_df, {"gss": ["gss_override"], "three": []}, 5
    )
    assert_same_rows(unmatched_df, brute_force_suggestions(set(words[:90]), entries))


def test_unmatched_seat_names(spark, data):
    entries = [tuple(row.values()) for row in data.rows("seat_lookups")]
    expected = brute_force_suggestions(
        set(data.defined("coded_seats")["name"].to_pylist()), entries
    )
    assert_same_rows(seats.unmatched_seat_names(spark, data.folder), expected)


@pytest.fixture(scope="module")
def in_grid(spark, data):
    """Return (nation, shape, row) for each seat, reprojected to the British National Grid."""
    rows = seats.reproject_layer(spark, data.folder).collect()
    return [(row.nation, brute.from_wkb(row.geometry), row) for row in rows]


def test_reprojection_to_grid_preserves_every_vertex(data, in_grid):
    assert all(
        (len(brute.vertices(shape)), *brute.bounding_box(shape)) == row[2:7]
        for _, shape, row in in_grid
    )
    for table, publisher in PUBLISHERS.items():
        to_source_crs = (
            (lambda x, y: (x, y))
            if publisher.epsg == EPSG_BRITISH_GRID
            else grid_to_degrees
        )
        nation_shapes = [
            shape for nation, shape, _ in in_grid if nation == publisher.nation
        ]
        actual = [
            [to_source_crs(*point) for point in brute.vertices(shape)]
            for shape in nation_shapes
        ]
        expected = [
            brute.vertices(brute.from_wkb(row["geometry"])) for row in data.rows(table)
        ]
        for actual_vertices, expected_vertices in zip(
            sorted(actual), sorted(expected), strict=True
        ):
            assert sum(actual_vertices, ()) == pytest.approx(
                sum(expected_vertices, ()), abs=2e-8
            )


def test_merged_seats_are_measured_in_grid_and_stored_in_wgs84(
    spark, data, in_grid, out
):
    merged_df = seats.harmonise_boundaries(spark, data.folder, out)
    expected = []
    for nation, shape, _ in in_grid:
        if nation in ("Scotland", "Wales"):
            cells = list(brute.cells(brute.to_exact_shape(shape, 100)))
            centroid = (
                grid_to_degrees(*brute.centroid((cell, 1) for cell in cells))
                if cells
                else (None, None)
            )
            expected.append(
                (
                    nation,
                    float(sum(map(brute.signed_area, cells))) / 1e6 or None,
                    *centroid,
                )
            )
    measures_df = merged_df.where("nation IN ('Scotland', 'Wales')").select(
        "nation", "area", "center_lon", "center_lat"
    )
    assert_same_rows(measures_df, expected, tolerance=5e-6)
    for table in ["seats", *PUBLISHERS]:
        saved_df = geoparquet.read(spark, f"{out}/{table}.parquet").where(
            "geometry IS NOT NULL"
        )
        wkb, epsg = saved_df.select("geometry", "epsg").first()
        assert (
            epsg == EPSG_WGS84 and 49 < brute.bounding_box(brute.from_wkb(wkb))[1] < 61
        )


def test_geojson_export_contains_every_seat_with_exact_geometry(spark, data, out):
    seat_rows = seats.harmonise_boundaries(spark, data.folder, out).collect()
    exported_df = seats.export_seats_geojson(
        spark, data.folder, out, features_per_file=5
    )
    assert_same_rows(
        exported_df["short_code", "name", "nation"],
        [(s.short_code, s.name, s.nation) for s in seat_rows],
    )
    documents = [
        json.loads(file.read_bytes())
        for file in list_output_files(f"{out}/seats.geojson", "*.json")
    ]
    assert all(
        document["type"] == "FeatureCollection" and len(document["features"]) <= 5
        for document in documents
    )
    features = [feature for document in documents for feature in document["features"]]
    actual = [
        [*f["properties"].values(), f["geometry"] and f["geometry"]["coordinates"]]
        for f in features
    ]
    expected = [
        [*seat[:-1], seat.geometry and brute.from_wkb(seat.geometry)]
        for seat in seat_rows
    ]
    assert sorted(map(json.dumps, actual)) == sorted(map(json.dumps, expected))


def test_electorate_rollup_matches_seat_table_aggregates(spark, data, out):
    seat_rows = seats.harmonise_boundaries(spark, data.folder, out).collect()
    groups = {}
    for seat in seat_rows:
        for key in (
            ("region", seat.nation, seat.region),
            ("nation", seat.nation, None),
            ("all", None, None),
        ):
            groups.setdefault(key, []).append(seat)

    def aggregate_group(rows):
        electorates, areas = (
            [row[column] for row in rows if row[column] is not None]
            for column in ("electorate", "area")
        )
        complete_rows = [
            row for row in rows if row.electorate is not None and row.area is not None
        ]
        density = (
            sum(row.electorate for row in complete_rows)
            / sum(row.area for row in complete_rows)
            if complete_rows
            else None
        )
        electorate_stats = (
            agg(electorates) if electorates else None for agg in (sum, min, max)
        )
        return (
            len(rows),
            sum(row.con_type == "borough" for row in rows),
            *electorate_stats,
            sum(areas) or None,
            density,
        )

    actual = to_tuples(seats.electorate_rollup(spark, data.folder))
    assert_same_rows(
        actual, [(*key, *aggregate_group(rows)) for key, rows in groups.items()]
    )
