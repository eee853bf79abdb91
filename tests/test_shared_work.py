"""Test that multi-output jobs compute shared intermediate results once, including on edge-case rows."""

import random
from datetime import datetime

import pytest

from hedgerow.operators import changes, locate
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.lookups import merge_lookups, published_lookup
from hedgerow.plans import lookups, release, seats, updates
from hedgerow.plans.build import IncrementalBuild, table_name
from hedgerow.plans.geography import LOOKUP_LAYERS, PAIRS, Geography
from hedgerow.session import create_local_dataframe
from hedgerow.sources.inputs import InputTables
from hedgerow.storage import scratch
from tests.support import assert_same_rows, to_tuples, read_output_rows


@pytest.fixture
def odd(tiny, tmp_path):
    """Extend the tiny dataset with synthetic points and changes: duplicates, nulls and multi-location postcodes."""
    points = [
        row
        for row in tiny.rows("postcode_points")
        if row["eastings"] and row["northings"]
    ]
    first = points[0]
    last = points[-1]
    proxy = tiny.defined("proxy_points").to_pylist()[0]
    coordinates = {column: first[column] for column in ("eastings", "northings")}
    shifted = first | {"eastings": first["eastings"] + 1}
    extra_points = [
        *(
            row | {"postcode": postcode}
            for postcode in (None, "ZZ1 1AA", "ZZ1 1AB")
            for row in (first, first, shifted, last)
        ),
        *(
            first | {"postcode": postcode}
            for postcode in ("", "BT1 1AA", "ZZ1 1AD", "ZZ1 1AE")
        ),
        {"postcode": "ZZ1 1AF"},
        {"postcode": None},
        {column: proxy[column] for column in ("postcode", *coordinates)},
    ]
    extra_changes = [
        ("ZZ1 1AB", "move"),
        ("ZZ1 1AD", "move"),
        ("ZZ1 1AE", "end"),
        (proxy["postcode"], "end"),
        (None, "add"),
    ]
    extra_changes = [
        {
            "change_id": -index,
            "postcode": postcode,
            "change_type": change_type,
            "effective_at": datetime(2030, 1, 1),
            **coordinates,
        }
        for index, (postcode, change_type) in enumerate(extra_changes, 1)
    ]
    return tiny.copy_with(
        tmp_path / "odd",
        postcode_points=tiny.rows("postcode_points") + extra_points,
        postcode_changes=tiny.rows("postcode_changes") + extra_changes,
    )


@pytest.fixture
def placings(monkeypatch):
    """Spy on ``locate.match_points``, recording the points DataFrame passed to each spatial join."""
    calls = []
    original_match_points = locate.match_points
    monkeypatch.setattr(
        locate,
        "match_points",
        lambda *args: calls.append(args[0]) or original_match_points(*args),
    )
    return calls


def test_two_releases_share_one_spatial_join_and_match_separate_builds(
    spark, odd, tmp_path, out, placings
):
    release.release_change_log(spark, odd.folder, out)
    assert len(placings) == 1
    release.release_change_log(spark, odd.folder, out, new="1.2.0")

    inputs = InputTables(spark, odd.folder)
    upserted_df = changes.upsert(
        inputs.points().distinct(),
        changes.get_latest_changes(inputs.table("postcode_changes")),
    )
    updated_dataset = odd.copy_with(
        tmp_path / "changed", postcode_points=upserted_df.toArrow().to_pylist()
    )
    for dataset, versions in ((odd, ["1.0.0"]), (updated_dataset, ["1.1.0", "1.2.0"])):
        expected_lookup = to_tuples(
            lookups.build_seat_lookup(InputTables(spark, dataset.folder))
        )
        expected_combined = to_tuples(
            Geography.of(spark, dataset.folder, *PAIRS).combined()
        )
        for version in versions:
            assert_same_rows(
                read_output_rows(f"{out}/releases/{version}/published_lookup.parquet"),
                expected_lookup,
            )
            for pair in PAIRS:
                actual = read_output_rows(
                    f"{out}/releases/{version}/{table_name(pair, 'combo')}"
                )
                assert_same_rows(
                    actual, [row[2:] for row in expected_combined if row[:2] == pair]
                )


@pytest.mark.parametrize("size", [0, 40])
def test_merging_code_arrays_matches_merging_exploded_lookups(spark, size):
    rng = random.Random(0)
    keys = [None, None, None, "", *"abcdefghij"]
    codes = [None, [], ["x"], ["x", "x", "y"]]
    rows = [(rng.choice(keys), *rng.choices(codes, k=3)) for _ in range(size)]
    arrays_df = create_local_dataframe(
        spark,
        rows + rows[:10],
        "postcode string, a array<string>, b array<string>, c array<string>",
    )
    expected_df = merge_lookups(
        [
            locate.explode_area_codes(arrays_df.select("postcode", column), column)
            for column in "abc"
        ]
    )
    assert merge_lookups(arrays_df).dtypes == expected_df.dtypes
    assert_same_rows(merge_lookups(arrays_df), expected_df)


def test_overlap_correction_merges_lookups_in_one_scan_and_matches_rebuild(
    spark, odd, tmp_path, out, monkeypatch
):
    scan_counts = []
    original_compressed = scratch.compressed

    def record_scan_count(df):
        if df.columns == ["postcode", *map(str.lower, LOOKUP_LAYERS)]:
            scan_counts.append(
                df._jdf.queryExecution().executedPlan().toString().count("FileScan")
            )
        return original_compressed(df)

    monkeypatch.setattr(scratch, "compressed", record_scan_count)
    updates.correct_layer_overlaps(spark, odd.folder, out)
    assert scan_counts == [1, 1]

    districts = (
        spark.read.parquet(f"{out}/LAD23_corrected.parquet").toArrow().to_pylist()
    )
    areas = [
        row for row in odd.rows("boundaries") if row["layer"] != "LAD23"
    ] + districts
    lookups.multi_layer_lookup(
        spark,
        odd.copy_with(tmp_path / "corrected", boundaries=areas).folder,
        f"{out}/rebuilt",
    )
    for name in (f"{layer}_lookup.parquet" for layer in ("wide", *LOOKUP_LAYERS)):
        assert_same_rows(
            read_output_rows(f"{out}/{name}"), read_output_rows(f"{out}/rebuilt/{name}")
        )


def test_release_build_publishes_lookup_without_repeating_spatial_join(
    spark, odd, out, placings
):
    release.full_release_build(spark, odd.folder, out)
    assert len(placings) == 1

    inputs = InputTables(spark, odd.folder)
    prepared_layers = PreparedLayers.of(
        release._valid_seats_to_layer(
            release._with_rejection_reason(seats.build_seat_table(inputs))
        )
    )
    expected_df = published_lookup(inputs.points(), prepared_layers, "PARL25")
    assert_same_rows(read_output_rows(f"{out}/postcode_seats.parquet"), expected_df)


def test_postcodes_exclude_proxy_points_when_layer_is_added(spark, odd, out):
    postcodes_df = InputTables(spark, odd.folder).points().distinct().select("postcode")
    for layers in (["LAD23"], ["LAD23", "PARL25"], ["PARL25"]):
        located_df = IncrementalBuild(
            Geography.of_layers(spark, odd.folder, *layers), out
        ).placed_postcodes(layers[-1])
        assert_same_rows(located_df.select("postcode"), postcodes_df)
