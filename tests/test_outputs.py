"""Tests for job outputs and for resuming interrupted builds."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest

from hedgerow import cli
from hedgerow.operators import crosswalks
from hedgerow.plans import analysis, ingest, lookups, overlaps, release, seats
from hedgerow.plans.geography import PAIRS
from hedgerow.storage import files, scratch, tables
from hedgerow.storage.stages import StageCache
from tests import brute
from tests.support import (
    assert_same_rows,
    to_tuples,
    list_output_files,
    read_output_rows,
)


def count_versions(folder):
    """Return the number of versions written for each table in a folder."""
    published = (path for path in Path(folder).iterdir() if path.name[0] not in "._")
    return {
        path.name: 1 + len(list(Path(folder).glob(f"_versions/{path.name}.v*")))
        for path in published
    }


def read_csv_rows(csv_files):
    return [
        tuple(row.values())
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_interrupted_write_preserves_previous_version(spark, out):
    with pytest.raises(FileNotFoundError):
        tables.load(spark, out)
    tables.save(spark.range(2), out)
    with pytest.raises(InterruptedError), tables.new_version(spark, out) as staging_dir:
        stop(spark.range(5).write.parquet(staging_dir))
    assert tables.load(spark, out).count() == 2
    tables.save(spark.range(3), out)
    assert tables.load(spark, out).count() == 3


def test_commit_interrupted_between_renames_is_recovered_on_next_load(
    spark, out, monkeypatch
):
    tables.save(spark.range(2), out)
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            "move",
            lambda *args: stop() if args[-1] == out else original_move(*args),
        )
        tables.save(spark.range(3), out)
    assert tables.load(spark, out).count() == 3


def test_save_preserves_unmanaged_files_and_refuses_to_overwrite_unmanaged_tables(
    spark, tmp_path, out
):
    tables.save(spark.range(2), out)
    Path(out, "notes.txt").write_text("mine")
    assert (
        tables.save(spark.range(3), out).count() == 3
        and Path(out, "notes.txt").read_text() == "mine"
    )

    spark.range(1).write.parquet(unmanaged_path := str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError):
        tables.save(spark.range(2), unmanaged_path)
    assert len(pd.read_parquet(unmanaged_path)) == 1


@pytest.mark.parametrize(
    "job, table",
    [
        (seats.harmonise_boundaries, "seats.parquet"),
        (ingest.convert_layers, "layers.parquet"),
        (
            release.publish_crosswalk_package,
            "package/PARL10_PARL25_combo_overlap.parquet",
        ),
    ],
)
def test_readers_see_no_duplicates_after_rerun_and_interruption(
    spark, tiny, out, monkeypatch, job, table
):
    job(spark, tiny.folder, out)
    (path,) = Path(out).glob(table)
    row_count = len(pd.read_parquet(path))
    job(spark, tiny.folder, out)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", stop)
        job(spark, tiny.folder, out)
    assert (
        len(pd.read_parquet(path))
        == spark.read.parquet(str(path)).count()
        == row_count
        > 0
    )
    assert not list(Path(out).glob("_versions/*.writing*"))


def test_seat_package_metadata_matches_data_files(spark, tiny, out):
    actual = release.publish_seat_packages(spark, tiny.folder, out).drop("content_hash")
    expected = []
    for resource in ("seats", "postcode_lookup"):
        stem = f"{out}/{resource}_package/{resource}"
        table = pd.read_parquet(f"{stem}.parquet")
        assert sum(
            len(pd.read_csv(file)) for file in list_output_files(f"{stem}.csv", "*.csv")
        ) == len(table)
        for position, (name, column) in enumerate(table.items(), 1):
            values = sorted(column.dropna().unique())
            min_value = "" if name == "geometry" else next(iter(values), None)
            field_type, *examples = (
                ("number", None, min_value)
                if column.dtype == float
                else ("string", min_value, None)
            )
            enum_values = "|".join(values) if name in release.SEAT_ENUMS else None
            expected.append(
                (
                    resource,
                    name,
                    position,
                    field_type,
                    len(table),
                    len(values) == len(table),
                    *examples,
                    enum_values,
                )
            )
    assert_same_rows(actual, expected)
    assert (
        table["postcode"].is_monotonic_increasing
        and table["short_code"].str.startswith(seats.ID_PREFIX).any()
    )
    assert_same_rows(
        read_output_rows(f"{out}/seat_checks.parquet"),
        tiny.defined("validate_seat_table"),
    )


def test_stage_is_recomputed_only_when_inputs_change(spark, tmp_path, out):
    source = tmp_path / "input"
    for content, recomputed_count, expected_count in (
        ("a", 1, 1),
        (None, 2, 1),
        ("ab", 3, 3),
    ):
        if content:
            source.write_text(content)
        assert (
            StageCache.over(spark, out, [str(source)])
            .table("t", spark.range(recomputed_count).distinct)
            .count()
            == expected_count
        )


def test_checkpoints_persist_in_shared_folder_until_cleared(spark):
    checkpoint_file = Path(
        urlparse(scratch.checkpoint(spark.range(1), "test").inputFiles()[0]).path
    )
    assert (
        checkpoint_file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
        and checkpoint_file.exists()
    )
    scratch.clear(spark)
    assert (
        not checkpoint_file.exists()
        and scratch.checkpoint(spark.range(1), "test").count() == 1
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert (
        scratch.get_shared_folder(make_fake_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session(None))


def test_assign_points_accepts_any_layer_and_validates_arguments_before_writing(
    spark, tiny, out
):
    for invalid_kwargs in ({"id_column": "code"}, {"output_name": "lookup.csv"}):
        with pytest.raises(ValueError):
            lookups.assign_points(spark, tiny.folder, out, **invalid_kwargs)
    assert not Path(out).exists()
    lookup = lookups.assign_points(
        spark, tiny.folder, out, "LAD23", "area_name", "district"
    )
    assert lookup.columns == ["postcode", "district"]
    output_rows = read_output_rows(f"{out}/postcode_lookup.parquet")
    assert output_rows == sorted(output_rows, key=lambda row: row[0])
    name_by_code = {
        row["area_code"]: row["area_name"] for row in tiny.rows("boundaries")
    }
    districts = to_tuples(
        tiny.defined("multi_layer_lookup").select(["postcode", "lad23"])
    )
    assert set(output_rows) == {
        (postcode, name_by_code.get(code))
        for postcode, code in districts
        if postcode not in name_by_code
    }


def test_published_lookup_is_sorted_records_row_count_and_rejects_duplicate_keys(
    spark, tiny, tmp_path, out
):
    lookups.published_lookup(spark, tiny.folder, out)
    rows = read_output_rows(f"{out}/postcode_seats.parquet")
    assert rows == sorted(rows)
    assert read_csv_rows(list_output_files(f"{out}/postcode_seats.csv", "*.csv")) == [
        (p, code or "") for p, code in rows
    ]
    assert tables.load_document(spark, f"{out}/postcode_seats.json") == {
        "row_count": len(rows)
    }

    first_point = tiny.rows("postcode_points")[0]
    duplicate_key_dataset = tiny.copy_with(
        tmp_path / "clashing",
        postcode_points=[first_point, first_point | {"eastings": 1}],
    )
    with pytest.raises(ValueError, match="not unique"):
        lookups.published_lookup(spark, duplicate_key_dataset.folder, out)
    assert set(count_versions(out).values()) == {1}


def test_interrupted_batch_reuses_completed_tables_and_publishes_package_atomically(
    spark, tiny, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(crosswalks, "combine", stop)
        overlaps.crosswalk_batch(spark, tiny.folder, out)
    assert len(count_versions(out)) == 2 * len(PAIRS)

    monkeypatch.setattr(overlaps.PreparedLayers, "of", stop)
    assert_same_rows(
        overlaps.crosswalk_batch(spark, tiny.folder, out),
        tiny.defined("crosswalk_batch"),
    )
    assert_same_rows(
        analysis.best_fit_lookup(spark, tiny.folder, build_dir=out),
        tiny.defined("best_fit_lookup"),
    )
    assert list(count_versions(out).values()) == [1] * 3 * len(PAIRS)
    for overlap_type, sort_key in (
        ("area", lambda row: row[4]),
        ("pop", lambda row: row[2]),
        ("combo", lambda row: row[:2]),
    ):
        rows = read_output_rows(f"{out}/LSOA11_PARL25_{overlap_type}_overlap.parquet")
        assert rows == sorted(rows, key=sort_key)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "write_json", stop)
        release.publish_crosswalk_package(spark, tiny.folder, out)
    assert not Path(out, "package").exists()
    release.publish_crosswalk_package(spark, tiny.folder, out)
    package_dir = Path(out, "package")
    for resource in json.loads((package_dir / "datapackage.json").read_text())[
        "resources"
    ]:
        table_path = package_dir / resource["path"]
        assert (
            json.loads(table_path.with_suffix(".resource.json").read_text()) == resource
        )
        assert (
            len(read_csv_rows(table_path.with_suffix(".csv").glob("*.csv")))
            == resource["row_count"]
            > 0
        )


def test_release_build_uses_publisher_seats_and_resumes_after_interruption(
    spark, data, tmp_path, out, monkeypatch
):
    coded_seats = data.defined("coded_seats").to_pylist()
    unique_seats = [
        seat
        for seat in coded_seats
        if [other["short_code"] for other in coded_seats].count(seat["short_code"]) == 1
    ]
    code_by_seat = {
        (seat["nation"], seat["name"]): seat["short_code"]
        for seat in unique_seats
        if seat["short_code"]
    }
    entries = data.defined("list_entries").to_pylist()
    corrections = {
        e["seat_name"]: e["entry_value"]
        for e in entries
        if e["list_name"] == "correction"
    }
    areas = [row for row in data.rows("boundaries") if row["layer"] != "PARL25"]
    for seat in seats.reproject_layer(spark, data.folder).collect():
        name = (
            corrections.get(seat.name, seat.name)
            if seat.nation == "Wales"
            else seat.name
        )
        rounded_shape = [
            [[(round(x), round(y)) for x, y in ring] for ring in polygon]
            for polygon in brute.from_wkb(seat.geometry)
        ]
        if code := code_by_seat.get((seat.nation, name)):
            areas.append(
                {
                    "area_code": code,
                    "layer": "PARL25",
                    "geometry": brute.to_wkb(rounded_shape),
                }
            )
    expected = data.copy_with(tmp_path / "replaced", boundaries=areas)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release.Geography, "by_area", stop)
        release.full_release_build(spark, data.folder, out)
    assert_same_rows(
        release.full_release_build(spark, data.folder, out),
        expected.defined("crosswalk_batch"),
    )
    assert set(count_versions(out).values()) == {1}
    reference_queries = {
        "seat_checks": "validate_seat_table",
        "proxy_points": "proxy_points",
        "wide_lookup": "multi_layer_lookup",
        "postcode_seats": "published_lookup",
    }
    for table, query_name in reference_queries.items():
        assert_same_rows(
            read_output_rows(f"{out}/{table}.parquet"), expected.defined(query_name)
        )
    assert len(read_output_rows(f"{out}/seats_set_aside.parquet")) == len(
        coded_seats
    ) - len(code_by_seat)


def test_cli_runs_job_with_parameters_and_rejects_unknown_ones(spark, tiny, out):
    cli.main(["preview_points", tiny.folder, "--out", out, "--set", "rows=2"])
    assert len(read_output_rows(f"{out}/results/preview_points.parquet")) == 2
    with pytest.raises(SystemExit):
        cli.main(["preview_points", tiny.folder, "--set", "colour=red"])
