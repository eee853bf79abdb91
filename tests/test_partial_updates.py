"""Tests that incremental updates read and rewrite only the affected files."""

import random
from itertools import count, product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hedgerow.operators import range_index
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.locate import POSITION_COLUMNS, locate
from hedgerow.operators.tile_index import TileIndex
from hedgerow.plans import lookups, updates
from hedgerow.session import create_local_dataframe
from hedgerow.storage import files, keyed, tables
from hedgerow.storage.keyed import KeyedTable
from hedgerow.streaming import batches, jobs
from tests import brute
from tests.shapes import ORIGIN, rectangle, random_degenerate_areas
from tests.support import assert_same_rows, make_layers, to_tuples, list_output_files

POINTS_SCHEMA = "postcode string, eastings long, northings long"
CHANGES_SCHEMA = "id string, value int, deleted boolean"
GRID_AREAS = {
    f"{x} {y}": rectangle(x, y, x + 10, y + 10)
    for x, y in product(range(0, 3000, 100), repeat=2)
}


def corrupt_unneeded_files(folder, column, *needed_values):
    """Corrupt every Parquet file with none of `needed_values` in `column`, so that a job reading one fails."""
    all_files = sorted(Path(folder).rglob("*.parquet"))
    unneeded_files = [
        file
        for file in all_files
        if not set(needed_values)
        & set(pq.ParquetFile(file).read([column])[0].to_pylist())
    ]
    assert len(unneeded_files) > 0.7 * len(all_files) > 8
    for file in unneeded_files:
        file.write_bytes(b"spoiled".ljust(file.stat().st_size))


def identities(path):
    return {
        file.name: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in list_output_files(path)
    }


def test_reopened_tile_index_locates_points_like_prepared_layers(
    spark, out, any_tiling
):
    layers = make_layers(
        spark,
        A=random_degenerate_areas(1, "a", 12),
        B=random_degenerate_areas(2, "b", 12),
    )
    lattice = product(*(range(start - 1, start + 18) for start in ORIGIN))
    points = create_local_dataframe(
        spark,
        [("p", *position) for position in [*lattice, (None, 1), (-5, 10**9)]],
        POINTS_SCHEMA,
    )
    expected = locate(
        points, prepared := PreparedLayers.of(layers), {"A": "a", "B": "b"}
    ).toArrow()
    TileIndex.kept(layers, out, lambda _: prepared)
    reopened = TileIndex.kept(layers, out, prepare=None)
    for loaded_layers in reopened.whole(), reopened.around(points, POSITION_COLUMNS):
        assert_same_rows(locate(points, loaded_layers, {"A": "a", "B": "b"}), expected)


def test_micro_batch_reads_only_index_files_for_its_cells(spark, tmp_path, out):
    index = TileIndex.kept(make_layers(spark, A=GRID_AREAS), out)
    input_dir = str(tmp_path / "inbox")
    corrupt_unneeded_files(
        f"{out}/_stages/tile_index/tiles", "area_code", "100 200", "2900 0"
    )
    points = create_local_dataframe(
        spark, [("p", 105, 205), ("q", 2901, 1), ("r", 111, 205)], POINTS_SCHEMA
    )
    points.write.parquet(input_dir)
    lookup = jobs.maintain_postcode_lookup(
        batches.read_parquet_stream(spark, input_dir, POINTS_SCHEMA, 100),
        index,
        {"A": "field"},
        out,
    )
    assert_same_rows(lookup, [("p", "100 200"), ("q", "2900 0"), ("r", None)])
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        index.whole().bundles.collect()

    rebuilt_index = TileIndex.kept(
        make_layers(spark, A=GRID_AREAS | {"100 200": rectangle(108, 200, 118, 210)}),
        out,
    )
    assert (
        to_tuples(
            locate(points, rebuilt_index.whole(), {"A": "field"}).where(
                "field = '100 200'"
            )
        )[0][0]
        == "r"
    )


def test_batch_reads_only_blocks_for_its_keys_and_outward_codes(spark, out):
    table = batches.BatchTable(
        spark, out, "id long, value long", ("id",), looked_up=True
    )
    table.start_with(lambda: spark.range(500).selectExpr("id", "-id AS value"))
    table.add(
        create_local_dataframe(
            spark, [(7, 70, False), (8, None, True)], f"{table.schema}, deleted boolean"
        ),
        0,
    )
    assert table.read().count() == 499
    corrupt_unneeded_files(next(Path(out).glob("snapshot_*")), "id", 6, 7, 8)
    assert_same_rows(table.read(only=spark.range(6, 9)), [(6, -6), (7, 70)])

    ranges = spark.range(500).selectExpr(
        f"id * {36**3 // 2} AS range_start", "id AS area_id"
    )
    blocks = range_index.to_block_table(ranges)
    keys = spark.range(1).selectExpr(f"{5 * 36**3 + 1}L AS postcode_key")
    corrupt_unneeded_files(
        Path(blocks.rows.inputFiles()[0].removeprefix("file:")).parents[1],
        "area_id",
        10,
    )
    assert sorted(
        row.area_id
        for row in range_index.get_candidate_ranges(
            keys, blocks, ranges.limit(0)
        ).collect()
    ) == [10, 11]


def make_keyed_table(spark, path, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 10)
    rows = {f"k{i:03}": i for i in range(0, 200, 2)}
    return (
        KeyedTable.open(
            spark,
            path,
            "id",
            lambda: create_local_dataframe(spark, rows.items(), "id string, value int"),
        ),
        rows,
    )


def test_upsert_rewrites_only_files_with_changed_rows(spark, out, monkeypatch):
    (table, expected), rng = make_keyed_table(spark, out, monkeypatch), random.Random(0)
    for changes in (
        {"k010": -1, "k011": None, "k150": "deleted", "k050": 50, "k071": "deleted"},
        {"a": 1, "é": 2, "k030": 3},
        {f"k{i:03}": "deleted" for i in range(40, 85)},
        {f"k{i:03}": rng.choice([1, "deleted"]) for i in rng.sample(range(200), 6)},
    ):
        stats_before, keys_by_file = identities(out), {
            file.name: set(pd.read_parquet(file).id) for file in list_output_files(out)
        }
        changed_keys = [
            key
            for key, value in changes.items()
            if expected.get(key, "deleted") != value
        ]
        rows = [
            (key, None if value == "deleted" else value, value == "deleted")
            for key, value in changes.items()
        ]
        table = table.upsert(create_local_dataframe(spark, rows, CHANGES_SCHEMA))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value != "deleted"
        }
        assert_same_rows(table.rows, expected.items())
        assert_same_rows(pq.read_table(out), expected.items())

        replaced_files = {
            name for name, _ in stats_before.items() - identities(out).items()
        }
        assert {
            name for name in keys_by_file if keys_by_file[name] & set(changed_keys)
        } <= replaced_files and len(replaced_files) <= len(changed_keys)
        assert {
            file.name
            for file in list_output_files(
                max(Path(out).parent.glob("_versions/out.v*"))
            )
        } == replaced_files
        bounds = [bound for key_range in table.ranges for bound in key_range[:2]]
        assert (
            bounds == sorted(bounds)
            and KeyedTable.open(spark, out, "id", None).ranges == table.ranges
        )

    empty_table = table.upsert(table.rows.selectExpr("*", "true AS deleted"))
    assert pq.read_table(out).shape == (0, 2)
    assert_same_rows(
        empty_table.upsert(
            create_local_dataframe(spark, [("x", 1, False)], CHANGES_SCHEMA)
        ).rows,
        [("x", 1)],
    )


def test_upsert_handles_table_not_sorted_by_key(spark, out):
    tables.save(spark.range(50).repartition(4), out)
    table = KeyedTable.open(spark, out, "id", None).upsert(
        spark.range(45, 55).selectExpr("id", "id < 50 AS deleted")
    )
    assert_same_rows(table.rows, [(i,) for i in (*range(45), *range(50, 55))])


def test_partial_rewrite_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch
):
    original_move, outcomes = files.move, []
    old = {"part-a": "old", "part-b": "old", "notes": "mine"}
    new = {"part-a": "old", "part-c": "new", "notes": "mine"}

    def read_contents(path):
        return {file.name: file.read_text() for file in Path(path).glob("[!._]*")}

    for fail_at in count():
        path, rename_counter = str(tmp_path / str(fail_at) / "table"), count()
        with tables.new_version(spark, path) as staging_dir:
            for name in ("part-a", "part-b"):
                files.write_bytes(spark, f"{staging_dir}/{name}", b"old")
        Path(path, "notes").write_text("mine")
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "move",
                lambda *args: (
                    original_move(*args) if next(rename_counter) < fail_at else 1 / 0
                ),
            )
            try:
                with tables.amendment(spark, path, {"part-a"}) as staging_dir:
                    files.write_bytes(spark, f"{staging_dir}/part-c", b"new")
                break
            except ZeroDivisionError:
                assert read_contents(path) in (old, {})
        assert tables.exists(spark, path) and read_contents(path) in (old, new)
        tables.recover_pending_commits(spark, path)
        outcomes.append(read_contents(path))
    assert (
        outcomes == [old, *[new] * (fail_at - 1)]
        and read_contents(path) == new
        and fail_at > 5
    )


def test_incremental_change_rewrites_one_points_file_and_one_lookup_file(
    spark, tiny, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_FILE", 50)
    seats = [
        {"area_code": code, "layer": "PARL25", "geometry": brute.to_wkb(shape)}
        for code, shape in GRID_AREAS.items()
    ]
    points = [
        {
            "postcode": f"P{n}",
            "eastings": n % 30 * 100 + 1,
            "northings": n // 30 * 100 + 1,
        }
        for n in range(900)
    ]
    change = (
        tiny.rows("postcode_changes")[0]
        | points[0]
        | {"postcode": "P500", "change_type": "move"}
    )
    baseline_dir, changed_dir = (
        tiny.copy_with(
            tmp_path / name,
            boundaries=seats,
            postcode_points=points,
            postcode_changes=change_feed,
        ).folder
        for name, change_feed in (("quiet", []), ("moved", [change]))
    )
    updates.merge_postcode_changes(spark, baseline_dir, out), updates.refresh_lookup(
        spark, baseline_dir, out
    )
    table_paths = [f"{out}/current_points.parquet", f"{out}/postcode_seats.parquet"]
    stats_before = list(map(identities, table_paths))
    corrupt_unneeded_files(f"{out}/_stages/tile_index/tiles", "area_code", "0 0")

    for expected_report in ([("P500", "reassigned", "2000 1600", "0 0")], []):
        merged = updates.merge_postcode_changes(spark, changed_dir, out)
        assert to_tuples(merged.where("postcode = 'P500'")) == [
            ("P500", 1, 1, change["change_id"])
        ]
        assert (
            to_tuples(updates.refresh_lookup(spark, changed_dir, out))
            == expected_report
        )
        assert [
            len(stats.items() - identities(path).items())
            for stats, path in zip(stats_before, table_paths)
        ] == [1, 1]
        assert (
            len(list(Path(out).glob("_versions/*/*.parquet"))) == 2
            and len(stats_before[0]) >= 18
        )


def test_published_lookup_can_be_refreshed_in_place(spark, tiny, out):
    lookups.published_lookup(spark, tiny.folder, out)
    assert_same_rows(
        updates.refresh_lookup(spark, tiny.folder, out), tiny.defined("refresh_lookup")
    )
    expected = tiny.defined("current_lookup").drop_columns("last_change_id")
    assert_same_rows(pq.read_table(f"{out}/postcode_seats.parquet"), expected)
