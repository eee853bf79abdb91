"""Tests for the shuffle and storage footprint of the large jobs."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from hedgerow.kernels import packing, pieces
from hedgerow.operators import batches, borders, lookups, reshape
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.locate import containing_areas
from hedgerow.operators.mask import Mask
from hedgerow.operators.tile_index import TileIndex
from hedgerow.plans import release, updates
from hedgerow.plans.build import IncrementalBuild
from hedgerow.plans.geography import PAIRS, Geography
from hedgerow.storage import files, scratch
from hedgerow.storage.stages import StageCache
from tests.shapes import jagged_coast, rectangle
from tests.support import assert_same_rows, make_layers, to_tuples


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def stored_bytes(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def make_postcodes(spark):
    return spark.range(50_000).selectExpr(
        "'AB' || (id DIV 400) || ' ' || conv(id % 400, 10, 26) AS postcode"
    )


@pytest.fixture
def steps(spark, monkeypatch):
    """Map the path of each intermediate result to whether shuffle file cleanup was enabled when it was written."""
    cleanup_by_path = {}
    original_store = scratch._store

    def store_spy(df, path):
        cleanup_by_path[path] = (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return cleanup_by_path


def test_pack_round_trip_is_bit_exact_regardless_of_batching():
    rng = np.random.default_rng(0)
    edge_cases = [
        0.0,
        -0.0,
        np.nan,
        np.inf,
        -np.inf,
        1e300,
        5e-324,
        -0.25,
        2.0**31,
        1 - 2.0**31,
        2.0**31 - 1,
    ]
    values = np.concatenate(
        [edge_cases, rng.integers(-9e6, 9e6, 200), rng.normal(0, 1e6, 200)]
    )
    sizes = np.array([1, 128, 255, 2, 40])
    original = pieces.pieces_from_columns(
        *rng.choice(values, (6, sizes.sum())), *rng.integers(0, 2, (2, sizes.sum()))
    )
    packed = packing.pack(original, sizes)
    unpacked, unpacked_sizes = packing.unpack(packed)
    assert (
        unpacked.tobytes() == original.tobytes()
        and unpacked_sizes.tolist() == sizes.tolist()
    )
    assert (
        packing.unpack([packed[4], packed[1]])[0].tobytes()
        == original[-40:].tobytes() + original[1:129].tobytes()
    )
    assert (
        packing.pack(original[:0], sizes[:0]) == [] and len(packing.unpack([])[0]) == 0
    )
    integer_piece = pieces.pieces_from_columns(*np.ones((6, 1)))
    assert (
        packing.unpack(packing.pack(integer_piece, sizes[:1]))[0].tobytes()
        == integer_piece.tobytes()
    )


def test_dissolve_shuffles_geometries_once_without_a_join(spark):
    areas_df = make_layers(
        spark, A={"a": rectangle(0, 0, 2, 2), "b": rectangle(2, 0, 4, 2)}
    ).areas
    dissolved_df = reshape.dissolve(areas_df, ["layer"])
    plan = get_executed_plan(dissolved_df)
    # One exchange shuffles the geometries and the other shuffles the counts.
    assert len(re.findall("Exchange", plan)) == 2 and "Join" not in plan
    assert to_tuples(dissolved_df.select("layer", "area", "area_count")) == [
        ("A", 8.0, 2)
    ]


def test_checkpoint_is_stored_compactly(spark):
    assert (
        stored_bytes(scratch.checkpoint(make_postcodes(spark), "postcodes"))
        < 3 * 50_000
    )


def test_release_change_log_cleans_up_intermediate_results(spark, tiny, out, steps):
    change_log_df = release.release_change_log(spark, tiny.folder, out)
    assert (
        steps
        and all(steps.values())
        and not any(files.exists(spark, path) for path in steps)
    )
    assert change_log_df.count() == 7


def test_cached_stage_is_stored_compactly(spark, out):
    stage_df = StageCache(spark, out, lambda: None).table(
        "lookup.parquet", lambda: make_postcodes(spark), ["postcode"]
    )
    assert stored_bytes(stage_df) < 3 * 50_000


def test_layer_correction_cleans_up_intermediate_results(spark, tiny, out, steps):
    changes_df = updates.correct_layer_overlaps(spark, tiny.folder, out)
    assert (
        steps
        and all(steps.values())
        and not any(files.exists(spark, path) for path in steps)
    )
    assert {row.outcome for row in changes_df.collect()} <= {
        "added",
        "removed",
        "changed",
    }


def bytes_per_piece(bundles_df):
    packed = [row.pieces for row in bundles_df.select("pieces").collect()]
    return sum(map(len, packed)) / len(packing.unpack(packed)[0])


def test_tile_index_is_compact_and_rebuilt_on_format_change(spark, out, monkeypatch):
    layers = make_layers(spark, A={"island": [[jagged_coast(2000)]]})
    tiles_df = TileIndex.kept(layers, out).whole().bundles
    assert bytes_per_piece(tiles_df) < pieces.PIECE_DTYPE.itemsize / 3
    monkeypatch.setattr(packing, "FORMAT", packing.FORMAT + 1)
    assert not set(tiles_df.inputFiles()) & set(
        TileIndex.kept(layers, out).whole().bundles.inputFiles()
    )


def test_points_are_deduplicated_in_partitions_of_bounded_size(
    spark, tiny, monkeypatch
):
    geography = Geography.of_layers(spark, tiny.folder, "PARL25")
    input_df = geography.inputs.points()
    proxy_rows = to_tuples(geography.proxy_points())
    monkeypatch.setattr(batches, "INPUT_BYTES_PER_TASK", stored_bytes(input_df) // 5)
    points_df = geography.points(postcodes=input_df.union(input_df))
    assert re.search(
        r"HashAggregate.*\n.*HashAggregate.*\n.*hashpartitioning\(postcode.*, 10\)",
        get_executed_plan(points_df),
    )
    assert_same_rows(points_df, [*set(to_tuples(input_df)), *proxy_rows])


def test_outline_segments_are_packed_compactly(spark):
    bundles_df, _ = borders.outlines(
        make_layers(spark, A={"island": [[jagged_coast(2000)]]})
    )
    assert bytes_per_piece(bundles_df) < pieces.PIECE_DTYPE.itemsize / 4


def test_merge_partition_count_scales_with_lookup_count(spark, monkeypatch):
    lookup_df = scratch.checkpoint(
        make_postcodes(spark).selectExpr("postcode", "'a' AS code"), "lookup"
    )
    monkeypatch.setattr(batches, "INPUT_BYTES_PER_TASK", stored_bytes(lookup_df) // 3)

    def count_partitions(num_lookups):
        merged_df = lookups.merge_lookups(
            [lookup_df.toDF("postcode", f"code{i}") for i in range(num_lookups)]
        )
        return int(
            re.search(r"hashpartitioning\(.*, (\d+)\)", get_executed_plan(merged_df))[1]
        )

    assert count_partitions(4) == 2 * count_partitions(2)


def test_both_overlay_inputs_are_packed_compactly(spark, tiny):
    geography = Geography.of_layers(spark, tiny.folder, "LSOA11", "PARL25")
    assert bytes_per_piece(geography.ground.bundles) < pieces.PIECE_DTYPE.itemsize / 4
    assert (
        bytes_per_piece(Mask.of(geography.layers).bundles())
        < pieces.PIECE_DTYPE.itemsize / 2
    )


def test_build_shuffles_postcodes_once(spark, tiny, out, monkeypatch, salting):
    written_dfs = []
    original_compressed = scratch.compressed
    monkeypatch.setattr(
        scratch,
        "compressed",
        lambda df: written_dfs.append(df) or original_compressed(df),
    )
    geography = Geography.of(spark, tiny.folder, *PAIRS)
    assigned_df = IncrementalBuild(geography, out).placed_points()
    (plan,) = (get_executed_plan(df) for df in written_dfs if "postcode" in df.columns)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*(?:postcode|_order)#", plan)) == 1
    )
    assert_same_rows(assigned_df, geography.contained())


def test_containing_areas_deduplicates_points_across_partitions(spark, any_tiling):
    staggered_areas = {f"a{i}": rectangle(10 * i, 0, 10 * i + 15, 10) for i in range(4)}
    identical_areas = {f"s{i}": rectangle(0, 0, 30, 10) for i in range(5)}
    columns = (
        "nullif(id % 3, 0) AS postcode",
        "nullif(id % 50, 7) AS eastings",
        "5L AS northings",
    )
    points_df = spark.range(0, 1500, 1, 4).selectExpr(*columns)
    for layer in staggered_areas, identical_areas:
        prepared = PreparedLayers.of(make_layers(spark, A=layer))
        expected_df = containing_areas(points_df.distinct(), prepared, {"A": "codes"})
        assert_same_rows(
            containing_areas(points_df, prepared, {"A": "codes"}, distinct=True),
            expected_df,
        )
