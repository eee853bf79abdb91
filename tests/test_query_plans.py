"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from hedgerow.operators import batches
from hedgerow.operators.locate import locate
from hedgerow.plans import converter, overlaps, seats
from hedgerow.plans.geography import LOOKUP_LAYERS, PAIRS, Geography
from hedgerow.storage import scratch


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        converter.convert_postcodes,
        overlaps.layer_overlap_audit,
        seats.unmatched_seat_names,
    ],
)
def test_spatial_range_and_fuzzy_joins_are_planned_as_equi_joins(
    job, spark, tiny, plan_of, salting, monkeypatch
):
    checkpointed_dfs = []
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: checkpointed_dfs.append(df) or original_store(df, path),
    )
    plan = plan_of(job(spark, tiny.folder)) + "".join(map(plan_of, checkpointed_dfs))
    assert (
        "Join" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    )


def test_points_are_column_pruned_and_shuffled_once_for_all_layers(
    spark, tiny, plan_of
):
    geography = Geography.of(spark, tiny.folder)
    plan = plan_of(
        locate(
            geography.inputs.points(),
            geography.ground,
            {layer: layer for layer in LOOKUP_LAYERS},
        )
    )
    assert (
        "ReadSchema: struct<postcode:string,eastings:bigint,northings:bigint>" in plan
    )
    # The only other shuffle aggregates the partial counts per cell.
    assert plan.count("REPARTITION_BY_NUM") == count_operators(plan, "MapInArrow") == 1


def test_spatial_join_partition_count_scales_with_input_size(
    spark, tiny, plan_of, monkeypatch
):
    geography = Geography.of_layers(spark, tiny.folder, "PARL25")
    points = geography.inputs.points()
    prepared = geography.ground
    monkeypatch.setattr(batches, "INPUT_BYTES_PER_TASK", 10_000)

    def get_partition_count(df):
        return int(
            re.search(
                r"(\d+)\), REPARTITION_BY_NUM",
                plan_of(locate(df, prepared, {"PARL25": "seat"})),
            )[1]
        )

    assert (
        spark.sparkContext.defaultParallelism
        < get_partition_count(points)
        < get_partition_count(points.union(points))
    )


def test_all_layer_pairs_share_one_overlay_and_one_points_scan(spark, tiny, plan_of):
    plan = plan_of(Geography.of(spark, tiny.folder, *PAIRS).combined())
    assert (
        count_operators(plan, "FlatMapGroupsInArrow")
        == plan.count("ReadSchema: struct<postcode:string")
        == 1
    )


def test_layer_and_folder_filters_are_pushed_down_to_scan(spark, tiny, plan_of):
    inputs = Geography.of(spark, tiny.folder).inputs
    assert "EqualTo(layer,PARL25)" in plan_of(inputs.layers("PARL25").areas)
    assert "StringStartsWith(file_path,converter/)" in plan_of(
        converter.read_lookup_json(spark, tiny.folder)
    )
