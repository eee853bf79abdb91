"""Streaming jobs.

Each ``maintain_*``, ``convert_*`` or ``apply_*`` function processes the available data on any stream and
returns its stored table. The matching ``stream_*`` job replays an input table through that function.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.operators import changes, lookups, population, range_index
from hedgerow.operators.converter import DEFAULT_OUTPUT, Converter, with_postcode_keys
from hedgerow.operators.locate import (
    POSITION_COLUMNS,
    containing_areas,
    locate_single_area,
)
from hedgerow.operators.pairs import select_pair
from hedgerow.operators.tile_index import TileIndex
from hedgerow.plans.converter import RESULT_COLUMNS
from hedgerow.plans.geography import Geography, rename_layer_columns
from hedgerow.session import run_concurrently
from hedgerow.sources import converter_files
from hedgerow.sources.inputs import (
    DISTRICTS,
    NEW_SEATS,
    OLD_SEATS,
    SMALL_AREAS,
    InputTables,
)
from hedgerow.storage import scratch, tables
from hedgerow.streaming.batches import (
    BatchTable,
    deduplicate_stream,
    process_available,
    replay_as_stream,
)

REPLAY_BATCHES = 3


def _replay_input(
    inputs: InputTables, table_name: str, folder: str, *columns: str
) -> DataFrame:
    df = inputs.table(table_name).select(*columns or "*")
    return replay_as_stream(
        df, inputs.path(table_name), f"{folder}/deliveries", REPLAY_BATCHES
    )


def _locate_batch(
    batch_df: DataFrame, index: TileIndex, layer_columns: Mapping[str, str]
) -> DataFrame:
    """Replace a batch's coordinates with their containing areas, reading only the relevant part of the index."""
    points = scratch.checkpoint(batch_df, "batch")
    return locate_single_area(
        points, index.around(points, POSITION_COLUMNS), layer_columns
    ).drop(*POSITION_COLUMNS)


def maintain_postcode_lookup(
    points: DataFrame, index: TileIndex, layer_columns: Mapping[str, str], folder: str
) -> DataFrame:
    """Append each postcode to a stored lookup when it first arrives. ``layer_columns`` maps layers to column names."""
    schema = ", ".join(
        f"{name} string" for name in ("postcode", *layer_columns.values())
    )
    lookup_table = BatchTable(points.sparkSession, f"{folder}/lookup", schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup_table.add(_locate_batch(batch_df, index, layer_columns), batch_id)

    process_available(
        deduplicate_stream(points.select("postcode", *POSITION_COLUMNS), "postcode"),
        folder,
        "append",
        append_batch,
    )
    return lookup_table.read()


def stream_assign_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign postcode points to seats and districts as files arrive, deduplicating by postcode."""
    folder = f"{scratch.resolve_output_folder(spark, out_dir)}/assigned_points"
    inputs = InputTables(spark, data_dir)
    points, index = run_concurrently(
        spark,
        lambda: _replay_input(
            inputs, "postcode_points", folder, "postcode", *POSITION_COLUMNS
        ),
        lambda: TileIndex.kept(inputs.layers(NEW_SEATS, DISTRICTS), folder),
    )
    return maintain_postcode_lookup(
        points,
        index,
        {layer: layer.lower() for layer in (NEW_SEATS, DISTRICTS)},
        folder,
    )


def convert_line_stream(
    lines: DataFrame, converter: Converter, folder: str
) -> DataFrame:
    """Convert each pasted line when it first arrives, and append the result to a stored table."""
    schema = (
        "line_id bigint, list_id bigint, line_no int, area_id string, result string"
    )
    results_table = BatchTable(lines.sparkSession, f"{folder}/answers", schema)
    blocks = range_index.to_block_table(converter.ranges)
    last_ranges = scratch.checkpoint(
        range_index.last_ranges_per_outward_code(blocks.whole().drop("outward")),
        "closing",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = scratch.checkpoint(batch_df, "batch")
        ranges = range_index.get_candidate_ranges(
            with_postcode_keys(batch_df, check_shape=converter.check_shape),
            blocks,
            last_ranges,
        )
        results_table.add(
            replace(converter, ranges=ranges).convert(batch_df).select(*RESULT_COLUMNS),
            batch_id,
        )

    process_available(
        deduplicate_stream(lines, "line_id"), folder, "append", append_batch
    )
    return results_table.read()


def stream_convert_postcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert pasted lines as they arrive, producing exactly one result per line."""
    folder = f"{scratch.resolve_output_folder(spark, out_dir)}/converted_lines"
    inputs = InputTables(spark, data_dir)
    downloads = inputs.downloads(converter_files.ROOT)
    lines, ranges, attributes = run_concurrently(
        spark,
        lambda: _replay_input(
            inputs,
            "pasted_postcodes",
            folder,
            "line_id",
            "list_id",
            "line_no",
            "raw_text",
            "output_type",
        ),
        lambda: scratch.checkpoint(converter_files.read_ranges(downloads), "ranges"),
        lambda: scratch.checkpoint(
            converter_files.read_attributes(downloads), "attributes"
        ),
    )
    return convert_line_stream(lines, Converter(ranges, attributes), folder)


def maintain_usage_counts(lines: DataFrame, folder: str) -> DataFrame:
    """Maintain exact counts of lines and lists per day and output type; late lines update earlier days."""
    key_columns = ("usage_day", "output_type")
    schema = "usage_day date, output_type string, line_count bigint, well_formed_count bigint, list_count bigint"
    usage_table = BatchTable(lines.sparkSession, f"{folder}/usage", schema, key_columns)

    # Unpivot each line into one row for its line ID and one for its list ID. Deduplicating and counting
    # these gives exact distinct counts without holding a day's IDs in a single state row.
    ids_df = with_postcode_keys(lines).selectExpr(
        "date(pasted_at) AS usage_day",
        f"coalesce(output_type, '{DEFAULT_OUTPUT}') AS output_type",
        "stack(2, true, line_id, well_formed, false, list_id, false) AS (is_line, id, is_well_formed)",
    )
    counts_df = (
        deduplicate_stream(ids_df)
        .groupBy(*key_columns)
        .agg(
            F.expr("count_if(is_line) AS line_count"),
            F.expr("count_if(is_well_formed) AS well_formed_count"),
            F.expr("count_if(NOT is_line) AS list_count"),
        )
    )
    process_available(counts_df, folder, "update", usage_table.add)
    return usage_table.read()


def stream_daily_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily converter usage counts by requested output type."""
    folder = f"{scratch.resolve_output_folder(spark, out_dir)}/daily_usage"
    inputs = InputTables(spark, data_dir)
    lines = _replay_input(
        inputs,
        "pasted_postcodes",
        folder,
        "line_id",
        "list_id",
        "raw_text",
        "output_type",
        "pasted_at",
    )
    return maintain_usage_counts(lines, folder)


def apply_lookup_changes(
    change_feed: DataFrame, points: DataFrame, index: TileIndex, layer: str, folder: str
) -> DataFrame:
    """Upsert a change feed into the published lookup of ``points``. State holds the latest change per postcode."""
    schema = "postcode string, short_code string, last_change_id bigint"
    lookup_table = BatchTable(
        change_feed.sparkSession, f"{folder}/lookup", schema, ("postcode",)
    )
    lookup_table.start_with(
        lambda: lookups.published_lookup(points, index.whole(), layer)
    )

    def upsert_batch(latest_changes: DataFrame, batch_id: int) -> None:
        lookup_table.add(
            _locate_batch(latest_changes, index, {layer: "short_code"}), batch_id
        )

    process_available(
        changes.get_latest_changes(lookups.filter_publishable(change_feed)),
        folder,
        "update",
        upsert_batch,
    )
    return lookup_table.read()


def stream_lookup_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the published lookup from a change feed with late, duplicate or out-of-order records."""
    folder = f"{scratch.resolve_output_folder(spark, out_dir)}/current_lookup"
    inputs = InputTables(spark, data_dir)
    change_feed, index = run_concurrently(
        spark,
        lambda: _replay_input(inputs, "postcode_changes", folder),
        lambda: TileIndex.kept(inputs.layers(NEW_SEATS), folder),
    )
    return apply_lookup_changes(change_feed, inputs.points(), index, NEW_SEATS, folder)


def apply_population_changes(
    change_feed: DataFrame, geography: Geography, folder: str
) -> DataFrame:
    """Incrementally update the geography's population crosswalks from a change feed.

    Each batch locates only the old and new positions of its postcodes, and applies the deltas to the
    stored counts. Weights and shares are then derived from the counts, without rescanning other postcodes.
    """
    spark = change_feed.sparkSession
    layers = geography.names
    crosswalk_path = f"{folder}/crosswalk"
    points_schema = "postcode string, eastings bigint, northings bigint"
    points_table = BatchTable(
        spark, f"{folder}/points", points_schema, ("postcode",), looked_up=True
    )
    layer_fields = ", ".join(f"`{layer}` string" for layer in layers)
    counts_table = BatchTable(
        spark, f"{folder}/tally", f"{layer_fields}, row_count bigint, postcodes bigint"
    )
    crosswalk_tables = tables.RollingTables(spark)

    def publish_crosswalk(counts_df: DataFrame) -> None:
        weighted_df = population.with_weights(
            counts_df, geography.inputs.population(), SMALL_AREAS
        )
        crosswalk_tables.save(
            population.population_overlap(weighted_df, geography.pairs), crosswalk_path
        )

    def update_counts(latest_changes: DataFrame, batch_id: int) -> None:
        old_points = points_table.read(before=batch_id, only=latest_changes).withColumn(
            "sign", F.lit(-1)
        )
        new_points = latest_changes.where("NOT deleted").selectExpr(
            "postcode", *POSITION_COLUMNS, "1 AS sign"
        )
        signed_points = scratch.checkpoint(old_points.unionByName(new_points), "moves")
        located_df = containing_areas(
            signed_points,
            index.around(signed_points, POSITION_COLUMNS),
            {layer: layer for layer in layers},
        )
        deltas_df = population.aggregate_lookup(
            located_df, SMALL_AREAS, layers, by=["sign"]
        )
        counts_table.replace(
            population.apply_count_deltas(
                counts_table.read(before=batch_id), deltas_df, layers
            ),
            batch_id,
        )
        publish_crosswalk(counts_table.read(before=batch_id + 1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_changes = scratch.checkpoint(batch_df.drop("last_change_id"), "batch")
        run_concurrently(
            spark,
            lambda: update_counts(latest_changes, batch_id),
            lambda: points_table.add(latest_changes, batch_id),
        )

    index, *_ = run_concurrently(
        spark,
        lambda: TileIndex.kept(geography.layers, folder, lambda _: geography.ground),
        lambda: counts_table.start_with(
            lambda: population.aggregate_lookup(
                geography.contained(), SMALL_AREAS, layers
            )
        ),
        lambda: points_table.start_with(geography.inputs.points().distinct),
    )
    process_available(
        changes.get_latest_changes(change_feed), folder, "update", process_batch
    )
    if not tables.exists(spark, crosswalk_path):
        publish_crosswalk(counts_table.read())
    return tables.load(spark, crosswalk_path)


def stream_population_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the old-to-new-seat population crosswalk as postcodes are added, moved and terminated."""
    folder = f"{scratch.resolve_output_folder(spark, out_dir)}/current_overlap"
    layer_pair = (OLD_SEATS, NEW_SEATS)
    geography = Geography.of(spark, data_dir, layer_pair)
    crosswalks_df = apply_population_changes(
        _replay_input(geography.inputs, "postcode_changes", folder), geography, folder
    )
    return rename_layer_columns(select_pair(crosswalks_df, layer_pair), *layer_pair)
