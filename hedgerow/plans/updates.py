"""Jobs that update stored tables with postcode changes or boundary corrections.

The postcode changes table holds the full change feed, not just the latest increment, so jobs can safely be rerun on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions.systems import EPSG_BRITISH_GRID
from hedgerow.operators import (
    changes,
    converter,
    crosswalks,
    digests,
    lookups,
    overlay,
    quality,
)
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.layers import Layers
from hedgerow.operators.locate import POSITION_COLUMNS, locate_single_area
from hedgerow.operators.pairs import stack
from hedgerow.operators.tile_index import TileIndex
from hedgerow.plans.build import POPULATION, IncrementalBuild
from hedgerow.plans.geography import PAIRS, Geography, rename_layer_columns
from hedgerow.session import run_concurrently, eager_shuffle_cleanup
from hedgerow.sources import geoparquet
from hedgerow.sources.inputs import DISTRICTS, NEW_SEATS, InputTables
from hedgerow.storage import scratch, tables
from hedgerow.storage.keyed import KeyedTable
from hedgerow.storage.stages import StageCache


def _load_initial_points(inputs: InputTables) -> DataFrame:
    return (
        inputs.points()
        .distinct()
        .withColumn("last_change_id", F.lit(None).cast("long"))
    )


def _load_latest_changes(inputs: InputTables) -> DataFrame:
    return scratch.checkpoint(
        changes.get_latest_changes(inputs.table("postcode_changes")), "changes"
    )


def merge_postcode_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge added, moved and terminated postcodes into the stored point table, rewriting only the affected files."""
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/current_points.parquet"
    inputs = InputTables(spark, data_dir)
    points_table, latest_changes_df = run_concurrently(
        spark,
        lambda: KeyedTable.open(
            spark, path, "postcode", lambda: _load_initial_points(inputs)
        ),
        lambda: _load_latest_changes(inputs),
    )
    return points_table.upsert(latest_changes_df).rows


def refresh_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored lookup by locating only the changed postcodes, and return the diff."""
    folder = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    index, latest_changes_df = run_concurrently(
        spark,
        lambda: TileIndex.kept(inputs.layers(NEW_SEATS), folder),
        lambda: _load_latest_changes(inputs),
    )

    def build_initial_lookup() -> DataFrame:
        return lookups.published_lookup(inputs.points(), index.whole(), NEW_SEATS)

    def locate_changed_postcodes() -> DataFrame:
        points_df = lookups.filter_publishable(latest_changes_df)
        located_df = locate_single_area(
            points_df,
            index.around(points_df, POSITION_COLUMNS),
            {NEW_SEATS: "short_code"},
        )
        return scratch.checkpoint(located_df, "placed")

    path = f"{folder}/postcode_seats.parquet"
    lookup_table, located_df = run_concurrently(
        spark,
        lambda: KeyedTable.open(spark, path, "postcode", build_initial_lookup),
        locate_changed_postcodes,
    )
    diff_df = scratch.checkpoint(
        changes.diff_lookup(lookup_table.near(located_df), located_df), "differences"
    )
    lookup_table.upsert(
        diff_df.selectExpr(
            "postcode", "new_code AS short_code", "outcome = 'removed' AS deleted"
        )
    )
    return diff_df


def correct_layer_overlaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer: str = DISTRICTS,
) -> DataFrame:
    """Assign each overlap within a layer to the area with the lowest code, and return the changed crosswalk entries.

    The stored lookups and crosswalks are updated. Point locations are recomputed only for this layer,
    and overlays only for its pairs. The uncorrected entries are kept in a separate table, so the job
    is idempotent: a rerun returns the same report and writes nothing.
    """
    folder = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    original_build = IncrementalBuild(Geography(inputs, PAIRS), folder)
    if layer not in original_build.geography.names:
        raise ValueError(
            f"the crosswalks have no layer {layer}; they have {original_build.geography.names}"
        )

    def run_build(build: IncrementalBuild) -> DataFrame:
        return stack(
            run_concurrently(
                spark, build.crosswalks, lambda: build.wide_lookup(read_back=False)
            )[0]
        )

    def write_corrected_layer(version_path: str) -> None:
        geoparquet.write(
            overlay.remove_overlaps(PreparedLayers.of(inputs.layers(layer))).areas,
            version_path,
            EPSG_BRITISH_GRID,
        )

    uncorrected_stages = original_build.lookup_stages(
        original_build.geography.names, POPULATION
    )
    with eager_shuffle_cleanup(spark), scratch.scope(spark):
        before_df, corrected_path = run_concurrently(
            spark,
            lambda: uncorrected_stages.table(
                "uncorrected_crosswalks.parquet", lambda: run_build(original_build)
            ),
            lambda: original_build.stages([layer]).run(
                f"{layer}_corrected.parquet", write_corrected_layer
            ),
        )
    corrected_layer = Layers.declare(
        geoparquet.read(spark, corrected_path, pattern=tables.PART_FILE_GLOB),
        "area_code",
        layer,
    )
    other_layers = Layers(
        inputs.layers().areas.where(F.col("layer") != layer), EPSG_BRITISH_GRID
    )
    with eager_shuffle_cleanup(spark), scratch.scope(spark):
        after_df = run_build(
            IncrementalBuild(
                Geography(inputs, PAIRS, layers=other_layers + corrected_layer), folder
            )
        )
    return crosswalks.diff_crosswalks(before_df, after_df)


def postcode_seat_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the history of each postcode's seat, for point-in-time conversion of old records."""
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/seat_history.parquet"
    inputs = InputTables(spark, data_dir)
    prepared_layers = PreparedLayers.of(inputs.layers(NEW_SEATS))
    history_df = changes.build_area_history(
        inputs.points(), inputs.table("postcode_changes"), prepared_layers, NEW_SEATS
    )
    return tables.save(rename_layer_columns(history_df, area_code=NEW_SEATS), path)


def convert_postcodes_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each pasted postcode's seat at the time it was pasted, using an as-of join to the seat history."""
    lines_df = InputTables(spark, data_dir).table("pasted_postcodes")
    code_column = NEW_SEATS.lower()
    converted_df = converter.join_as_of(
        lines_df, postcode_seat_history(spark, data_dir, out_dir), code_column
    )
    return converted_df.select(
        "line_id", "list_id", "line_no", "pasted_at", "status", code_column
    )


def diff_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff the point table before and after the postcode changes, and write its change log entry.

    A version is rewritten only if its inputs have changed, and only the key ranges whose digests differ are joined.
    """
    folder = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    key = "postcode"

    def get_or_build_version(
        name: str, build: Callable[[], DataFrame], *sources: str
    ) -> digests.TableVersion:
        stages = StageCache.over(spark, f"{folder}/{name}", map(inputs.path, sources))
        return digests.TableVersion.kept(stages, "points.parquet", [key], build)

    def build_updated_points() -> DataFrame:
        return changes.upsert(
            _load_initial_points(inputs), _load_latest_changes(inputs)
        )

    versions = run_concurrently(
        spark,
        lambda: get_or_build_version(
            "old", inputs.table("postcode_points").distinct, "postcode_points"
        ),
        lambda: get_or_build_version(
            "new", build_updated_points, "postcode_points", "postcode_changes"
        ),
    )
    old_df, new_df, unchanged_rows = digests.differences(*versions, [key])
    diff_df = tables.save(
        quality.diff_versions(old_df, new_df, key, unchanged_rows),
        f"{folder}/differences.parquet",
    )
    tables.save_document(
        spark, f"{folder}/change_log.json", quality.build_change_log_entry(diff_df)
    )
    return diff_df
