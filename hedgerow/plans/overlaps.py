"""Jobs that measure the overlap between two layers, by area and by population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import gaps, lookups, overlay
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.pairs import Pair, stack, select_pair
from hedgerow.plans.build import IncrementalBuild, share_sort_order, table_name
from hedgerow.plans.geography import PAIRS, Geography, rename_layer_columns
from hedgerow.session import map_concurrently
from hedgerow.sources.inputs import (
    DISTRICTS,
    NEW_SEATS,
    OLD_SEATS,
    SMALL_AREAS,
    InputTables,
)
from hedgerow.storage import scratch, tables

# Areas whose intersection is at most this many square metres are treated as touching, not overlapping.
MIN_OVERLAP_AREA = 0.01


def _save_per_pair(
    overlap_df: DataFrame, pairs: Sequence[Pair], kind: str, out_dir: str | None
) -> DataFrame:
    spark = overlap_df.sparkSession
    folder = scratch.resolve_output_folder(spark, out_dir)
    checkpointed_df = scratch.checkpoint(overlap_df, kind)

    def save_pair(pair: Pair) -> None:
        tables.save(
            select_pair(checkpointed_df, pair),
            f"{folder}/{table_name(pair, kind)}",
            share_sort_order(pair, kind),
        )

    map_concurrently(spark, save_pair, pairs)
    return checkpointed_df


def area_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pairs: Sequence[Pair] = PAIRS,
    min_share: float = overlay.SLIVER_SHARE,
    clip: bool = True,
) -> DataFrame:
    """Compute the share of each area's land that lies in each area of another layer."""
    geography = Geography(InputTables(spark, data_dir), pairs, names=())
    return _save_per_pair(
        geography.by_area(min_share, clip), geography.pairs, "area", out_dir
    )


def sliver_profile(
    spark: SparkSession,
    data_dir: str,
    bounds: Sequence[float] = (0.001, 0.005, 0.01, 0.02, 0.05, 0.5),
) -> DataFrame:
    """Build a histogram of area pairs by overlap share, to help choose the sliver threshold."""
    overlap_df = Geography(InputTables(spark, data_dir), PAIRS, names=()).by_area(
        min_share=0.0
    )
    return overlay.share_histogram(
        overlap_df.where(f"round(overlap_area, 6) > {MIN_OVERLAP_AREA}D"), bounds
    )


def population_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pairs: Sequence[Pair] = PAIRS,
) -> DataFrame:
    """Compute the share of each area's population that lives in each area of another layer."""
    geography = Geography.of(spark, data_dir, *pairs)
    return _save_per_pair(geography.by_population(), geography.pairs, "pop", out_dir)


def refresh_crosswalks(
    spark: SparkSession, data_dir: str, folder: str, pairs: Sequence[Pair]
) -> dict[Pair, DataFrame]:
    """Incrementally update the combined crosswalks in ``folder`` from the layers in ``data_dir`` and return them."""
    return IncrementalBuild(Geography.of(spark, data_dir, *pairs), folder).crosswalks()


def crosswalk_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pairs: Sequence[Pair] = PAIRS,
) -> DataFrame:
    """Build the area, population and combined crosswalks for all layer pairs, recomputing only stale stages.

    An interrupted run resumes where it stopped. New postcodes do not trigger any overlay, and a changed
    layer triggers only the overlays for its own pairs.
    """
    return stack(
        refresh_crosswalks(
            spark, data_dir, scratch.resolve_output_folder(spark, out_dir), pairs
        )
    )


def combined_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    left: str = OLD_SEATS,
    right: str = NEW_SEATS,
) -> DataFrame:
    """Build the published crosswalk for one layer pair, with both area and population measures."""
    (crosswalk_df,) = refresh_crosswalks(
        spark, data_dir, scratch.resolve_output_folder(spark, out_dir), [(left, right)]
    ).values()
    return rename_layer_columns(crosswalk_df, left, right)


def intersection_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each new seat and district, with shares of unclipped areas and slivers kept."""
    prepared_layers = PreparedLayers.of(
        InputTables(spark, data_dir).layers(NEW_SEATS, DISTRICTS)
    )
    overlap_df = overlay.compute_overlap_areas(
        prepared_layers, [(NEW_SEATS, DISTRICTS)], MIN_OVERLAP_AREA
    ).selectExpr(
        "left_code",
        "right_code",
        "overlap_area",
        "left_area AS seat_area",
        "right_area AS district_area",
        "overlap_area / left_area AS seat_share",
        "overlap_area / right_area AS district_share",
    )
    return rename_layer_columns(overlap_df, left_code=NEW_SEATS, right_code=DISTRICTS)


def approx_area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the area crosswalk from old to new seats, without clipping to the mask and rounded to six decimals."""
    overlap_df = Geography(
        InputTables(spark, data_dir), [(OLD_SEATS, NEW_SEATS)], names=()
    ).by_area(min_share=0.0, clip=False)
    shares_df = overlap_df.selectExpr(
        "left_code", "right_code", "round(percentage_overlap_area, 6) AS area_share"
    )
    return rename_layer_columns(
        shares_df.where("area_share > 0"), left_code=OLD_SEATS, right_code=NEW_SEATS
    )


def polygon_intersects_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each small area to the new seats it intersects, including those it only touches."""
    prepared_layers = PreparedLayers.of(
        InputTables(spark, data_dir).layers(SMALL_AREAS, NEW_SEATS)
    )
    joined_df = overlay.join_intersecting(prepared_layers, SMALL_AREAS, NEW_SEATS)
    return rename_layer_columns(joined_df, left_code=SMALL_AREAS, right_code=NEW_SEATS)


def layer_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping areas within each layer and count the postcodes they double-count."""
    inputs = InputTables(spark, data_dir)
    prepared_layers = PreparedLayers.of(inputs.layers())
    overlaps_df = scratch.checkpoint(
        overlay.find_overlaps_within_layers(prepared_layers, MIN_OVERLAP_AREA),
        "overlaps",
    )
    return lookups.count_shared_postcodes(overlaps_df, inputs.points(), prepared_layers)


def layer_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enclosed gaps in each layer's coverage and the postcodes that fall inside them."""
    inputs = InputTables(spark, data_dir)
    return gaps.find_enclosed_gaps(
        inputs.layers(), inputs.points().where(lookups.has_position()), MIN_OVERLAP_AREA
    )
