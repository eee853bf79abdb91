"""Jobs that analyse crosswalks: area splits, mappings between layers, and coverage loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.operators import crosswalks, graph
from hedgerow.operators.pairs import Pair, stack
from hedgerow.plans.geography import PAIRS, Geography, rename_layer_columns
from hedgerow.plans.overlaps import refresh_crosswalks
from hedgerow.sources.inputs import DISTRICTS, NEW_SEATS, OLD_SEATS
from hedgerow.storage import scratch, tables

# An area counts as spanning another only if more than this share of its population lives there.
MIN_LINK_SHARE = 0.05
SEATS_TO_DISTRICTS = ((OLD_SEATS, DISTRICTS), (NEW_SEATS, DISTRICTS))


def _load_combined_crosswalks(
    spark: SparkSession, data_dir: str, build_dir: str | None, pairs: Sequence[Pair]
) -> DataFrame:
    """Return the combined crosswalks. With ``build_dir``, reuse up-to-date tables and cache the rest there."""
    if build_dir:
        return stack(refresh_crosswalks(spark, data_dir, build_dir, pairs))
    return Geography.of(spark, data_dir, *pairs).combined()


def split_distribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_dir: str | None = None,
) -> DataFrame:
    """Compare how many old and new seats are split across one, two, three or more districts."""
    labels = {OLD_SEATS: "cons_2010", NEW_SEATS: "cons_2025"}
    crosswalk = _load_combined_crosswalks(
        spark, data_dir, build_dir, SEATS_TO_DISTRICTS
    )
    splits = scratch.checkpoint(
        crosswalks.split_distribution(crosswalk, labels, MIN_LINK_SHARE), "splits"
    )
    tables.save_csv(
        splits,
        f"{scratch.resolve_output_folder(spark, out_dir)}/split_distribution.csv",
        ["partners"],
    )
    return splits


def minority_share(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.5,),
    build_dir: str | None = None,
) -> DataFrame:
    """Count the people whose district's share of their seat is below each threshold, for old and new seats."""
    crosswalk = _load_combined_crosswalks(
        spark, data_dir, build_dir, SEATS_TO_DISTRICTS
    )
    shares = crosswalks.minority_share(crosswalk, [OLD_SEATS, NEW_SEATS], thresholds)
    return shares.withColumnRenamed("left_layer", "parl")


def partners_per_area(
    spark: SparkSession, data_dir: str, build_dir: str | None = None
) -> DataFrame:
    """List the districts that each old and new seat overlaps by more than ``MIN_LINK_SHARE``, and its main district."""
    crosswalk = _load_combined_crosswalks(
        spark, data_dir, build_dir, SEATS_TO_DISTRICTS
    )
    seat_districts = crosswalks.partners(crosswalk, MIN_LINK_SHARE).drop("right_layer")
    return seat_districts.withColumnsRenamed(
        {
            "left_layer": "layer",
            "left_code": "seat_code",
            "main_partner": "main_district",
        }
    )


def best_fit_lookup(
    spark: SparkSession, data_dir: str, build_dir: str | None = None
) -> DataFrame:
    """Reduce each crosswalk to a best-fit lookup from each left area to the right area with the largest overlap."""
    return crosswalks.select_best_fit(
        _load_combined_crosswalks(spark, data_dir, build_dir, PAIRS)
    )


def crosswalk_share_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each area's land and population the crosswalks retain, and the population lost to sliver filtering."""
    geography = Geography.of(spark, data_dir, *PAIRS)
    return crosswalks.audit_shares(
        *geography.by_area_and_population(), geography.layers.areas, PAIRS
    )


def seat_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new seat's main predecessor and measure how much the seat has changed."""
    pairs = (NEW_SEATS, OLD_SEATS), (OLD_SEATS, NEW_SEATS)
    overlap = scratch.checkpoint(
        Geography.of(spark, data_dir, *pairs).by_population(), "overlap"
    )
    return rename_layer_columns(
        crosswalks.find_predecessors(overlap, NEW_SEATS, OLD_SEATS), left_code=NEW_SEATS
    )


def chain_crosswalks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old seats to districts via new seats, and compare the result with the direct crosswalk."""
    pairs = (OLD_SEATS, NEW_SEATS), (NEW_SEATS, DISTRICTS), (OLD_SEATS, DISTRICTS)
    overlap = scratch.checkpoint(
        Geography.of(spark, data_dir, *pairs).by_population(), "overlap"
    )
    chained_crosswalk = crosswalks.chain(overlap, OLD_SEATS, NEW_SEATS, DISTRICTS)
    return rename_layer_columns(
        chained_crosswalk, left_code=OLD_SEATS, right_code=DISTRICTS
    )


def common_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group old and new seats into the smallest blocks that cover nearly the same population."""
    geography = Geography.of(spark, data_dir, (OLD_SEATS, NEW_SEATS))
    edges = geography.by_population().where(
        F.col("percentage_overlap_pop") > MIN_LINK_SHARE
    )
    components = graph.connected_components(
        geography.layers.only(OLD_SEATS, NEW_SEATS).areas.select("area_code", "layer"),
        edges.selectExpr("left_code AS code_a", "right_code AS code_b").where(
            "code_b IS NOT NULL"
        ),
        F.count_if(F.col("layer") == OLD_SEATS).alias("old_seats"),
        F.count_if(F.col("layer") == NEW_SEATS).alias("new_seats"),
    )
    return components.selectExpr(
        "area_code", "layer", "group_code AS block_code", "old_seats", "new_seats"
    )
