"""Jobs that assign postcodes to areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions import geometry, postcodes
from hedgerow.functions.projection import transform_points
from hedgerow.functions.systems import EPSG_WGS84
from hedgerow.operators import harmonise, learning, lookups
from hedgerow.operators.batches import repartition_if_small
from hedgerow.operators.ground import PreparedLayers, trapezoids
from hedgerow.operators.isolation import strays
from hedgerow.operators.layers import Layers
from hedgerow.operators.locate import (
    POSITION_COLUMNS,
    locate,
    locate_single_area,
    find_points_near_other_areas,
    with_nearest_area,
)
from hedgerow.operators.nearest import distinct_sites, nearest_site
from hedgerow.plans.build import IncrementalBuild
from hedgerow.plans.geography import LOOKUP_LAYERS, Geography, rename_layer_columns
from hedgerow.session import run_concurrently
from hedgerow.sources import point_deliveries
from hedgerow.sources.csv_files import POINT_COLUMNS, write_point_files
from hedgerow.sources.inputs import DATA_ZONES, NEW_SEATS, InputTables
from hedgerow.storage import scratch, tables

BEST_QUALITY = 10
LON_LAT_COLUMNS = ("longitude", "latitude")


def assign_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer: str = NEW_SEATS,
    id_column: str = "area_code",
    output_column: str | None = None,
    output_name: str = "postcode_lookup.parquet",
) -> DataFrame:
    """Assign each postcode point the code of its containing area, or null if there is none."""
    tables.require_parquet_path(output_name)
    inputs = InputTables(spark, data_dir)
    areas = Layers.declare(
        inputs.table("boundaries").where(F.col("layer") == layer), id_column, layer
    )
    lookup = locate(
        inputs.points(),
        PreparedLayers.of(areas),
        {layer: output_column or layer.lower()},
    ).drop(*POSITION_COLUMNS)
    # Checkpoint first: sorting samples its input, which would run the spatial join twice.
    lookup = scratch.checkpoint(lookup, "lookup")
    return tables.save(
        lookup,
        f"{scratch.resolve_output_folder(spark, out_dir)}/{output_name}",
        ["postcode"],
    )


def to_point_file_rows(proxies: DataFrame) -> DataFrame:
    """Convert proxy points to the schema of the postcode files."""
    default_columns = {
        name: F.lit("") for name in POINT_COLUMNS if name not in proxies.columns
    }
    return proxies.withColumns(
        default_columns | {"positional_quality_indicator": F.lit(BEST_QUALITY)}
    ).select(*POINT_COLUMNS)


def proxy_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each data zone's centroid to a point file, as a proxy for unavailable postcodes."""
    proxies = lookups.proxy_points(
        trapezoids(InputTables(spark, data_dir).layers(DATA_ZONES))
    )
    point_rows = to_point_file_rows(scratch.checkpoint(proxies, "proxies"))
    write_point_files(
        point_rows, f"{scratch.resolve_output_folder(spark, out_dir)}/csv", "proxy"
    )
    return point_rows


def multi_layer_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layers: Sequence[str] = LOOKUP_LAYERS,
) -> DataFrame:
    """Write a lookup of all postcode and proxy points for each layer, and merge them into one wide table."""
    return IncrementalBuild(
        Geography.of_layers(spark, data_dir, *layers),
        scratch.resolve_output_folder(spark, out_dir),
    ).wide_lookup()


def build_seat_lookup(inputs: InputTables) -> DataFrame:
    """Build the postcode-to-seat lookup in its published form."""
    return lookups.published_lookup(
        inputs.points(), PreparedLayers.of(inputs.layers(NEW_SEATS)), NEW_SEATS
    )


def published_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per postcode outside Northern Ireland with its new seat, as Parquet and CSV."""
    base_path = f"{scratch.resolve_output_folder(spark, out_dir)}/postcode_seats"
    lookup = scratch.checkpoint(
        build_seat_lookup(InputTables(spark, data_dir)), "lookup"
    )
    row_count, distinct_count = lookup.selectExpr(
        "count(*)", "count(DISTINCT postcode)"
    ).first()
    if row_count != distinct_count:
        raise ValueError(
            f"postcode is not unique: {row_count} rows have {distinct_count} postcodes"
        )
    saved_lookup, _ = run_concurrently(
        spark,
        lambda: tables.save(lookup, f"{base_path}.parquet", ["postcode"]),
        lambda: tables.save_csv(lookup, f"{base_path}.csv", ["postcode"]),
    )
    tables.save_document(spark, f"{base_path}.json", {"row_count": row_count})
    return saved_lookup


def partial_postcode_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map outward codes and sectors to new seats, for data that contains only postcode prefixes."""
    return lookups.build_prefix_crosswalk(
        build_seat_lookup(InputTables(spark, data_dir))
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postcodes that match zero, one or multiple areas, by layer and country."""
    inputs = InputTables(spark, data_dir)
    points = inputs.points("country_code").distinct()
    return lookups.summarise_coverage(
        points,
        PreparedLayers.of(inputs.layers(*LOOKUP_LAYERS)),
        LOOKUP_LAYERS,
        "country_code",
    )


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every postcode point from British National Grid to longitude and latitude."""
    return transform_points(
        repartition_if_small(InputTables(spark, data_dir).points()),
        POSITION_COLUMNS,
        LON_LAT_COLUMNS,
    ).drop(*POSITION_COLUMNS)


def assign_points_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign postcodes to the publishers' seats, testing containment in WGS84 regardless of each publisher's CRS."""

    def prepare_seats() -> PreparedLayers:
        # These seats have no codes, so build a composite key that sorts by nation and name, with null names last.
        areas = harmonise.union_deliveries(
            InputTables(spark, data_dir).deliveries()
        ).select(
            F.expr(r"nation || '\t' || coalesce('0' || name, '1') AS seat"),
            geometry.reproject("geometry", F.col("epsg"), EPSG_WGS84).alias("geometry"),
        )
        return PreparedLayers.of(
            Layers.declare(areas.distinct(), "seat", epsg=EPSG_WGS84)
        )

    def reproject_postcodes() -> DataFrame:
        distinct_points = InputTables(spark, data_dir).points().distinct()
        return scratch.checkpoint(
            transform_points(distinct_points, POSITION_COLUMNS, LON_LAT_COLUMNS).drop(
                *POSITION_COLUMNS
            ),
            "points",
        )

    prepared_layers, points = run_concurrently(
        spark, prepare_seats, reproject_postcodes
    )
    located_points = locate_single_area(
        points, prepared_layers, {"seat": "seat"}, LON_LAT_COLUMNS
    ).withColumn("seat", F.split("seat", "\t", 2))
    seat_name_expr = (
        "IF(startswith(seat[1], '0'), substring(seat[1], 2), NULL) AS seat_name"
    )
    return located_points.selectExpr(
        "postcode", *LON_LAT_COLUMNS, "seat[0] AS nation", seat_name_expr
    )


def nearest_area_fallback(
    spark: SparkSession, data_dir: str, radius: float = 500.0
) -> DataFrame:
    """Assign unmatched postcodes, such as those on a border or just offshore, to the nearest seat within ``radius``."""
    inputs = InputTables(spark, data_dir)
    prepared_layers = PreparedLayers.of(inputs.layers(NEW_SEATS))
    located_points = locate(
        inputs.points().where(lookups.has_position()),
        prepared_layers,
        {NEW_SEATS: "seat"},
    )
    unmatched_points = scratch.checkpoint(
        located_points.where("seat IS NULL").drop("seat").distinct(), "stray"
    )
    return rename_layer_columns(
        with_nearest_area(unmatched_points, prepared_layers, NEW_SEATS, radius).drop(
            *POSITION_COLUMNS
        ),
        area_code=NEW_SEATS,
    )


def near_border_postcodes(
    spark: SparkSession, data_dir: str, radius: float = 10.0
) -> DataFrame:
    """Flag postcodes so close to another seat that some of their addresses may lie in it."""
    inputs = InputTables(spark, data_dir)
    border_points = find_points_near_other_areas(
        inputs.points().distinct(),
        PreparedLayers.of(inputs.layers(NEW_SEATS)),
        NEW_SEATS,
        radius,
    )
    flagged_postcodes = border_points.selectExpr(
        "postcode", "own_code", "area_code AS other_seat", "distance_m"
    )
    return rename_layer_columns(flagged_postcodes, own_code=NEW_SEATS)


def geocode_accuracy_audit(
    spark: SparkSession, data_dir: str, radius: float = 250.0
) -> DataFrame:
    """Flag postcodes that lie far from every other postcode in their sector, and so may be incorrectly geocoded.

    Each outlier includes the count of other postcodes in its sector and its distance from their centre.
    Postcodes that are malformed, have no coordinates or are the only one in their sector are skipped.
    """
    cleaned_points = (
        InputTables(spark, data_dir)
        .points()
        .withColumn("cleaned", postcodes.clean("postcode"))
    )
    valid_points = cleaned_points.where(
        lookups.has_position() & postcodes.is_well_formed("cleaned")
    )
    points = (
        valid_points.withColumn("sector", postcodes.sector("cleaned"))
        .drop("cleaned")
        .distinct()
    )
    outliers = strays(
        scratch.checkpoint(points, "points"), "sector", POSITION_COLUMNS, radius
    )
    return outliers.withColumnsRenamed(
        {"others": "other_postcodes", "distance": "from_centre_m"}
    )


def reverse_geocode(
    spark: SparkSession, data_dir: str, deliveries_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the ``nearest_postcode``, with no distance limit, and the seat to records that have only coordinates.

    Each delivery is read in its declared CRS. Deliveries with an unknown CRS are reported and skipped.
    """
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    records, rejected_deliveries = point_deliveries.read(
        spark, deliveries_dir, POSITION_COLUMNS
    )
    sites = distinct_sites(
        inputs.points().where(lookups.has_position()), POSITION_COLUMNS, "postcode"
    )

    def find_nearest_postcodes() -> DataFrame:
        geocoded_records = nearest_site(
            scratch.checkpoint(records, "records"),
            POSITION_COLUMNS,
            sites,
            ("nearest_postcode", "distance_m"),
        )
        return scratch.checkpoint(geocoded_records, "near")

    geocoded_records, prepared_layers, _ = run_concurrently(
        spark,
        find_nearest_postcodes,
        lambda: PreparedLayers.of(inputs.layers(NEW_SEATS)),
        lambda: tables.report(
            rejected_deliveries, f"{output_dir}/unplaced_deliveries.parquet"
        ),
    )
    return locate_single_area(
        geocoded_records, prepared_layers, {NEW_SEATS: NEW_SEATS.lower()}
    )


def predict_seat_from_postcode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each postcode's seat from other postcodes with the same prefix and ward, without using its coordinates."""
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    points = inputs.points("nullif(admin_ward_code, '') AS ward")
    located_points = locate_single_area(
        points.distinct(),
        PreparedLayers.of(inputs.layers(NEW_SEATS)),
        {NEW_SEATS: "known_seat"},
    )
    labelled_postcodes = located_points.drop(*POSITION_COLUMNS).withColumn(
        "cleaned", postcodes.clean("postcode")
    )

    street_expr, sector_expr = (
        f"left(cleaned, length(cleaned) - {suffix_length})" for suffix_length in (1, 2)
    )
    vote_results = learning.predict_by_vote(
        labelled_postcodes,
        "known_seat",
        [[street_expr, "ward"], [sector_expr, "ward"], [sector_expr]],
    )
    predictions = vote_results.selectExpr(
        "postcode", "known_seat", "predicted AS predicted_seat", "confidence"
    )
    saved_predictions = tables.save(
        predictions, f"{output_dir}/predicted_seats.parquet"
    )

    metric_exprs = (
        "count(*) AS held_out",
        "avg(int(known_seat <=> predicted_seat)) AS accuracy",
    )
    metrics = (
        saved_predictions.where("known_seat IS NOT NULL")
        .selectExpr(*metric_exprs)
        .first()
    )
    tables.save_document(spark, f"{output_dir}/accuracy.json", metrics.asDict())
    return saved_predictions
