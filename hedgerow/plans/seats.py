"""Jobs that process the seat boundaries supplied by the four publishers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions import geometry
from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.operators import harmonise, names, reshape
from hedgerow.operators.batches import repartition_if_small
from hedgerow.operators.harmonise import PublisherConfig
from hedgerow.operators.layers import require_columns
from hedgerow.operators.quality import ValidationRule, validate
from hedgerow.session import map_concurrently, run_concurrently
from hedgerow.sources import downloads, geoparquet, vectors
from hedgerow.sources.inputs import PUBLISHERS, InputTables
from hedgerow.storage import scratch, tables

# A seat's short code is ID_PREFIX + its letter code, and its full code is NAMESPACE + its short code.
ID_PREFIX = "UKPARL.2025."
NAMESPACE = "org.example.cons."
SEAT_TYPES = ("borough", "county")
# Published seat counts, in total and per nation.
EXPECTED_SEAT_COUNTS = {
    "total": 650,
    "england": 543,
    "scotland": 57,
    "wales": 32,
    "ni": 18,
}


def _build_coded_seats(
    inputs: InputTables, deliveries: Mapping[PublisherConfig, DataFrame]
) -> DataFrame:
    seats_df = harmonise.union_deliveries(deliveries)
    return harmonise.with_codes(
        seats_df, inputs.table("seat_lookups"), ID_PREFIX, NAMESPACE
    )


def build_seat_table(inputs: InputTables) -> DataFrame:
    """Return the merged seats with their codes and measures."""
    return harmonise.with_measures(_build_coded_seats(inputs, inputs.deliveries()))


def build_seat_rules(
    expected: Mapping[str, int] = EXPECTED_SEAT_COUNTS,
) -> list[ValidationRule]:
    """Return the validation rules that a seat table must satisfy before release."""
    nations = {
        table.removeprefix("review_"): publisher.nation
        for table, publisher in PUBLISHERS.items()
    }
    return [
        ValidationRule.row_count("rows_total", expected["total"]),
        *(
            ValidationRule.row_count(f"rows_{key}", expected[key], nation=nation)
            for key, nation in nations.items()
        ),
        ValidationRule.filled("gss_filled", "gss_code"),
        *map(
            ValidationRule.unique,
            ("full_code", "short_code", "name", "gss_code", "three_code"),
        ),
        ValidationRule.one_of("nation", nations.values()),
        ValidationRule.one_of("con_type", SEAT_TYPES),
    ]


def harmonise_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the publishers' seats into one GeoParquet table with codes, areas, densities and centres."""
    folder = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    deliveries = inputs.deliveries()
    coded_seats_df = _build_coded_seats(inputs, deliveries)

    def save_reprojected_copy(name: str) -> None:
        publisher = PUBLISHERS[name]
        reprojected_df = deliveries[publisher].withColumn(
            "geometry", geometry.reproject("geometry", publisher.epsg, EPSG_WGS84)
        )
        geoparquet.save(reprojected_df, f"{folder}/{name}.parquet", EPSG_WGS84)

    merged_df, _ = run_concurrently(
        spark,
        lambda: geoparquet.save(
            harmonise.with_measures(coded_seats_df),
            f"{folder}/seats.parquet",
            EPSG_WGS84,
        ),
        lambda: map_concurrently(spark, save_reprojected_copy, PUBLISHERS),
    )
    return merged_df.drop("epsg")


def validate_seat_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected: Mapping[str, int] = EXPECTED_SEAT_COUNTS,
) -> DataFrame:
    """Write the merged seat table and validate the stored copy: row counts, completeness, uniqueness and allowed values."""
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/seats.parquet"
    return validate(
        geoparquet.save(
            build_seat_table(InputTables(spark, data_dir)), path, EPSG_WGS84
        ),
        build_seat_rules(expected),
    )


def export_seats_geojson(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_per_file: int = 1000,
) -> DataFrame:
    """Publish the merged seats as GeoJSON for web maps, and return a per-seat summary read back from the files."""
    seats_df = scratch.checkpoint(
        build_seat_table(InputTables(spark, data_dir)), "seats"
    )
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/seats.geojson"
    tables.publish(
        spark,
        path,
        lambda folder: vectors.write_geojson(seats_df, folder, features_per_file),
    )
    files_df = downloads.read_folder(spark, path).selectExpr(
        "file_path || '.geojson' AS file_path", "file_bytes"
    )
    property_types = {
        "short_code": "string",
        "name": "string",
        "nation": "string",
        "electorate": "double",
    }
    features_df = vectors.VectorFiles.read(files_df, ("geojson",)).features(
        property_types
    )
    return geometry.with_geometry_summary(features_df).select(
        *property_types, *geometry.EXTENT_COLUMNS
    )


def electorate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up seat count, electorate, land area and density by region and nation."""
    return harmonise.electorate_rollup(build_seat_table(InputTables(spark, data_dir)))


def unmatched_seat_names(
    spark: SparkSession, data_dir: str, max_distance: int = 5
) -> DataFrame:
    """List the seat names with no matching code and suggest the closest lookup entry for each."""
    inputs = InputTables(spark, data_dir)
    lookup_lists = {"gss": ["gss_override"], "three": []}
    return names.find_unmatched_names(
        _build_coded_seats(inputs, inputs.deliveries()),
        inputs.table("seat_lookups"),
        lookup_lists,
        max_distance,
    )


def reproject_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each publisher's seats from their source CRS to the British National Grid."""
    seats_df = repartition_if_small(
        harmonise.union_deliveries(InputTables(spark, data_dir).deliveries())
    )
    reprojected_df = seats_df.select(
        "nation",
        "name",
        geometry.reproject("geometry", F.col("epsg"), EPSG_BRITISH_GRID).alias(
            "geometry"
        ),
    )
    return geometry.with_geometry_summary(reprojected_df).select(
        "nation", "name", *geometry.EXTENT_COLUMNS, "geometry"
    )


def dissolve_regions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dissolve England's seats into one boundary per region, as a new layer for maps and crosswalks."""
    seats_df = InputTables(spark, data_dir).table("review_england")
    require_columns(seats_df, ["region", "geometry"], "the source for England")
    regions_df = reshape.dissolve(seats_df, ["region"]).selectExpr(
        "region",
        "area_count AS seat_count",
        "area / 1e6D AS area_km2",
        "outline AS outline_m",
        "geometry",
    )
    return geoparquet.save(
        regions_df,
        f"{scratch.resolve_output_folder(spark, out_dir)}/regions.parquet",
        EPSG_BRITISH_GRID,
    ).drop("epsg")
