"""Postcode converter jobs: building the range index and processing user-submitted postcode lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import converter, range_index
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.locate import locate_single_area
from hedgerow.sources import converter_files
from hedgerow.sources.converter_files import read_converter
from hedgerow.sources.inputs import NEW_SEATS, InputTables
from hedgerow.storage import scratch, tables

RESULT_COLUMNS = ("line_id", "list_id", "line_no", "area_id", "result")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).downloads(converter_files.ROOT)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).table("pasted_postcodes")


def _convert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_converter(_files(spark, data_dir)).with_areas(_lines(spark, data_dir))


def build_range_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compress the published lookup into ranges of consecutive postcodes with the same seat."""
    inputs = InputTables(spark, data_dir)
    # build_ranges deduplicates keys and excludes Northern Ireland, so the lookup needs no cleaning first.
    lookup = locate_single_area(
        inputs.points(),
        PreparedLayers.of(inputs.layers(NEW_SEATS)),
        {NEW_SEATS: "short_code"},
    )
    ranges = range_index.build_ranges(lookup, "short_code")
    return tables.save(
        ranges, f"{scratch.resolve_output_folder(spark, out_dir)}/seat_ranges.parquet"
    )


def encode_range_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the range index as the JSON file that the converter reads, and verify that it round-trips."""
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    ranges = build_range_index(spark, data_dir, output_dir)
    return converter_files.save_ranges(
        ranges, f"{output_dir}/converter_files", "seats"
    ).selectExpr(
        "bigint(pos) AS pos",
        "key_delta",
        "int(value_key) AS value_key",
        "value_key = 0 AS is_back_reference",
        "area_id",
    )


def decode_range_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the compressed index files into a table of ranges."""
    ranges = converter_files.read_ranges(_files(spark, data_dir)).select(
        "folder", "pos", "range_start", "area_id"
    )
    return tables.save(
        ranges,
        f"{scratch.resolve_output_folder(spark, out_dir)}/decoded_ranges.parquet",
    )


def read_lookup_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the converter's id-to-attributes files as a table."""
    return converter_files.read_attributes(_files(spark, data_dir))


def clean_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise free-text postcodes, validate their format and encode them as sortable keys."""
    keyed_lines = converter.with_postcode_keys(_lines(spark, data_dir))
    return keyed_lines.select(
        "line_id", "cleaned", "well_formed", "excluded", "postcode_key"
    )


def convert_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pasted line to the id, name or code of its seat. Unmatched lines are kept with null results."""
    return (
        read_converter(_files(spark, data_dir))
        .convert(_lines(spark, data_dir))
        .select(*RESULT_COLUMNS)
    )


def conversion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each list were converted, and why the others failed."""
    return converter.quality(_convert_lines(spark, data_dir))


def list_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's entries per seat, for example to show where a campaign's supporters live."""
    return converter.count_by_area(_convert_lines(spark, data_dir))


def range_index_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pasted postcodes that match an index range but are missing from the postcode table."""
    return converter.find_inferred_postcodes(
        _convert_lines(spark, data_dir), InputTables(spark, data_dir).points()
    )


def approx_distinct_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct postcodes that users have converted, per seat and overall."""
    return converter.estimate_distinct_postcodes(_convert_lines(spark, data_dir))
