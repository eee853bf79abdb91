"""Read and write the postcode converter's JSON files. Each folder holds a packed range index and area attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.operators import range_index
from hedgerow.operators.batches import spread
from hedgerow.operators.converter import ATTRIBUTES, Converter
from hedgerow.sources import downloads
from hedgerow.storage import files, scratch, tables

ROOT = "converter"
_RANGES_SCHEMA = "struct<postcode_keys: array<bigint>, value_key: array<bigint>, value_values: array<string>>"
_AREAS_SCHEMA = (
    f"map<string, struct<{', '.join(f'{name}: string' for name in ATTRIBUTES)}>>"
)


def _read_json_documents(files_df: DataFrame, file_name: str, schema: str) -> DataFrame:
    matched_df = downloads.filter_by_glob(files_df, f"{ROOT}/*/{file_name}").select(
        downloads.subfolder_name().alias("folder"), "file_bytes"
    )
    return downloads.parse_json_documents(spread(matched_df, "folder"), schema)


def read_ranges(files_df: DataFrame) -> DataFrame:
    """Return the unpacked ranges of every valid ``ranges.json``."""
    payloads_df = _read_json_documents(files_df, "ranges.json", _RANGES_SCHEMA).select(
        "folder", "document.*"
    )
    is_complete = (
        "array_size(postcode_keys) = array_size(value_key) AND value_values IS NOT NULL"
    )
    return range_index.unpack(payloads_df.where(is_complete))


def read_attributes(files_df: DataFrame) -> DataFrame:
    """Return one row per ``folder`` and ``area_id`` from every valid ``areas.json``, keeping the last of any duplicates."""
    documents_df = _read_json_documents(files_df, "areas.json", _AREAS_SCHEMA)
    entries_df = documents_df.selectExpr(
        "folder", "posexplode(document) AS (place, area_id, record)"
    )
    deduplicated_df = entries_df.groupBy("folder", "area_id").agg(
        F.max_by("record", "place").alias("record")
    )
    return deduplicated_df.select("folder", "area_id", "record.*")


def read_converter(files_df: DataFrame) -> Converter:
    return Converter(read_ranges(files_df), read_attributes(files_df))


def save_ranges(ranges_df: DataFrame, path: str, folder: str) -> DataFrame:
    """Publish materialised ranges as ``converter/folder/ranges.json`` and return them as read back from that file.

    Serialisation and parsing run in parallel. The format requires a single file, so one task streams
    the serialised lines into it. The file is published only if it passes a round-trip check.
    """
    spark = ranges_df.sparkSession
    with tables.new_version(spark, path) as version_dir:
        output_dir = f"{version_dir}/{ROOT}/{folder}"
        range_index.pack(ranges_df).repartition(1).sortWithinPartitions(
            "part", "block"
        ).select("text").write.text(output_dir)
        (part_file,) = (
            name
            for name in files.list_names(spark, output_dir)
            if name.startswith("part-")
        )
        files.atomic_replace(
            spark, f"{output_dir}/{part_file}", f"{output_dir}/ranges.json"
        )

        line_order_expr = (
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
        )
        lines_df = spark.read.text(f"{output_dir}/ranges.json").selectExpr(
            "value AS text", line_order_expr
        )
        unpacked_df = scratch.checkpoint(range_index.unpack_lines(lines_df), "unpacked")
        joined_df = ranges_df.alias("a").join(unpacked_df.alias("b"), "pos", "full")
        if not joined_df.where(
            "NOT (a.range_start <=> b.range_start AND a.area_id <=> b.area_id)"
        ).isEmpty():
            raise RuntimeError(
                f"{output_dir}/ranges.json does not unpack to the ranges that were packed"
            )
    return unpacked_df
