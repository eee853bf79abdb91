"""Jobs that profile and preview tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.operators import quality
from hedgerow.sources.inputs import InputTables
from hedgerow.storage import scratch, tables

CODED_COLUMNS = (
    "positional_quality_indicator",
    "country_code",
    "admin_county_code",
    "admin_district_code",
    "admin_ward_code",
)


def profile_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "postcode_points",
) -> DataFrame:
    """Write a table's descriptor: row count, content hash, and each column's type, uniqueness, values and example."""
    profile = quality.TableProfile.of(InputTables(spark, data_dir).table(table))
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/{table}.json"
    tables.save_document(spark, path, profile.descriptor(f"{table}.parquet"))
    return profile.to_frame(spark)


def value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Count each value in the categorical columns of the postcode table, most frequent first."""
    return quality.value_counts(
        InputTables(spark, data_dir).table("postcode_points"), columns
    )


def preview_points(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows of the postcode table, ordered by postcode."""
    first_rows = (
        InputTables(spark, data_dir)
        .table("postcode_points")
        .orderBy("postcode")
        .limit(num_rows)
    )
    numbered_rows = first_rows.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("first")
    ).select(F.posexplode("first"))
    return numbered_rows.selectExpr("pos + 1 AS row_no", "col.*")
