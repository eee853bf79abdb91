"""Read and write CSV files whose column order varies between files.

Spark's CSV source applies one column order to all files, so records are split with SQL expressions
and each field is resolved against its own file's header.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.batches import spread
from hedgerow.sources import downloads
from hedgerow.sources.csv_splits import read_splits
from hedgerow.storage import files, tables

# The columns of a postcode point file, in their usual order.
POINT_COLUMNS = {
    "postcode": "string",
    "positional_quality_indicator": "int",
    "eastings": "bigint",
    "northings": "bigint",
    "country_code": "string",
    "nhs_regional_ha_code": "string",
    "nhs_ha_code": "string",
    "admin_county_code": "string",
    "admin_district_code": "string",
    "admin_ward_code": "string",
}

# Records are shuffled in blocks of this size, so larger files are distributed across tasks.
RECORDS_PER_BLOCK = 2000

# Possessive quantifiers keep the regular expression engine from recursing over long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",({_QUOTED_PATTERN}(?=,|\z)|[^,]*+)"
_RECORD_PATTERN = (
    rf"((?:{_QUOTED_PATTERN})?+[^,\n]*+(?:,(?:{_QUOTED_PATTERN})?+[^,\n]*+)*+)\n"
)


def read_with_headers(files_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Read ``file_path`` and the given columns as strings from files with a header row. Quoted fields may span lines."""
    lines = F.regexp_extract_all(
        F.concat(downloads.text(), F.lit("\n")), F.lit(_RECORD_PATTERN)
    )
    splits_df = (
        read_splits(files_df, with_header=True)
        .withColumn("lines", lines)
        .select(
            "file_path",
            "lines_before",
            _places(F.get("lines", 0), columns).alias("places"),
            F.expr("slice(lines, 2, size(lines)) AS records"),
        )
    )
    return _fields(splits_df, columns).select("file_path", *columns)


def read_point_lines(files_df: DataFrame, root: str) -> DataFrame:
    """Parse the lines of ``root/FOLDER/csv/*.csv``, using the first line of ``root/FOLDER/header.csv`` as the header.

    Rows have ``file_path``, ``record_no`` and the typed ``POINT_COLUMNS``. Invalid lines also have the
    raw ``record`` and an error message in ``problem``.
    """
    column_indices = _places(
        F.substring_index(downloads.text(), "\n", 1), POINT_COLUMNS
    ).alias("places")
    headers_df, data_df = (
        read_splits(
            downloads.filter_by_glob(files_df, pattern), with_header=False
        ).withColumn("folder", downloads.subfolder_name())
        for pattern in (f"{root}/*/header.csv", f"{root}/*/csv/*.csv")
    )
    headers_df = headers_df.where("is_first").select("folder", column_indices)
    splits_df = data_df.join(headers_df, "folder", "left").withColumn(
        "records", F.split(downloads.text(), "\n")
    )

    numeric_types = {
        name: dtype for name, dtype in POINT_COLUMNS.items() if dtype != "string"
    }
    cast_exprs = (
        rf"IF({n} RLIKE r'^[+-]?[0-9]+\z', try_cast({n} AS {dtype}), NULL) AS _{n}"
        for n, dtype in numeric_types.items()
    )
    cast_error_cases = " ".join(
        f"WHEN {n} IS NOT NULL AND _{n} IS NULL THEN '{n} is no whole number'"
        for n in numeric_types
    )
    problem_expr = f"""
        CASE WHEN places IS NULL THEN 'no header file'
             WHEN array_contains(places, -1) THEN 'incomplete header file'
             WHEN field_count != {len(POINT_COLUMNS)} THEN field_count || ' fields instead of {len(POINT_COLUMNS)}'
             {cast_error_cases} END AS problem
    """
    validated_df = (
        _fields(splits_df, POINT_COLUMNS)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", problem_expr)
    )
    typed_columns = (
        f"_{name} AS {name}" if name in numeric_types else name
        for name in POINT_COLUMNS
    )
    return validated_df.selectExpr(
        "file_path",
        "record_no",
        *typed_columns,
        "IF(problem IS NULL, NULL, record) AS record",
        "problem",
    )


def write_point_files(points_df: DataFrame, folder: str, name: str) -> None:
    """Write points as headerless ``name-NNNNN.csv`` files to a folder shared with other point files.

    Files from an earlier run with the same name are overwritten, and any surplus ones are truncated.
    """
    spark = points_df.sparkSession
    temp_dir = files.TemporaryFolder(spark, folder, "_staging")
    staging_dir = f"{temp_dir.path}/parts"
    tables.write_csv(points_df.select(*POINT_COLUMNS), staging_dir, header=False)
    part_files = [
        part_file
        for part_file in files.list_names(spark, staging_dir)
        if part_file.endswith(".csv")
    ]
    for index, part_file in enumerate(part_files):
        files.atomic_replace(
            spark, f"{staging_dir}/{part_file}", f"{folder}/{name}-{index:05d}.csv"
        )
    temp_dir.remove()
    index = len(part_files)
    while files.exists(spark, stale_path := f"{folder}/{name}-{index:05d}.csv"):
        files.write_bytes(spark, stale_path, b"")
        index += 1


def _split(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN))


def _unquote(field: str) -> str:
    """Return a SQL expression that unquotes a field and converts an empty value to null."""
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""nullif(IF({field} LIKE '"%"', {unquoted_expr}, {field}), '')"""


def _places(header: Column, columns: Collection[str]) -> Column:
    """Return each column's zero-based index in the lowercased header line, or -1 if it is missing."""
    header_names = F.transform(
        _split(header), lambda name: F.lower(F.btrim(name, F.lit('" \r')))
    )
    return F.transform(
        F.lit(list(columns)),
        lambda column: F.array_position(header_names, column).cast("int") - 1,
    )


def _fields(splits_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Explode ``records`` into one row per non-blank record, extracting string columns by the indices in ``places``."""
    block_size = RECORDS_PER_BLOCK
    blocks_expr = f"transform(sequence(0, int(size(records) DIV {block_size})), block -> slice(records, block * {block_size} + 1, {block_size}))"
    blocks_df = splits_df.selectExpr(
        "file_path",
        "places",
        "lines_before",
        f"posexplode({blocks_expr}) AS (block, records)",
    )
    blocks_df = blocks_df.withColumn(
        "lines_before", F.expr(f"lines_before + block * {block_size}")
    )
    records_df = spread(blocks_df, "file_path", "lines_before").selectExpr(
        "*", "posexplode_outer(records) AS (place, raw)"
    )
    records_df = records_df.selectExpr(
        "file_path",
        "places",
        "lines_before + place + 1 AS record_no",
        r"IF(endswith(raw, '\r'), left(raw, length(raw) - 1), raw) AS record",
    )
    fields_df = records_df.where(r"btrim(record, ' \t') != ''").withColumn(
        "fields", _split("record")
    )
    column_exprs = (
        f"{_unquote(f'get(fields, places[{index}])')} AS {name}"
        for index, name in enumerate(columns)
    )
    return fields_df.selectExpr(
        "file_path",
        "record_no",
        "record",
        "places",
        "size(fields) AS field_count",
        *column_exprs,
    )
