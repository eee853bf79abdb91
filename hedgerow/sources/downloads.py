"""Load, filter and parse DataFrames of downloaded files."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions.sql_text import is_in_sql
from hedgerow.storage import files

# Number of bytes of a large file that one task parses.
SPLIT_BYTES = 16 << 20
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning each file's relative ``file_path``, ``file_bytes``, ``location`` and ``file_size``.

    ``file_bytes`` is null for large CSV and vector files. Readers open these at their ``location``
    instead, one split per task, so they can be of any size.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    prefix = files.qualify_path(spark, folder) + "/"
    suffix_expr = "substring_index(_metadata.file_name, '.', -1)"
    is_large = f"_metadata.file_size > {SPLIT_BYTES} AND {is_in_sql(suffix_expr, _random_access_suffixes(prefix))}"
    path_expr = f"substring(path, {len(prefix) + 1}) AS file_path"
    metadata_exprs = ("path AS location", "length AS file_size")
    loaded_df = files_df.where(f"NOT ({is_large})").selectExpr(
        path_expr, "content AS file_bytes", *metadata_exprs
    )
    return loaded_df.union(
        files_df.where(is_large).selectExpr(path_expr, "binary(NULL)", *metadata_exprs)
    )


def _random_access_suffixes(folder: str) -> list[str]:
    """Return the suffixes workers can read in splits. Arrow must support the file system, and SQLite needs a mounted one."""
    try:
        resolve_arrow_path(folder)
    except (pa.ArrowException, OSError):
        return []
    return [
        "csv",
        "geojson",
        "parquet",
        "shp",
        "shx",
        "dbf",
        *["gpkg"] * folder.startswith("file:"),
    ]


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Convert a qualified Hadoop path to an Arrow file system and path that Python workers can open."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@"))


def open_part(part: bytes | str) -> pa.NativeFile:
    """Open a downloaded file from either its bytes or its location."""
    if isinstance(part, bytes):
        return pa.BufferReader(part)
    filesystem, path = resolve_arrow_path(part)
    return filesystem.open_input_file(path)


def filter_by_glob(files_df: DataFrame, pattern: str) -> DataFrame:
    """Keep the files whose path matches a glob pattern, where ``*`` matches within a single path segment."""
    literals = pattern.split("*")
    path = F.col("file_path")
    path_regex = "^" + "[^/]*".join(map(re.escape, literals)) + r"\z"
    # The prefix filter is pushed down to the scan, which can then skip the contents of other files.
    return files_df.where(path.startswith(literals[0]) & path.rlike(path_regex))


def subfolder_name() -> Column:
    """Return the second segment of a file's path, e.g. ``b`` for ``a/b/c.json``."""
    return F.expr("split_part(file_path, '/', 2)")


def text() -> Column:
    """Decode a file's content as UTF-8, stripping any byte order mark."""
    return F.expr(
        "string(IF(startswith(file_bytes, X'EFBBBF'), substring(file_bytes, 4), file_bytes))"
    )


def parse_json_documents(files_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``file_bytes`` with the parsed ``document``, or null unless it is one complete JSON value matching the schema."""
    # Wrap the value in a struct: only a struct can report a partial parse, and it makes trailing text an error too.
    parsed_col = F.from_json(
        F.concat(F.lit('{"root":'), text(), F.lit("}")),
        f"root {schema}, broken string",
        _STRICT_JSON_OPTIONS,
    )
    # Parsing in a generator keeps later filters from being pushed down and parsing each file again.
    parsed_df = files_df.select("*", F.inline(F.array(parsed_col)))
    document_col = F.expr(
        "IF(broken IS NULL AND is_valid_utf8(string(file_bytes)), root, NULL)"
    )
    return parsed_df.withColumn("document", document_col).drop(
        "root", "broken", "file_bytes"
    )
