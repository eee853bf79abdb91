"""Read and write folders of GeoParquet files.

Spark's Parquet writer cannot add the ``geo`` footer metadata that declares the CRS, so each task
streams its rows to a file with Arrow. Reads use Spark's native Parquet scan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatch
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.functions.systems import EPSG_WGS84, resolve
from hedgerow.operators.batches import coalesce_batches, runs, spread
from hedgerow.session import ship_package, small_batches
from hedgerow.sources.downloads import resolve_arrow_path
from hedgerow.storage import files, tables

ROW_GROUP_BYTES = 64 << 20


def save(
    layer_df: DataFrame, path: str, epsg: int, file_per: str | None = None
) -> DataFrame:
    """Publish a layer, replacing any previous version, and return it as read back with an ``epsg`` column."""
    with tables.new_version(layer_df.sparkSession, path) as version_dir:
        write(layer_df, version_dir, epsg, file_per)
    return read(layer_df.sparkSession, path, layer_df.schema, tables.PART_FILE_GLOB)


def write(
    layer_df: DataFrame, folder: str, epsg: int, file_per: str | None = None
) -> None:
    """Write a layer as GZIP-compressed GeoParquet, with one file per partition or per value of ``file_per``.

    The worker of a failed task may mistake truncated input for complete input. Each attempt therefore writes
    to a unique path, and only the files that Spark reports from successful tasks are moved into place.
    """
    spark, crs = layer_df.sparkSession, resolve(epsg)
    crs_type = "ProjectedCRS" if crs.projection else "GeographicCRS"
    crs_metadata = {
        "type": crs_type,
        "name": crs.name,
        "id": {"authority": "EPSG", "code": epsg},
    }
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": ["Polygon", "MultiPolygon"],
        "crs": crs_metadata,
    }
    geo_metadata = {
        "version": "1.0.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    schema = to_arrow_schema(layer_df.schema.toNullable()).with_metadata(
        {"geo": json.dumps(geo_metadata)}
    )
    temp_dir = files.TemporaryFolder(spark, folder, "_attempts")
    attempts_dir = temp_dir.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = f"{TaskContext.get().partitionId():05d}"
        keyed_batches = (
            runs(batches, file_per)
            if file_per
            else ((partition_id, batch) for batch in batches)
        )
        for name, group in groupby(
            keyed_batches, key=lambda pair: quote(str(pair[0]), safe="")
        ):
            attempt_path = f"{attempts_dir}/{uuid.uuid4().hex}"
            _write_file(attempt_path, schema, (batch for _, batch in group))
            yield pa.record_batch({"attempt": [attempt_path], "name": [name]})

    ship_package(spark)
    partitioned_df = (
        spread(layer_df, file_per).sortWithinPartitions(file_per)
        if file_per
        else layer_df
    )
    with small_batches(spark):
        written_files = partitioned_df.mapInArrow(
            write_partition, "attempt string, name string"
        ).collect()
    for attempt_path, name in written_files:
        files.move(spark, attempt_path, f"{folder}/part-{name}.parquet")
    temp_dir.remove()
    if not written_files:
        _write_file(
            files.qualify_path(spark, f"{folder}/part-empty.parquet"), schema, []
        )


def read(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Read a layer's part files, taking the ``geometry`` column and ``epsg`` code from the first file's footer."""
    filesystem, path = resolve_arrow_path(files.qualify_path(spark, folder))
    first_file = min(
        info.path
        for info in filesystem.get_file_info(FileSelector(path))
        if fnmatch(info.base_name, pattern)
    )
    geometry_column, epsg = primary_geometry(
        pq.read_metadata(first_file, filesystem=filesystem)
    )
    layer_df = (spark.read.schema(schema) if schema else spark.read).parquet(
        folder, pathGlobFilter=pattern
    )
    return layer_df.withColumnRenamed(geometry_column, "geometry").withColumn(
        "epsg", F.lit(epsg)
    )


def primary_geometry(metadata: pq.FileMetaData) -> tuple[str, int]:
    """Return the primary geometry column and its EPSG code from a file's footer, defaulting to WGS 84."""
    geo_metadata = json.loads(metadata.metadata[b"geo"])
    geometry_column = geo_metadata["primary_column"]
    crs = dict(geo_metadata["columns"][geometry_column]).get("crs")
    return geometry_column, (
        EPSG_WGS84
        if crs is None or crs["id"]["code"] == "CRS84"
        else int(crs["id"]["code"])
    )


def _write_file(
    location: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> None:
    filesystem, path = resolve_arrow_path(location)
    with pq.ParquetWriter(
        path, schema, filesystem=filesystem, compression="gzip", compression_level=4
    ) as writer:
        for row_group in coalesce_batches(
            batches, lambda batch: batch.nbytes / ROW_GROUP_BYTES
        ):
            writer.write_table(row_group.cast(schema))
