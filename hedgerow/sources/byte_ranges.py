"""Split large downloaded files into byte ranges that tasks read directly from storage."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.operators.batches import spread
from hedgerow.session import ship_package
from hedgerow.sources import downloads

FILE_SCHEMA = "file_path string, location string, file_size bigint"
FILE_WINDOW_SPEC = "PARTITION BY file_path ORDER BY start"
# Window over a file's preceding ranges. It holds only one small row per range.
OVER_PRECEDING_RANGES = (
    f"OVER ({FILE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def split_into_ranges(files_df: DataFrame, range_size: int) -> DataFrame:
    """Return one row per ``range_size`` bytes, with its ``start`` offset, for each file that was too large to load."""
    return files_df.where("file_bytes IS NULL").selectExpr(
        "*", f"explode(sequence(0L, file_size - 1, {range_size})) AS start"
    )


def read_in_parallel(
    ranges_df: DataFrame,
    read_fn: Callable[[io.BufferedReader, dict], dict],
    output_schema: str,
) -> DataFrame:
    """Distribute rows across tasks and merge into each the values ``read_fn`` reads from the file at its ``location``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(downloads.open_part(row["location"])) as file:
                yield pa.RecordBatch.from_pylist(
                    [row | read_fn(file, row)], arrow_schema
                )

    ship_package(ranges_df.sparkSession)
    return spread(ranges_df, "file_path", "start").mapInArrow(
        read_partition, output_schema
    )
