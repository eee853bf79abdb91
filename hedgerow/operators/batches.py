"""Apply NumPy kernels to a DataFrame's geometry in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hedgerow.kernels.arrays import split_by_weight, sizes_to_offsets
from hedgerow.kernels.shapes import Shapes
from hedgerow.session import estimate_input_bytes, ship_package, min_partition_count

# WKB bytes per kernel call: large enough to amortise NumPy's overhead, small enough to fit in the CPU cache.
BYTES_PER_CALL = 1 << 19
# Spark's default partition size for a file scan.
TARGET_PARTITION_BYTES = 128 << 20
# Compressed input bytes per task in a spatial shuffle. The data expands 20-40x when sorted as rows.
INPUT_BYTES_PER_TASK = 8 << 20

# A kernel's result: the input row index of each output row, and the new columns.
KernelOutput = tuple[np.ndarray, Sequence]


def spread(df: DataFrame, *keys: Column | str, density: int = 1) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given and round-robin otherwise.

    Spark sizes partitions by bytes, which gives too few tasks for rows that are small but expensive
    to process, such as polygons and compressed files. Spark also cannot adjust an explicit partition
    count, so the count scales with the input size. ``density`` is a multiplier for inputs with more
    rows per byte than usual.
    """
    num_partitions = density * estimate_input_bytes(df) // INPUT_BYTES_PER_TASK
    return df.repartition(
        max(min_partition_count(df.sparkSession), num_partitions), *keys
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to give every core a partition. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        spread(df) if estimate_input_bytes(df) < cores * TARGET_PARTITION_BYTES else df
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, so a row repeated millions of times cannot skew a later shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def distinct_rows(df: DataFrame, marks: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a large table with few duplicates, using tasks of bounded size.

    A plain ``distinct`` first hashes all rows of each scanned partition, which takes many times its size on disk.
    Rows that differ only in the boolean columns ``marks`` are merged, and those flags are combined with OR.
    """
    keys = [f"`{name}`" for name in df.columns if name not in marks]
    shuffled = spread(deduplicate_within_batches(df), *keys)
    return (
        shuffled.groupBy(*keys).agg(*(F.bool_or(flag).alias(flag) for flag in marks))
        if marks
        else shuffled.distinct()
    )


def map_shapes(
    df: DataFrame,
    kernel: Callable[..., KernelOutput],
    columns: str,
    arg_columns: Sequence[str] = (),
    singly: bool = False,
) -> DataFrame:
    """Replace ``geometry`` with the ``columns`` computed by a kernel, which may emit any number of rows per shape.

    The kernel receives the decoded shapes, followed by ``arg_columns`` as Arrow arrays. All other columns
    are passed through to the output rows. If ``singly`` is set, the kernel is called with one row at a time.
    """
    kernel_schema = StructType.fromDDL(columns)
    passthrough_fields = [
        field for field in df.schema if field.name not in ("geometry", *arg_columns)
    ]
    schema = StructType(passthrough_fields + kernel_schema.fields)
    arrow_types = [to_arrow_type(field.dataType) for field in kernel_schema]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                np.full(len(batch), BYTES_PER_CALL)
                if singly
                else bytes_per_row(batch["geometry"])
            )
            for start, end in split_by_weight(sizes, BYTES_PER_CALL):
                chunk = batch.slice(start, end - start)
                row_indices, values = kernel(
                    decode(chunk["geometry"]), *(chunk[name] for name in arg_columns)
                )
                passthrough = [
                    chunk[field.name].take(row_indices) for field in passthrough_fields
                ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *map(pa.array, values, arrow_types)], schema.names
                )

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split batches wherever the value of a sorted column changes, yielding ``(value, slice)`` pairs."""
    for batch in batches:
        encoded = pc.run_end_encode(batch[column])
        ends = encoded.run_ends.to_pylist()
        for value, start, end in zip(encoded.values.to_pylist(), [0, *ends], ends):
            yield value, batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], share: Callable[[pa.RecordBatch], float]
) -> Iterator[pa.Table]:
    """Buffer consecutive batches into tables, flushing once ``share(batch)`` sums to at least 1."""
    buffer, fill_ratio = [], 0.0
    for batch in batches:
        buffer.append(batch)
        fill_ratio += share(batch)
        if fill_ratio >= 1:
            yield pa.Table.from_batches(buffer)
            buffer, fill_ratio = [], 0.0
    if buffer:
        yield pa.Table.from_batches(buffer)


def decode(column: pa.Array) -> Shapes:
    """Decode a WKB column into one shape per row. A list of WKB values becomes one shape covering their union."""
    if not pa.types.is_nested(column.type):
        return Shapes.from_wkb(column.to_pylist())
    members = decode(column.flatten())
    polygon_counts = _sum_per_list(column, members.shape_sizes)
    return Shapes.nested(
        members.x, members.y, members.ring_sizes, members.polygon_sizes, polygon_counts
    )


def bytes_per_row(column: pa.Array) -> np.ndarray:
    """Return the byte size of each value in a column of WKB, coordinates, or lists of either."""
    if pa.types.is_primitive(column.type):
        return np.full(len(column), column.type.byte_width)
    if pa.types.is_nested(column.type):
        return _sum_per_list(column, bytes_per_row(column.flatten()))
    return pc.binary_length(column).fill_null(0).to_numpy()


def _sum_per_list(lists: pa.Array, values: np.ndarray) -> np.ndarray:
    return np.diff(
        sizes_to_offsets(values)[
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ]
    )
