"""Shared operator utilities: assigning unique document keys and processing text with NumPy in bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from hedgerow.kernels.arrays import split_by_weight, sizes_to_offsets
from hedgerow.session import ship_package, eager_shuffle_cleanup
from hedgerow.storage import scratch

# A word is a run of any characters other than ASCII whitespace.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text per NumPy call: large enough to amortise call overhead, small enough to stay in the CPU cache.
SLICE_BYTES = 1 << 18
# Number of 64-bit words in the document Bloom filter, which caps its broadcast size at about 40 MB.
FILTER_WORDS = 1 << 20


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Check whether text has a non-whitespace character. Unlike a regex, this does not decode the whole string."""
    return F.ltrim(text, F.lit(WHITESPACE)) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct goes through ``explode``, so it is evaluated once however many fields downstream filters use.
    """
    temp_col = temp_column_name()
    df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def filter_and_replace_text(
    df: DataFrame, result: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows whose ``result`` struct satisfies ``predicate``, and replace ``text`` with the struct's ``text``."""
    temp_col = temp_column_name()
    evaluated = df.select("*", F.explode(F.array(result)).alias(temp_col))
    return (
        evaluated.where(predicate(F.col(temp_col)))
        .withColumn("text", F.col(temp_col)["text"])
        .drop(temp_col)
    )


def materialize_steps(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint a multi-step result, deleting shuffle files after each step and intermediate tables at the end."""
    with eager_shuffle_cleanup(spark):
        return scratch.checkpoint_and_clean_up(spark, build, label)


@dataclass(frozen=True)
class Corpus:
    """Documents with a numeric key that is unique, increases with ``doc_id``, and is stable across scans."""

    frame: DataFrame
    number: str

    @classmethod
    def of(cls, documents: DataFrame) -> Corpus:
        """Assign each document a key based on its ``doc_id``.

        If ids are duplicated, null or non-integer, each row is still treated as a separate document:
        rows get a surrogate key, ordered by id (nulls last) and then by text hash, and are checkpointed.
        Shuffled input is also checkpointed, because a retried task must see the rows in the same order.
        """
        key_col = temp_column_name()
        if "Exchange" in documents._jdf.queryExecution().executedPlan().toString():
            documents = scratch.checkpoint(documents, "documents")
        invalid_ids = (
            documents.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
        )
        if (
            isinstance(documents.schema["doc_id"].dataType, IntegralType)
            and invalid_ids.isEmpty()
        ):
            return cls(
                documents.withColumn(key_col, F.col("doc_id").cast("long")), key_col
            )
        # Hashing keeps the text out of the sort's sample; the partition id spreads duplicate rows over many ranges.
        keyed = documents.withColumn(
            key_col, F.struct(F.xxhash64("text"), F.spark_partition_id())
        )
        ordered = keyed.orderBy(F.asc_nulls_last("doc_id"), key_col)
        return cls(
            scratch.checkpoint(
                ordered.withColumn(key_col, F.monotonically_increasing_id()), "numbered"
            ),
            key_col,
        )

    def select(self, *columns: str) -> DataFrame:
        """Select the document key, aliased as ``doc``, followed by the given columns."""
        return self.frame.select(F.col(self.number).alias("doc"), *columns)

    def with_text(self, df: DataFrame) -> DataFrame:
        """Join each document's ``text`` onto a materialized DataFrame by ``doc``.

        A size-bounded Bloom filter drops most unmatched documents before the join shuffles them.
        """
        word_index = F.expr(f"pmod(shiftright(xxhash64(doc), 6), {FILTER_WORDS})")
        mask = "shiftleft(1L, int(xxhash64(doc) & 63))"
        bloom = F.broadcast(
            df.groupBy(word_index.alias("word")).agg(F.expr(f"bit_or({mask}) AS bits"))
        )
        candidates = self.select("text").join(
            bloom,
            (word_index == F.col("word")) & F.expr(f"bits & {mask} != 0"),
            "left_semi",
        )
        return candidates.join(df, "doc")

    def attach(self, results: DataFrame) -> tuple[DataFrame, str]:
        """Left-join ``results`` by ``doc`` as a struct column. Return the joined DataFrame and that column's name."""
        result_col = temp_column_name()
        nested = results.select(
            F.col("doc").alias(self.number), F.struct("*").alias(result_col)
        )
        return (
            self.frame.join(nested, self.number, "left").drop(self.number),
            result_col,
        )

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the documents whose key is not in the ``doc`` column of ``excluded``."""
        excluded_keys = excluded.select(F.col("doc").alias(self.number))
        return self.frame.join(excluded_keys, self.number, "left_anti").drop(
            self.number
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``slice_size`` bytes or numeric elements of ``column``."""
    for batch in batches:
        for start, end in split_by_weight(_row_sizes(batch[column]) + 16, slice_size):
            yield batch.slice(start, end - start)


def _row_sizes(column: pa.Array) -> np.ndarray:
    if not pa.types.is_nested(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy()
    list_lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    if pa.types.is_primitive(column.type.value_type):
        return list_lengths
    return np.diff(
        sizes_to_offsets(_row_sizes(column.flatten()))[sizes_to_offsets(list_lengths)]
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    output_schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a sequence of NumPy arrays, Arrow arrays or lists."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_types = to_arrow_schema(schema).types
    input_names = df.columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.rename_columns(input_names) for batch in batches):
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, columns, arrow_types)), schema.names
            )

    ship_package(df.sparkSession)
    # Use positional column names, because PySpark would parse a dot in a name as a field access.
    return df.toDF(*(f"c{index}" for index in range(len(input_names)))).mapInArrow(
        map_partition, schema
    )


def with_batch_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.RecordBatch], Iterable],
    output_schema: str,
    slice_size: int = SLICE_BYTES,
    consumed: bool = False,
) -> DataFrame:
    """Add the ``output_schema`` columns that ``func`` computes per batch, replacing columns with the same names.

    Each batch holds about ``slice_size`` bytes of ``input_col``, which is dropped if ``consumed`` is true.
    """
    added_schema = StructType.fromDDL(output_schema)
    dropped_names = [*added_schema.names, input_col] if consumed else added_schema.names
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in dropped_names
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, input_col, slice_size):
            yield [*(batch[field.name] for field in passthrough_fields), *func(batch)]

    return map_batches(
        df, append_columns, StructType(passthrough_fields + added_schema.fields)
    )
