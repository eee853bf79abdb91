"""Partition documents into shards of equal byte size with a k-d tree over their metadata, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hedgerow.llm.corpus import Corpus, materialize_steps
from hedgerow.operators.ranking import with_row_numbers, with_running_totals
from hedgerow.operators.skew import skew_join
from hedgerow.session import map_concurrently
from hedgerow.storage import scratch

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# The tree node tables are broadcast; this limit caps them at about 100 MB.
MAX_SHARDS = 1 << 20
_HISTOGRAM_BINS = 4096
# Layout of the 62-bit sort key: coordinate, then text hash, then document hash.
_COORDINATE_BITS = 20
_TEXT_BITS = 24
_DOCUMENT_BITS = 18


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


@dataclass(frozen=True)
class KdTreeSharder:
    """Recursively splits documents at the byte-weighted median of their widest dimension.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. A node with an odd
    number of shards is split at the corresponding quantile instead, so all leaves have the same size.
    Numeric dimensions are min-max scaled over the corpus. Other values are mapped to their byte-weighted
    rank, so the width of such a dimension is the fraction of the corpus it spans. Null and NaN sort first.

    Duplicate texts all use the lowest coordinates among them, and ties are broken by text hash and
    then by document hash. Each median is found by refining a histogram, aggregated map-side before the
    shuffle, until the split error is at most ``tolerance`` of a shard or half a document, whichever is
    larger. Duplicate texts are separated only if the error would otherwise exceed ``group_tolerance``.
    """

    shards: int | None = None
    target_bytes: int = 256 << 20
    tolerance: float = 0.002
    group_tolerance: float = 0.01

    def assign(
        self, documents: DataFrame, dimensions: Sequence[Column | str]
    ) -> DataFrame:
        """Add each document's ``size``, ``shard`` and ``slot``, its zero-based position in the shard by ``doc_id``.

        Null text counts as zero bytes, and a very long text is never split. If there are fewer documents
        than shards, some shards are empty. Rows with a duplicate or null ``doc_id`` each get their own slot,
        nulls last. Other columns are passed through unless their name collides with an output column.
        Empty input produces empty output.
        """
        corpus = Corpus.of(documents)
        assignments_df = materialize_steps(
            documents.sparkSession, lambda: self._places(corpus, dimensions), "shards"
        )
        joined_df, assignment_col = corpus.attach(assignments_df)
        return joined_df.withColumns(
            {name: F.col(assignment_col)[name] for name in ("size", "shard", "slot")}
        ).drop(assignment_col)

    def _places(self, corpus: Corpus, dimensions: Sequence[Column | str]) -> DataFrame:
        points_df, total_bytes = _build_points(corpus, dimensions)
        num_shards = (
            self.shards
            if self.shards is not None
            else max(1, math.ceil(total_bytes / self.target_bytes))
        )
        if not 0 < num_shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be from 1 to {MAX_SHARDS}, not {num_shards}"
            )

        # A node is identified by its first shard, and ``leaves`` is its shard count.
        points_df = points_df.withColumn("leaves", F.lit(num_shards))
        for _ in range((num_shards - 1).bit_length()):
            keyed_df = _key_by_widest_axis(points_df, len(dimensions))
            splits_df = _find_weighted_medians(
                keyed_df,
                self.tolerance * total_bytes / num_shards,
                self.group_tolerance * total_bytes / num_shards,
            )
            points_df = keyed_df.join(
                F.broadcast(splits_df), "shard", "left"
            ).selectExpr(
                *points_df.columns[:-2],
                "int(if(key > cut, shard + leaves DIV 2, shard)) AS shard",
                "int(if(key > cut, leaves - leaves DIV 2, greatest(leaves DIV 2, 1))) AS leaves",
            )
        numbered_df = with_row_numbers(
            points_df.select("doc", "size", "shard"), ["shard"], ["doc"], "slot"
        )
        return numbered_df.withColumn("slot", F.col("slot") - 1)


def _build_points(
    corpus: Corpus, dimensions: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return each document's ``size``, integer ``coordinates`` and ``tie`` bits in ``shard`` 0, and the total bytes."""
    dimension_cols = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    numeric_flags = [
        isinstance(field.dataType, NumericType)
        for field in corpus.frame.select(dimension_cols).schema
    ]
    axes = range(len(dimension_cols))
    value_names = [f"value{axis}" for axis in axes]
    df = corpus.frame.select(
        corpus.number, document_size(), F.xxhash64("text"), *dimension_cols
    )
    df = metadata_df = scratch.checkpoint(
        df.toDF("doc", "size", "content", *value_names), "described"
    )

    def compute_weighted_ranks(name: str) -> DataFrame:
        weights_df = metadata_df.groupBy(name).agg(F.sum("size").alias("bytes"))
        return with_running_totals(weights_df, [], [name], "bytes").selectExpr(
            name, "so_far - bytes / 2 AS rank"
        )

    categorical_names = [
        name for name, is_numeric in zip(value_names, numeric_flags) if not is_numeric
    ]
    for name, ranks_df in zip(
        categorical_names,
        map_concurrently(df.sparkSession, compute_weighted_ranks, categorical_names),
    ):
        df = skew_join(df, ranks_df, name).drop(name).withColumnRenamed("rank", name)
    finite_exprs = (
        f"IF(abs(double({name})) < double('inf'), double({name}), NULL)"
        for name in value_names
    )
    df = scratch.checkpoint(
        df.selectExpr(
            "doc", "size", "content", f"array({', '.join(finite_exprs)}) AS raw"
        ),
        "placed",
    )
    duplicates_df = (
        df.groupBy("content")
        .agg(F.min("raw").alias("lowest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    text_bits = F.shiftleft(
        F.shiftrightunsigned("content", 64 - _TEXT_BITS), _DOCUMENT_BITS
    )
    tiebreaker = (
        text_bits + F.shiftrightunsigned(F.xxhash64("doc"), 64 - _DOCUMENT_BITS)
    ).alias("tie")
    df = skew_join(df, duplicates_df, "content").select(
        "doc", "size", tiebreaker, F.coalesce("lowest", "raw").alias("raw")
    )

    metric_exprs = [
        "sum(size) AS bytes",
        *(f"{agg}(raw[{i}]) AS {agg}{i}" for i in axes for agg in ("min", "max")),
    ]
    df, metrics = scratch.checkpoint_with_metrics(
        df.withColumn("shard", F.lit(0)), "points", *metric_exprs
    )

    def quantize_axis(axis: int) -> Column:
        low = metrics[f"min{axis}"] or 0.0
        high = metrics[f"max{axis}"] or 0.0
        scaled = F.try_divide(F.col("raw")[axis] - low, F.lit(high - low))
        return F.coalesce(
            F.floor(scaled * (2**_COORDINATE_BITS - 2)) + 1,
            F.col("raw")[axis].isNotNull().cast("long"),
        )

    coordinates = F.array(*map(quantize_axis, axes)).alias("coordinates")
    return df.select("doc", "size", "tie", coordinates, "shard"), metrics["bytes"] or 0


def _key_by_widest_axis(points_df: DataFrame, num_axes: int) -> DataFrame:
    """Add a sort ``key`` along the widest axis of each point's node, and checkpoint the result."""
    width_exprs = ", ".join(
        f"max(coordinates[{axis}]) - min(coordinates[{axis}])"
        for axis in range(num_axes)
    )
    widest_axis_expr = f"int(array_position(array({width_exprs}), array_max(array({width_exprs})))) - 1 AS axis"
    with_axis_df = points_df.join(
        F.broadcast(points_df.groupBy("shard").agg(F.expr(widest_axis_expr))), "shard"
    )
    key_expr = (
        f"shiftleft(coordinates[axis], {_TEXT_BITS + _DOCUMENT_BITS}) + tie AS key"
    )
    return scratch.checkpoint(
        with_axis_df.selectExpr(*points_df.columns, key_expr), "level"
    )


def _find_weighted_medians(
    keyed_df: DataFrame, tolerance_bytes: float, group_tolerance_bytes: float
) -> DataFrame:
    """Return the split point ``cut``, the largest key that goes to the left child, for each node with multiple shards.

    Each pass narrows a node's key range (``low`` to ``high``) to the histogram bin where the cumulative size reaches
    ``wanted``, the bytes still needed on the left, until that bin has one key or at most twice ``tolerance_bytes``.
    """
    keyed_df = keyed_df.where("leaves > 1").select("shard", "leaves", "key", "size")
    in_range_df = keyed_df.selectExpr(
        "*", "0L AS low", f"{2**62 - 1} AS high", "double(NULL) AS wanted"
    )
    num_unconverged = True
    while num_unconverged:
        bins = in_range_df.groupBy(
            "shard",
            "leaves",
            "wanted",
            F.expr(f"(key - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)"),
        )
        bins = bins.agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("bytes"),
        )
        initial_target_expr = (
            "sum(bytes) OVER (PARTITION BY shard) / leaves * (leaves DIV 2)"
        )
        preceding_bytes_expr = (
            "sum(bytes) OVER (PARTITION BY shard ORDER BY low) - bytes"
        )
        remaining_df = bins.selectExpr(
            "shard",
            "low",
            "high",
            "bytes",
            f"coalesce(wanted, {initial_target_expr}) - ({preceding_bytes_expr}) AS wanted",
        )
        tolerance_expr = f"IF(shiftright(low ^ high, {_DOCUMENT_BITS}) = 0, {group_tolerance_bytes}D, {tolerance_bytes}D)"
        unconverged_expr = (
            f"count_if(low < high AND bytes > 2 * {tolerance_expr}) AS unsettled"
        )
        ranges_df, metrics = scratch.checkpoint_with_metrics(
            remaining_df.where("wanted > 0 AND wanted <= bytes"),
            "cuts",
            unconverged_expr,
        )
        in_range_df = keyed_df.join(F.broadcast(ranges_df), "shard").where(
            "key BETWEEN low AND high"
        )
        num_unconverged = metrics["unsettled"]
    return ranges_df.selectExpr(
        "shard", "if(2 * wanted >= bytes, high, low - 1) AS cut"
    )
