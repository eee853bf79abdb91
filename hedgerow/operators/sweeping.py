"""Distributed plane sweep that keeps large shapes from causing straggler tasks.

A small shape is swept within a single task. A large one is distributed in three shuffles:

1. Its edges are split into vertical *bands* with roughly equal edge counts.
2. Each band is split along its inlets into *tiles* of equal cost. Each tile includes its initial
   winding numbers, computed as running sums over the tiles below it.
3. Each tile is swept independently. The interior spans are regrouped by shape to trace its boundary.

Only reading the shape and tracing its boundary, both roughly linear in time, need the whole shape in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels.shapes import Shapes
from hedgerow.kernels.sweep import PlaneSweep, Tile
from hedgerow.operators.batches import (
    KernelOutput,
    decode,
    map_shapes,
    repartition_if_small,
)
from hedgerow.session import min_partition_count
from hedgerow.storage import scratch

# WKB size (about 16,000 vertices) above which a shape is split across tasks. Does not affect the result.
LARGE_SHAPE_BYTES = 1 << 18
EDGES_PER_BAND = 1 << 13
# About 0.1 seconds of sweep time per tile.
PIECES_PER_TILE = 1 << 19
# Target WKB bytes of large shapes per task, used to choose the partition count.
BYTES_PER_TASK = 8 << 20

_PAYLOAD_SCHEMA = "_shape bigint, sweep int, place bigint, content binary"


def map_shapes_with_sweep(
    df: DataFrame,
    build_sweeps: Callable[..., Sequence[PlaneSweep]],
    finalize: Callable[..., KernelOutput],
    schema: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_shapes``, but for a two-phase kernel. ``df`` is read twice, so it should be materialised.

    ``build_sweeps`` returns the sweeps to run, given the shapes in ``geometry`` and in any ``extra_cols``.
    ``finalize`` computes the ``schema`` columns from the ``geometry`` shapes and each sweep's trapezoids.
    """

    def sweep_locally(shapes: Shapes, *extra_arrays: pa.Array) -> KernelOutput:
        return finalize(
            shapes,
            *(
                sweep.trapezoids()
                for sweep in build_sweeps(shapes, *map(decode, extra_arrays))
            ),
        )

    def split_into_bands(shape: Shapes, *extra_arrays: pa.Array) -> KernelOutput:
        indexed_sweeps = enumerate(build_sweeps(shape, *map(decode, extra_arrays)))
        bands = [
            (index, pickle.dumps(band))
            for index, sweep in indexed_sweeps
            for band in sweep.tile().bands(edges_per_band)
        ]
        sweep_indices, contents = zip(*bands) if bands else ((), ())
        return np.zeros(len(bands), dtype=int), [
            sweep_indices,
            np.arange(len(bands)),
            contents,
        ]

    def merge_spans(
        shape: Shapes, payloads: pa.Array, *extra_arrays: pa.Array
    ) -> KernelOutput:
        sweeps = build_sweeps(shape, *map(decode, extra_arrays))
        tile_results = payloads[0].as_py()
        spans = [
            [
                pickle.loads(result["content"])
                for result in tile_results
                if result["sweep"] == index
            ]
            for index in range(len(sweeps))
        ]
        return finalize(shape, *map(PlaneSweep.trapezoids, sweeps, spans))

    edges_per_band = EDGES_PER_BAND
    pieces_per_tile = PIECES_PER_TILE
    size_expr = " + ".join(
        _byte_size_expr(name, dict(df.dtypes)[name])
        for name in ("geometry", *extra_cols)
    )
    small_results = map_shapes(
        repartition_if_small(df.where(f"{size_expr} <= {LARGE_SHAPE_BYTES}")),
        sweep_locally,
        schema,
        extra_cols,
    )
    large_shapes = df.where(f"{size_expr} > {LARGE_SHAPE_BYTES}").withColumn(
        "_shape", F.monotonically_increasing_id()
    )
    large_shapes, metrics = scratch.checkpoint_with_metrics(
        large_shapes, "detailed", f"sum({size_expr}) AS bytes"
    )
    if not metrics["bytes"]:
        return small_results

    num_partitions = max(
        min_partition_count(df.sparkSession), metrics["bytes"] // BYTES_PER_TASK
    )
    shapes = large_shapes.repartition(num_partitions, "_shape")
    band_schema = _PAYLOAD_SCHEMA.partition(",")[2]
    bands = map_shapes(
        shapes.select("_shape", "geometry", *extra_cols),
        split_into_bands,
        band_schema,
        extra_cols,
        singly=True,
    )
    tiles = _distribute_tiles(
        bands, num_partitions, lambda band: band.parted().divided(pieces_per_tile)
    )
    spans = _distribute_tiles(
        tiles, num_partitions, lambda tile: [tile.spans()]
    ).repartition(num_partitions, "_shape")
    spans_by_shape = spans.groupBy("_shape").agg(
        F.collect_list(F.struct("sweep", "content")).alias("_spans")
    )
    shapes_with_spans = shapes.join(spans_by_shape.hint("merge"), "_shape").drop(
        "_shape"
    )
    return small_results.union(
        map_shapes(
            shapes_with_spans, merge_spans, schema, ["_spans", *extra_cols], singly=True
        )
    )


def _byte_size_expr(column: str, dtype: str) -> str:
    array_expr = f"array({column})" if dtype == "binary" else column
    return f"coalesce(aggregate({array_expr}, 0L, (total, shape) -> total + coalesce(length(shape), 0)), 0)"


def _distribute_tiles(
    payloads: DataFrame, num_partitions: int, transform: Callable[[Tile], Iterable]
) -> DataFrame:
    """Repartition pickled tiles, apply ``transform`` to each and emit one pickled row per result."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            (fields,) = payload.to_pylist()
            for index, result in enumerate(transform(pickle.loads(fields["content"]))):
                updates = {
                    "place": hash((fields["place"], index)),
                    "content": pickle.dumps(result),
                }
                yield pa.RecordBatch.from_pylist([fields | updates], payload.schema)

    return payloads.repartition(num_partitions, "_shape", "place").mapInArrow(
        process_batches, _PAYLOAD_SCHEMA
    )
