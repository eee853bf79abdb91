"""Graph algorithms on undirected edges between areas, with one ``code_a``, ``code_b`` row per edge."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels.arrays import component_labels
from hedgerow.operators.batches import coalesce_batches
from hedgerow.operators.skew import skew_join
from hedgerow.session import ship_package, run_concurrently
from hedgerow.storage import scratch

# Number of edges a task holds in memory at a time, at about 100 bytes each.
LINKS_PER_TASK = 200_000
_ENDPOINT_COLUMNS = ("code_a", "code_b")


def connected_components(
    areas: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Label each ``area_code`` with the smallest code in its connected component, as ``group_code``.

    Also adds its ``neighbour_count`` and any ``aggregates`` computed over the component's rows.

    Uses iterative graph contraction. Each task finds the components of a bounded subset of the
    edges, and every node merges into the lowest-hash node that any task connected it to. Geographically
    ordered codes converge in one or two iterations. Hashing makes other inputs converge in a logarithmic
    number of iterations, regardless of path length (Bögeholz, Brand and Todor, 2020).
    """
    edges, edge_count = scratch.checkpoint_and_count(
        edges.select(*_ENDPOINT_COLUMNS), "links"
    )
    degrees = _to_bidirectional_edges(edges).groupBy("area_code").count()
    nodes = areas.join(degrees, "area_code", "left").selectExpr(
        *areas.columns,
        "int(coalesce(count, 0)) AS neighbour_count",
        "area_code AS _group",
    )
    while edge_count:
        labels = scratch.checkpoint(
            _label_local_components(edges, edge_count), "merged"
        )
        contracted = _relabel(
            _relabel(edges, "code_a", labels), "code_b", labels
        ).where("code_a != code_b")
        normalised = contracted.selectExpr(
            "least(code_a, code_b) AS code_a", "greatest(code_a, code_b) AS code_b"
        )
        nodes, (edges, edge_count) = run_concurrently(
            edges.sparkSession,
            partial(scratch.checkpoint, _relabel(nodes, "_group", labels), "members"),
            partial(scratch.checkpoint_and_count, normalised.distinct(), "links"),
        )
    components = nodes.groupBy("_group").agg(
        F.min("area_code").alias("group_code"), *aggregates
    )
    return skew_join(nodes, components, "_group").drop("_group")


def fill_from_neighbours(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Impute each null ``amount`` breadth-first, using the mean of the neighbours filled in earlier rounds.

    ``fill_round`` is 0 for a known amount, otherwise the number of hops to the nearest known one.
    Unreachable areas stay null. Each round joins only the current frontier to the edges that
    still lead to unfilled areas.
    """
    spark = values.sparkSession
    temp_dir = scratch.new_temp_path(values.sparkSession, "waves")
    values = scratch.checkpoint(values.select("area_code", "amount"), "values")

    def checkpoint_round(df: DataFrame, fill_round: int) -> DataFrame:
        df.write.parquet(f"{temp_dir}/fill_round={fill_round}")
        return spark.read.schema(values.schema).parquet(
            f"{temp_dir}/fill_round={fill_round}"
        )

    frontier = checkpoint_round(values.where("amount IS NOT NULL"), 0)
    prev_count = None
    pending_edges = _to_bidirectional_edges(edges).join(
        values.where("amount IS NULL"), "area_code", "left_semi"
    )
    for fill_round in itertools.count(1):
        pending_edges, pending_count = scratch.checkpoint_and_count(
            pending_edges, "links"
        )
        if pending_count in (0, prev_count):
            break
        neighbour_values = pending_edges.join(
            frontier.withColumnRenamed("area_code", "neighbour"), "neighbour"
        )
        frontier = checkpoint_round(
            neighbour_values.groupBy("area_code").agg(F.avg("amount").alias("amount")),
            fill_round,
        )
        prev_count = pending_count
        pending_edges = pending_edges.join(frontier, "area_code", "left_anti")
    filled_df = spark.read.schema(f"{values.schema.toDDL()}, fill_round int").parquet(
        temp_dir
    )
    return values.select("area_code").join(filled_df, "area_code", "left")


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, code_a, code_b, code_b, code_a) AS (area_code, neighbour)"
    )


def _label_local_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Map each ``area_code`` that has an edge to the ``label`` of the node it merges into."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(
            batches, lambda batch: len(batch) / LINKS_PER_TASK
        ):
            endpoints = pa.concat_tables(
                pa.table({"code": chunk[col], "rank": chunk[f"{col}_rank"]})
                for col in _ENDPOINT_COLUMNS
            )
            nodes = endpoints.group_by(["rank", "code"]).aggregate([]).sort_by("rank")
            node_indices = pc.index_in(
                endpoints["code"], nodes["code"].combine_chunks()
            ).to_numpy()
            roots = nodes.take(component_labels(len(nodes), *np.split(node_indices, 2)))
            yield from pa.table(
                {
                    "area_code": nodes["code"],
                    "rank": roots["rank"],
                    "root": roots["code"],
                }
            ).to_batches()

    ship_package(edges.sparkSession)
    partitioned = edges.repartitionByRange(
        math.ceil(edge_count / LINKS_PER_TASK), *_ENDPOINT_COLUMNS
    )
    # The edge count decreases every iteration, so using it as a seed gives each iteration new hashes.
    ranked = partitioned.selectExpr(
        "*",
        *(f"xxhash64({col}, {edge_count}) AS {col}_rank" for col in _ENDPOINT_COLUMNS),
    )
    local_roots = ranked.mapInArrow(
        label_components, "area_code string, rank bigint, root string"
    )
    return local_roots.groupBy("area_code").agg(
        F.expr("min(struct(rank, root)).root AS label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the codes in ``column`` with their labels, leaving unmatched codes unchanged."""
    labelled_df = skew_join(df, labels.toDF(column, "_label"), column)
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
