"""Connected components using distributed union-find."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels.arrays import component_labels
from hedgerow.llm.corpus import map_batches
from hedgerow.llm.hashing import mix_bits
from hedgerow.operators.batches import coalesce_batches
from hedgerow.operators.skew import skew_join
from hedgerow.session import min_partition_count
from hedgerow.storage import scratch

# Number of edges a task processes in one union-find batch.
LINKS_PER_TASK = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """Label each node ``id`` of the edges ``a``-``b`` with the smallest id connected to it, as ``component``.

    In each iteration, every task runs union-find on a bounded batch of edges, using the node with the
    lowest hash as the root. Each node is assigned the lowest-hash root among its candidates, of which
    there is at most one per batch. Edges from that root to the other candidates form the next iteration's
    input. Reseeding the hash each time keeps the iteration count logarithmic, even for long chains.
    """
    edges, num_edges = scratch.checkpoint_and_count(edges.select("a", "b"), "links")
    edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "xxhash64(a, b) AS salt"
    )
    mappings = []
    while num_edges or not mappings:
        candidates = _union_find_per_partition(
            _repartition_edges(edges, num_edges), seed=len(mappings)
        )
        roots = (
            candidates.groupBy("id")
            .agg(F.min_by("root", "rank"), F.collect_set("root"))
            .toDF("id", "a", "offered")
        )
        roots, metrics = scratch.checkpoint_with_metrics(
            roots, "roots", "sum(size(offered) - 1) AS rivals"
        )
        mappings.append(roots.selectExpr("id", "a AS component"))
        edges = roots.selectExpr(
            "a", "explode(offered) AS b", "xxhash64(id) AS salt"
        ).where("a != b")
        num_edges = metrics["rivals"]
    # Compose the mappings in reverse order so that the full node table is joined only once.
    labels = reduce(
        lambda acc, mapping: relabel(mapping, "component", acc), reversed(mappings)
    )
    labels = scratch.checkpoint(labels, "labels")
    min_ids = labels.groupBy("component").agg(F.min("id")).toDF("id", "component")
    return relabel(labels, "component", min_ids)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its ``component`` label, leaving unmatched ids unchanged."""
    joined_df = skew_join(
        df, labels.selectExpr(f"id AS {column}", "component AS _label"), column
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _repartition_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    """Range-partition by ``a`` with at least one partition per core, salting only as the per-task limit requires."""
    num_buckets = max(math.ceil(num_edges / LINKS_PER_TASK), 1)
    salted_df = edges.selectExpr("a", "b", f"pmod(salt, {num_buckets}) AS part")
    return salted_df.repartitionByRange(
        max(num_buckets, min_partition_count(edges.sparkSession)), "a", "part"
    ).drop("part")


def _union_find_per_partition(edges: DataFrame, seed: int) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for edge_batch in coalesce_batches(
            batches, lambda batch: len(batch) / (LINKS_PER_TASK + 1)
        ):
            endpoints = np.concatenate(
                [edge_batch["a"].to_numpy(), edge_batch["b"].to_numpy()]
            )
            hashes = mix_bits(endpoints.view(np.uint64) + np.uint64(seed)).view(
                np.int64
            )
            ranks, first_indices, node_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = component_labels(len(ranks), *np.split(node_indices, 2))
            yield endpoints[first_indices], endpoints[first_indices[roots]], ranks[
                roots
            ]

    return map_batches(edges, find_roots, "id long, root long, rank long")
