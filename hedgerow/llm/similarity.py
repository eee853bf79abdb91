"""Cluster similar texts from MinHash bands, verifying every match against the full shingle sets.

Candidate pairs are never materialized. Texts that share a band key form an LSH *bucket*, identified
by its smallest id. After optional prefiltering (see ``screening``), they are shuffled into
*comparison groups* of bounded size, keyed by the ``meeting`` column. Each group compares its texts
and emits only enough edges to span each cluster.

A *hot bucket*, one too large for a single comparison group, is hash-partitioned into blocks. A small
sample is replicated to every block, so any number of near-duplicates is clustered in linear time.
Members left outside the bucket's main cluster are then compared with all its other members, block by
block, so no match is missed.

That would be quadratic for templated texts, which share buckets without matching. When it would take
more than a few comparison groups per text, the texts are rebucketed by their rarest shingles (prefix
filtering), which also misses no match. The new buckets are used if they shuffle less text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels.arrays import component_labels, run_start_mask
from hedgerow.llm.components import components, relabel
from hedgerow.llm.corpus import map_batches, slice_batches
from hedgerow.llm.hashing import RaggedArray, distinct
from hedgerow.llm.screening import build_bitmaps, find_candidate_groups
from hedgerow.llm.sieve import to_record_matrix, find_duplicate_key_records
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Upper bounds on the average block size. A comparison group contains one or two blocks.
BLOCK_BYTES = 1 << 20
BLOCK_MEMBERS = 512
# The sample replicated across a hot bucket's blocks is about 1 / ENVOY_PART of a block.
ENVOY_PART = 32
# Extra comparison groups per text that cost about as much as rebucketing it, at one shingle per word.
MAX_BUCKETS_PER_TEXT = 4
# Buckets with more members than this skip prefiltering and are compared unchanged.
SCREENED_MEMBERS = 1 << 13
_MATRIX_CELLS = 1 << 21
# Up to this many comparisons per set, pairwise merges are cheaper than a matrix product.
_MERGES_PER_SET = 2
_OUTER_BLOCK_COUNT_SQL = "ceil(sum(if(node = main, 0, weight)))"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``shingle`` sets have a Jaccard similarity of at least ``percent``."""

    shingle: Callable[[pa.Array], RaggedArray]
    percent: int
    shingles_per_word: int = 1
    """An estimate. It affects only how candidates are grouped, not which texts match."""

    def holds(
        self, intersection_size: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            size_a + size_b - intersection_size
        )

    def links(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two sorted sets meet the similarity threshold."""
        if not self.holds(min(len(a), len(b)), len(a), len(b)):
            return False
        merged = np.concatenate([a, b])
        # The stable sort detects the two sorted runs and only has to merge them.
        merged.sort(kind="stable")
        return self.holds(
            int(np.count_nonzero(merged[1:] == merged[:-1])), len(a), len(b)
        )


def build_lsh_buckets(
    df: DataFrame,
    band_keys: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    expected_keys: int,
) -> DataFrame:
    """Return the ``id`` of each text that shares a band key, with ``pivot``, the smallest id with that key.

    ``band_keys`` yields ids with a matrix of their keys, about ``expected_keys`` keys in total.
    """

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for ids, keys in band_keys(batches):
            yield to_record_matrix(keys.ravel(), np.repeat(ids, keys.shape[1]))

    collisions = find_duplicate_key_records(
        df,
        emit_records,
        lambda records: records.view(np.int64).T,
        "bucket long, id long",
        expected_keys,
    )
    buckets = scratch.checkpoint(collisions, "buckets")
    pivots = buckets.groupBy("bucket").agg(F.min("id").alias("pivot"))
    return scratch.checkpoint(
        skew_join(buckets, pivots, "bucket", "inner").select("pivot", "id").distinct(),
        "members",
    )


def find_similar_groups(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``component`` of each ``id`` with a verified match, labeled by the component's smallest id.

    ``members`` is the output of ``build_lsh_buckets``. ``texts`` must have exactly one ``text`` per member id.
    """
    weight = (
        F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_MEMBERS))
        / BLOCK_BYTES
    )
    texts = scratch.checkpoint(
        texts.select("id", "text", F.least(weight, F.lit(1)).alias("weight")), "texts"
    )
    # Unrelated texts share many sub-word shingles, but few multi-word ones.
    if similarity.shingles_per_word > 1:
        members = scratch.checkpoint(
            _prefilter_buckets(members, texts, similarity), "members"
        )
    return _cluster_buckets(members, texts, similarity, may_regroup=True)


def _prefilter_buckets(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Split buckets into sub-buckets without separating any matching pair, and drop singletons."""

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            sets = distinct(similarity.shingle(batch["text"]))
            yield batch["id"], sets.sizes, build_bitmaps(sets).to_lists()

    def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _rebatch_by_block_pair(slice_batches(batches, "bits")):
            group_ids, ids, sizes = (
                batch[name].to_numpy() for name in ("meeting", "id", "size")
            )
            labels = find_candidate_groups(
                group_ids,
                sizes,
                RaggedArray.from_lists(batch["bits"]),
                similarity.percent,
            )
            pivots = ids.copy()
            has_candidate = np.bincount(labels)[labels] > 1
            np.minimum.at(pivots, labels, ids)
            yield pivots[labels[has_candidate]], ids[has_candidate]

    large_buckets = (
        members.groupBy("pivot").count().where(F.col("count") > SCREENED_MEMBERS)
    )
    large_buckets, large_count = scratch.checkpoint_and_count(large_buckets, "crowds")
    small_bucket_members = (
        skew_join(members, large_buckets, "pivot").where("count IS NULL")
        if large_count
        else members
    )
    with_bitmaps = small_bucket_members.join(
        map_batches(
            texts, compute_bitmaps, "id long, size long, bits array<long>"
        ).hint("merge"),
        "id",
    )
    with_bitmaps = with_bitmaps.selectExpr(
        "pivot AS meeting", "id", "size", "bits"
    ).repartition("meeting")
    sub_buckets = map_batches(
        with_bitmaps.sortWithinPartitions("meeting", "size"),
        split_buckets,
        "pivot long, id long",
    )
    return (
        sub_buckets.union(
            skew_join(members, large_buckets, "pivot", "inner").select("pivot", "id")
        )
        if large_count
        else sub_buckets
    ).distinct()


def _cluster_buckets(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    may_regroup: bool,
) -> DataFrame:
    weighted_members = scratch.checkpoint(
        members.join(texts.select("id", "weight"), "id"), "weighed"
    )
    block_counts = weighted_members.groupBy("pivot").agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    hot_buckets, hot_bucket_count = scratch.checkpoint_and_count(
        block_counts.where("blocks > 1"), "crowds"
    )

    clusters = scratch.checkpoint(
        components(
            _meet(_plan_initial_comparisons(members, hot_buckets), texts, similarity)
        ),
        "groups",
    )
    if not hot_bucket_count:
        return clusters
    hot_members = skew_join(
        weighted_members, hot_buckets.select("pivot"), "pivot", "inner"
    ).withColumn("node", F.col("id"))
    hot_members = _with_block_counts(
        _merge_hot_buckets(
            scratch.checkpoint(relabel(hot_members, "node", clusters), "crowded")
        )
    )
    rebucketed_edges = []
    if may_regroup and (
        prefix_buckets := _rebucket_oversized(
            hot_members.where("outer_blocks > 1"), texts, similarity
        )
    ):
        rebucketed_edges = [
            _cluster_buckets(prefix_buckets, texts, similarity, may_regroup=False)
        ]
        hot_members = hot_members.where("outer_blocks = 1")
    extra_edges = reduce(
        DataFrame.union,
        rebucketed_edges,
        _meet(_extra_block_pairs(hot_members), texts, similarity),
    )
    extra_edges, extra_edge_count = scratch.checkpoint_and_count(extra_edges, "links")
    return (
        components(clusters.toDF("a", "b").union(extra_edges))
        if extra_edge_count
        else clusters
    )


def _rebucket_oversized(
    crowded: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame | None:
    """Return prefix-filter buckets for the given hot-bucket members, or None if comparing blocks is cheaper.

    A long text has few rare character shingles, so it would land in thousands of prefix-filter buckets.
    """
    replication = crowded.groupBy("id", "weight").agg(
        F.expr("sum(met_blocks) AS seats")
    )
    avg_replicas, block_pair_cost = replication.selectExpr(
        "avg(seats)", "sum(seats * weight)"
    ).first()
    if (avg_replicas or 0) <= MAX_BUCKETS_PER_TEXT * similarity.shingles_per_word:
        return None
    prefix_buckets = _build_prefix_filter_buckets(
        texts.join(replication, "id", "left_semi"), similarity
    )
    return (
        prefix_buckets
        if (prefix_buckets.join(replication, "id").agg(F.sum("weight")).first()[0] or 0)
        < block_pair_cost
        else None
    )


def _build_prefix_filter_buckets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Bucket texts by prefix and positional filtering (Xiao et al., 2008), so every matching pair shares a bucket.

    With shingles ordered rarest first, the overlap of two texts is bounded by the number each has ``left``
    from their first common shingle onward. A text therefore joins a shingle's bucket only if its own remainder
    is enough to match the bucket's smallest text, and some member's remainder is enough to match it.
    """
    percent = similarity.percent

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            sets = distinct(similarity.shingle(batch["text"]))
            yield batch["id"], sets.sizes, RaggedArray(
                sets.values.view(np.int64), sets.bounds
            ).to_lists()

    def build_buckets() -> DataFrame:
        sets = scratch.checkpoint(
            map_batches(
                texts, compute_shingles, "id long, size long, shingles array<long>"
            ),
            "sets",
        )
        shingles = sets.selectExpr("id", "size", "explode(shingles) AS bucket")
        shared_shingles = skew_join(
            shingles,
            shingles.groupBy("bucket").count().where("count > 1"),
            "bucket",
            "inner",
        )
        ranked = shared_shingles.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY count DESC, bucket) AS left",
        )
        # The size of the largest text that the remaining shingles could match, scaled by ``percent``.
        partner_size_bound = F.expr(f"{100 + percent}L * left - {percent} * size")
        prefixes = ranked.where(f"100L * left >= {percent} * size")
        candidates = scratch.checkpoint(
            prefixes.select("id", "size", "bucket", partner_size_bound.alias("reach")),
            "seated",
        )
        aggregations = (
            "min(id) AS pivot",
            "min(size) AS smallest",
            "max(reach) AS farthest",
            "count(*) AS texts",
        )
        buckets = (
            candidates.groupBy("bucket")
            .agg(*map(F.expr, aggregations))
            .where("texts > 1")
        )
        positional_filter = (
            f"reach >= {percent} * smallest AND farthest >= {percent} * size"
        )
        return (
            skew_join(candidates, buckets, "bucket", "inner")
            .where(positional_filter)
            .select("pivot", "id")
            .distinct()
        )

    return scratch.checkpoint_and_clean_up(texts.sparkSession, build_buckets, "members")


def _plan_initial_comparisons(members: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Assign members to one comparison group per block, replicating a sample to all blocks of their bucket."""
    own_block = "pmod(xxhash64(id), blocks)"
    is_replicated = f"pmod(xxhash64(id), blocks * {ENVOY_PART}) = 0"
    with_blocks = skew_join(members, hot_buckets, "pivot").fillna({"blocks": 1})
    assignments = with_blocks.selectExpr(
        "*",
        f"explode(if({is_replicated}, sequence(0L, blocks - 1), array({own_block}))) AS block",
    )
    return assignments.selectExpr(
        "xxhash64(pivot, block) AS meeting", "id", "id AS node"
    )


def _merge_hot_buckets(crowded: DataFrame) -> DataFrame:
    """Return the members of hot buckets that span several clusters, with each bucket's ``main`` cluster.

    ``node`` is a member's current cluster. One cluster of near-duplicates can dominate many hot buckets,
    so those buckets are merged whenever that reduces replication.
    """
    cluster_weights = crowded.groupBy("pivot", "node").agg(
        F.sum("weight").alias("weight")
    )
    main_clusters = cluster_weights.groupBy("pivot").agg(
        F.expr("if(count(*) > 1, max(struct(weight, node)).node, NULL) AS main")
    )
    unmerged = scratch.checkpoint(
        skew_join(crowded, main_clusters.dropna(), "pivot", "inner"), "crowded"
    )
    both_layouts = unmerged.union(unmerged.withColumn("pivot", F.lit(None)).distinct())
    costs = both_layouts.groupBy("main", "pivot").agg(
        F.expr(f"sum(weight) * {_OUTER_BLOCK_COUNT_SQL} AS seats")
    )
    merge_decisions = costs.groupBy("main").agg(
        F.expr("sum(if(pivot IS NULL, -seats, seats)) > 0 AS merged")
    )
    bucket_key = "xxhash64(main, if(merged, NULL, pivot)) AS crowd"
    rekeyed = skew_join(unmerged, merge_decisions, "main").selectExpr(
        bucket_key, "main", "id", "node", "weight"
    )
    return scratch.checkpoint(rekeyed.distinct(), "crowded")


def _with_block_counts(crowded: DataFrame) -> DataFrame:
    """Add the block counts inside and outside each hot bucket's main cluster, and the number each member is compared with."""
    inner_blocks = "ceil(sum(if(node = main, weight, 0))) AS inner_blocks"
    block_counts = crowded.groupBy("crowd").agg(
        F.expr(inner_blocks), F.expr(f"{_OUTER_BLOCK_COUNT_SQL} AS outer_blocks")
    )
    compared_blocks = "outer_blocks + if(node = main, 0, inner_blocks) AS met_blocks"
    return skew_join(crowded, block_counts, "crowd").selectExpr("*", compared_blocks)


def _extra_block_pairs(crowded: DataFrame) -> DataFrame:
    """Pair each block outside a hot bucket's main cluster with every other block of that bucket."""
    assignments = crowded.selectExpr(
        "*",
        "if(node = main, outer_blocks + pmod(xxhash64(id), inner_blocks), pmod(xxhash64(id), outer_blocks)) AS own",
        "explode(sequence(0L, met_blocks - 1)) AS other",
    )
    group_key = "xxhash64(crowd, least(own, other), greatest(own, other)) AS meeting"
    return assignments.where("own != other").selectExpr(group_key, "id", "node")


def _meet(
    seats: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges (``a``, ``b``) between nodes whose texts are connected within a comparison group."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _rebatch_by_block_pair(slice_batches(batches, "text")):
            sets, nodes = (
                distinct(similarity.shingle(batch["text"])).each(),
                batch["node"].to_numpy(),
            )
            starts = np.flatnonzero(
                run_start_mask(batch["meeting"].to_numpy())
            ).tolist()
            spans = pairwise([*starts, len(batch)])
            roots = nodes[
                np.concatenate(
                    [
                        start + _cluster_by_similarity(sets[start:end], similarity)
                        for start, end in spans
                    ]
                )
            ]
            yield roots[roots != nodes], nodes[roots != nodes]

    with_text = seats.join(texts, "id").select("meeting", "node", "text")
    return map_batches(
        with_text.repartition("meeting").sortWithinPartitions("meeting"),
        find_edges,
        "a long, b long",
    ).distinct()


def _rebatch_by_block_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no comparison group spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(run_start_mask(batch["meeting"].to_numpy()))[
            -1
        ]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def _cluster_by_similarity(
    sets: list[np.ndarray], similarity: JaccardSimilarity
) -> np.ndarray:
    """Label each sorted set with the lowest index in its connected component.

    Every set is compared with the first. Only those that do not match it are compared with all the others.
    """
    labels = np.array(
        [
            0,
            *(
                0 if similarity.links(sets[0], sets[index]) else index
                for index in range(1, len(sets))
            ),
        ]
    )
    if len(sets) < 3:
        return labels
    unmatched = np.flatnonzero(labels)
    comparisons = (
        len(unmatched) * (len(sets) - 1) - len(unmatched) * (len(unmatched) + 1) // 2
    )
    if comparisons <= _MERGES_PER_SET * len(sets):
        others = set(range(1, len(sets)))
        for a in unmatched.tolist():
            others.remove(a)
            for b in others:
                if labels[a] != labels[b] and similarity.links(sets[a], sets[b]):
                    labels[labels == max(labels[a], labels[b])] = min(
                        labels[a], labels[b]
                    )
        return labels
    sizes = np.array([len(shingles) for shingles in sets])
    a, b = np.nonzero(
        similarity.holds(
            _intersection_sizes(sets, sizes, unmatched), sizes[unmatched, None], sizes
        )
    )
    return component_labels(len(sets), unmatched[a], labels[b])[labels]


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each query set with every other set, using binary matrix products."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    is_first = run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    counts = np.zeros((len(query_indices), len(sets)))
    width = np.count_nonzero(is_first & is_shared)
    step = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, width, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((len(sets), min(step, width - start)), dtype=np.float32)
        matrix[rows[cells], columns[cells] - start] = 1
        counts += matrix[query_indices] @ matrix.T
    return counts
