"""Cluster near-duplicate documents with SuperMinHash."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.llm.corpus import Corpus, map_batches, materialize_steps, slice_batches
from hedgerow.llm.hashing import (
    RaggedArray,
    WordOffsets,
    distinct,
    mix_bits,
    hash_shingles,
)
from hedgerow.llm.signatures import LshBanding, super_min_hash
from hedgerow.llm.similarity import (
    JaccardSimilarity,
    build_lsh_buckets,
    find_similar_groups,
)
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Every match is verified against the full sets of
    64-bit shingle hashes. At exactly 80% similarity, the default banding misses 1 in 25 million pairs.

    Null or blank texts have no shingles and never match. Texts are never truncated. Rows with a
    duplicate or null ``doc_id`` are treated as separate documents, ordered by id (nulls last) and
    then by text hash, so only one of several identical rows is kept. Other columns are ignored,
    and empty input produces empty output.
    """

    shingle_words: int = 5
    percent: int = 80
    banding: LshBanding = LshBanding(bands=56, rows=6)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's minimum id) and ``kept``."""
        return self._classify(Corpus.of(documents)).drop("doc")

    def drop(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the first of each cluster with all its columns."""
        corpus = Corpus.of(documents)
        return corpus.without(self._classify(corpus).where("NOT kept"))

    def _shingle(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(
            WordOffsets.of(pc.ascii_lower(texts)).hashes(), self.shingle_words
        )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = distinct(self._shingle(batch["text"]))
            digest = (
                shingle_sets.sums(hashes).view(np.int64)
                for hashes in (shingle_sets.values, mix_bits(shingle_sets.values))
            )
            band_keys = self.banding.keys(
                super_min_hash(shingle_sets, self.banding.size)
            )
            yield batch["doc"], batch["doc_id"], shingle_sets.sizes, *digest, list(
                map(bytes, band_keys)
            )

    def _band_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "bands"):
            band_keys = np.frombuffer(b"".join(batch["bands"].to_pylist()), np.uint64)
            yield batch["id"].to_numpy(), band_keys.reshape(-1, self.banding.bands)

    def _classify(self, corpus: Corpus) -> DataFrame:
        def build() -> DataFrame:
            # ``id`` and ``check`` both hash the shingle set, so identical sets collapse to one node in the search.
            id_type = corpus.frame.schema["doc_id"].dataType.simpleString()
            schema = f"doc long, doc_id {id_type}, n_shingles long, id long, check long, bands binary"
            sketches_df = map_batches(
                corpus.select("doc_id", "text"), self._sketch, schema
            )
            sketches_df, doc_count = scratch.checkpoint_and_count(
                sketches_df, "sketches"
            )
            sketches_df = sketches_df.withColumn("digest", F.struct("id", "check"))
            non_empty_df = sketches_df.where("n_shingles > 0")
            first_docs_df = non_empty_df.groupBy("id", "digest").agg(
                F.expr("min(struct(doc, doc_id)) AS first")
            )
            nodes_df = scratch.checkpoint(first_docs_df, "nodes")

            buckets_df = build_lsh_buckets(
                non_empty_df.select("id", "bands"),
                self._band_keys,
                doc_count * self.banding.bands,
            )
            bucketed_nodes_df = (
                nodes_df.join(buckets_df, "id", "left_semi")
                .groupBy("id")
                .agg(F.min("first").alias("first"))
            )
            candidates_df = scratch.checkpoint(
                bucketed_nodes_df.withColumn("doc", F.col("first.doc")), "candidates"
            )
            components_df = find_similar_groups(
                buckets_df,
                corpus.with_text(candidates_df),
                JaccardSimilarity(self._shingle, self.percent),
            )

            clustered_df = scratch.checkpoint(
                components_df.join(candidates_df, "id"), "grouped"
            )
            leaders_df = skew_join(
                clustered_df,
                clustered_df.groupBy("component").agg(F.min("first").alias("leader")),
                "component",
            )
            nodes_with_leader_df = nodes_df.join(
                leaders_df.select("doc", "leader"), F.expr("doc = first.doc"), "left"
            )
            leader_by_digest_df = nodes_with_leader_df.selectExpr(
                "digest", "coalesce(leader, first) AS leader"
            )
            return skew_join(
                sketches_df.drop("bands"), leader_by_digest_df, "digest"
            ).selectExpr(
                "doc",
                "doc_id",
                "n_shingles",
                "coalesce(leader.doc_id, doc_id) AS component_id",
                "coalesce(leader.doc = doc, true) AS kept",
            )

        return materialize_steps(corpus.frame.sparkSession, build, "near-duplicates")
