"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.llm.corpus import (
    WHITESPACE,
    WORD_PATTERN,
    Corpus,
    has_word,
    let,
    filter_and_replace_text,
    materialize_steps,
    slice_batches,
    with_struct_fields,
)
from hedgerow.llm.hashing import RaggedArray, lower_code_points, hash_shingles
from hedgerow.llm.signatures import LshBanding, min_hash
from hedgerow.llm.similarity import (
    JaccardSimilarity,
    build_lsh_buckets,
    find_similar_groups,
)
from hedgerow.storage import scratch

# Approximate number of character shingles per word, including its trailing space.
_SHINGLES_PER_WORD = 6


@dataclass(frozen=True)
class FuzzyLineDeduplicator:
    """Deduplicates similar lines, keeping the first of each group by ``doc_id`` and then by position.

    Lines are split on ``\\n``. Two lines match if, after trimming and lowercasing, their sets of
    ``shingle_chars``-character shingles have a Jaccard similarity of at least ``percent``; a shorter
    line is a single shingle. Groups are the connected components of the matches. Exact duplicates are
    always found. The default LSH banding has 99.7% recall at exactly 80% similarity, and 99.99% at 85%.
    """

    shingle_chars: int = 5
    percent: int = 80
    banding: LshBanding = LshBanding(bands=20, rows=6)

    def remove(self, documents: DataFrame) -> DataFrame:
        """Return every document with its deduplicated ``text``, ``n_lines`` (non-blank) and ``n_removed_lines``.

        Blank lines are preserved, so blank text is unchanged, and null text stays null. Lines are never
        truncated for comparison. Rows with a duplicate or null ``doc_id`` are separate documents, ordered
        by id (nulls last) and then by a hash of the text. Other columns pass through unless their name
        conflicts with an output column. Empty input produces an empty result.
        """
        marked, kept_lines_col = self._mark(documents)
        return with_struct_fields(
            marked, _retain_lines(F.col(kept_lines_col)["line_numbers"])
        ).drop(kept_lines_col)

    def clean(
        self, documents: DataFrame, max_loss_percent: int = 100, min_words: int = 1
    ) -> DataFrame:
        """Return the documents that retain a non-blank line, with deduplicated ``text`` and all other columns.

        A document that had lines removed is dropped if it lost more than ``max_loss_percent`` of its characters
        or has fewer than ``min_words`` words left, since what remains is only a fragment of a duplicate.
        """

        def should_keep(result: Column) -> Column:
            within_loss_limit = 100.0 * F.length(result["text"]) >= (
                100.0 - max_loss_percent
            ) * F.length("text")
            has_min_words = result["text"].rlike(
                rf"^(?:\s*+{WORD_PATTERN}+){{{min_words}}}"
            )
            return (result["n_removed_lines"] == 0) | (
                within_loss_limit & has_min_words
            )

        marked, kept_lines_col = self._mark(documents)
        result = _retain_lines(F.col(kept_lines_col)["line_numbers"])
        return filter_and_replace_text(
            marked.where(F.col(kept_lines_col).isNotNull()), result, should_keep
        ).drop(kept_lines_col)

    def _mark(self, documents: DataFrame) -> tuple[DataFrame, str]:
        corpus = Corpus.of(documents)
        return corpus.attach(
            materialize_steps(
                documents.sparkSession, lambda: self._kept_lines(corpus), "kept-lines"
            )
        )

    def _shingle(self, lines: pa.Array, dtype: type = np.uint64) -> RaggedArray:
        code_points, offsets = lower_code_points(pc.ascii_trim(lines, WHITESPACE))
        return hash_shingles(
            RaggedArray(code_points.astype(dtype, copy=False), offsets),
            self.shingle_chars,
        )

    def _band_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            # Signatures only generate candidates, so 32-bit hashes are sufficient, and they vectorise much better.
            signatures = min_hash(
                self._shingle(batch["text"], np.uint32), self.banding.size
            )
            yield batch["id"].to_numpy(), self.banding.keys(signatures)

    def _kept_lines(self, corpus: Corpus) -> DataFrame:
        """Return, for each ``doc``, the ``line_numbers`` of the lines that are first in their group."""
        exploded = corpus.select("text").select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_number", "text")
        )
        lines = exploded.where(has_word(F.col("text"))).withColumn(
            "id", F.xxhash64("text")
        )
        # Identify exact duplicates by two hashes, since a single hash has collisions in a large corpus.
        occurrences = lines.groupBy("id", F.xxhash64("id", "text").alias("check"))
        occurrences = occurrences.agg(
            F.expr("min(struct(doc, line_number)) AS place"),
            F.expr("count(*) AS copies"),
        )
        first_occurrences, metrics = scratch.checkpoint_with_metrics(
            occurrences.drop("check"), "lines", "sum(copies) AS lines"
        )

        key_count = (metrics["lines"] or 0) * self.banding.bands
        bucket_members = build_lsh_buckets(
            lines.select("id", "text"), self._band_keys, key_count
        )
        candidate_positions = (
            first_occurrences.join(bucket_members, "id", "left_semi")
            .groupBy("id")
            .agg(F.min("place").alias("place"))
        )
        candidates = scratch.checkpoint(candidate_positions, "candidates")
        similarity = JaccardSimilarity(self._shingle, self.percent, _SHINGLES_PER_WORD)
        groups = find_similar_groups(
            bucket_members, _lookup_line_texts(candidates, corpus), similarity
        )

        grouped = groups.join(candidates, "id")
        representatives = grouped.groupBy("component").agg(
            F.min("place").alias("place")
        )
        # Keep a line if it is the first occurrence of its text and is either ungrouped or its group's representative.
        votes = [(first_occurrences, 1), (grouped, -1), (representatives, 1)]
        first_votes, grouped, representative_votes = (
            df.select("place.*", F.lit(vote).alias("vote")) for df, vote in votes
        )
        vote_totals = (
            first_votes.union(grouped)
            .union(representative_votes)
            .repartition("doc")
            .groupBy("doc", "line_number")
            .sum("vote")
        )
        return (
            vote_totals.where("`sum(vote)` > 0")
            .groupBy("doc")
            .agg(F.collect_list("line_number").alias("line_numbers"))
        )


def _lookup_line_texts(lines: DataFrame, corpus: Corpus) -> DataFrame:
    """Look up the ``text`` of each line ``id`` by its position (``place``) in the corpus."""
    lines_by_doc = lines.groupBy("place.doc").agg(
        F.expr("collect_list(struct(id, place.line_number)) AS wanted")
    )

    def extract_lines(texts: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: F.struct(
                line.id.alias("id"), texts[line.line_number].alias("text")
            ),
        )

    return (
        corpus.select("text")
        .join(lines_by_doc, "doc")
        .select(F.inline(let(F.split("text", "\n"), extract_lines)))
    )


def _retain_lines(line_numbers: Column) -> Column:
    """Return a struct of ``text`` reduced to the given lines and any blank lines, along with line counts."""
    kept_indices = F.coalesce(line_numbers, F.array().cast("array<int>"))

    def build_result(lines: Column, blank_indices: Column) -> Column:
        remaining_lines = F.transform(
            F.sort_array(F.concat(kept_indices, blank_indices)),
            lambda index: lines[index],
        )
        non_blank_count = F.coalesce(
            F.array_size(lines) - F.array_size(blank_indices), F.lit(0)
        ).cast("long")
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            non_blank_count.alias("n_lines"),
            (non_blank_count - F.array_size(kept_indices)).alias("n_removed_lines"),
        )

    def rebuild_text(lines: Column) -> Column:
        index_if_blank = F.transform(
            lines, lambda line, index: F.when(~has_word(line), index)
        )
        return let(
            F.array_compact(index_if_blank),
            lambda blank_indices: build_result(lines, blank_indices),
        )

    return let(F.split("text", "\n"), rebuild_text)
