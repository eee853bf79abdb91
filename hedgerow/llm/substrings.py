"""Exact substring deduplication: remove long repeated passages, located with difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels.arrays import expand_runs
from hedgerow.llm.corpus import (
    Corpus,
    with_batch_columns,
    materialize_steps,
    slice_batches,
)
from hedgerow.llm.hashing import (
    GOLDEN,
    MIX_B,
    RaggedArray,
    WordOffsets,
    mix_bits,
    spaced_hashes,
    from_utf8_bytes,
)
from hedgerow.llm.sieve import to_record_matrix, find_duplicate_key_positions
from hedgerow.storage import scratch

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors would repeat by chance, wasting work on extending false positives.
MIN_ANCHOR_WORDS = 10
# A low estimate of bytes per word, used only to size partitions.
_WORD_BYTES = 5


@dataclass(frozen=True)
class RepeatedPassageRemover:
    """Removes every sequence of ``window`` words that also occurs at another position, in any document.

    Only short *anchors* are hashed: the n-grams whose start position, modulo the period, is in the
    difference cover. Two identical windows are both at a cover position for some offset below the
    period, so they share an anchor and no duplicate is missed. Each duplicate anchor is then extended
    to its surrounding windows, which are matched by 128-bit hashes. Occurrences are never paired, so
    the cost per copy is the same whether a passage has two copies or a billion.
    """

    window: int = 50

    @property
    def period(self) -> int:
        return max(
            p
            for p in DIFFERENCE_COVERS
            if p == 1 or p <= self.window - MIN_ANCHOR_WORDS + 1
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def remove(self, documents: DataFrame) -> DataFrame:
        """Return every document with its remaining ``text``, ``n_words``, ``n_removed`` and ``removed_spans``.

        Words are split on ASCII whitespace and compared without normalization. Every copy of a passage
        is removed, including the first, along with its trailing whitespace; other text is unchanged. Spans
        are zero-based word offsets with an exclusive ``end``. Windows are matched on the input and may overlap.

        A null text has no words and stays null. Texts are never truncated. Rows with a duplicate or
        null ``doc_id`` are treated as separate documents, so duplicate rows count as repeats of each
        other. Other columns are passed through unless their name collides with a result column. Empty
        input produces an empty result.
        """
        corpus = Corpus.of(documents)
        with_repeats, repeats_col = corpus.attach(
            materialize_steps(
                documents.sparkSession, lambda: self._repeats(corpus), "repeats"
            )
        )
        with_repeats = with_repeats.withColumn(
            repeats_col, F.col(repeats_col)["starts"]
        )
        schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
        return with_batch_columns(
            with_repeats,
            "text",
            lambda batch: self._cut(batch["text"], batch[repeats_col]),
            schema,
        ).drop(repeats_col)

    def _repeats(self, corpus: Corpus) -> DataFrame:
        """Return the ``starts`` of the repeated windows in each ``doc``."""
        texts = corpus.select("text")
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        expected_anchors = (
            total_bytes
            // _WORD_BYTES
            * len(DIFFERENCE_COVERS[self.period])
            // self.period
        )
        duplicate_anchors = find_duplicate_key_positions(
            texts, self._anchors, expected_anchors
        )
        duplicate_anchors, metrics = scratch.checkpoint_with_metrics(
            duplicate_anchors, "anchors", "sum(size(starts)) AS anchors"
        )

        expected_windows = (
            (metrics["anchors"] or 0)
            * self.period
            // len(DIFFERENCE_COVERS[self.period])
        )
        anchors_with_text = corpus.with_text(duplicate_anchors).sortWithinPartitions(
            "doc"
        )
        return find_duplicate_key_positions(
            anchors_with_text, self._extend, expected_windows, key_width=2
        )

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in slice_batches(batches, "text"):
            words = WordOffsets.of(batch["text"]).hashes()
            row, position = expand_runs(
                np.maximum(words.sizes - self.anchor_words + 1, 0)
                * (words.sizes >= self.window)
            )
            anchor_indices = np.flatnonzero(in_cover[position % self.period])
            row = row[anchor_indices]
            position = position[anchor_indices]
            hashes = spaced_hashes(words.values, range(self.anchor_words))[
                words.bounds[row] + position
            ]
            yield to_record_matrix(
                mix_bits(hashes), batch["doc"].to_numpy()[row], position
            )

    def _extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            words, anchors = WordOffsets.of(
                batch["text"]
            ).hashes(), RaggedArray.from_lists(batch["starts"])
            doc_offsets = np.repeat(words.bounds[:-1], anchors.sizes)
            doc_sizes = np.repeat(words.sizes, anchors.sizes)
            min_starts = np.maximum(anchors.values - self.period + 1, 0)
            max_starts = np.minimum(anchors.values, doc_sizes - self.window)
            starts = np.flatnonzero(
                _coverage_mask(
                    doc_offsets + min_starts,
                    doc_offsets + max_starts + 1,
                    len(words.values),
                )
            )
            row = np.searchsorted(words.bounds, starts, "right") - 1
            hash_halves = [
                mix_bits(spaced_hashes(words.values, range(self.window), base)[starts])
                for base in (GOLDEN, MIX_B)
            ]
            yield to_record_matrix(
                *hash_halves, batch["doc"].to_numpy()[row], starts - words.bounds[row]
            )

    def _cut(self, texts: pa.Array, repeat_starts: pa.Array) -> tuple:
        words = WordOffsets.of(texts)
        repeat_starts = RaggedArray.from_lists(repeat_starts)
        starts = (
            np.repeat(words.bounds[:-1], repeat_starts.sizes) + repeat_starts.values
        )
        removed = RaggedArray(
            _coverage_mask(starts, starts + self.window, len(words.starts)),
            words.bounds,
        )
        spans = WordOffsets.where(removed, removed.values)
        row, _ = expand_runs(np.diff(spans.bounds))

        text = words.text
        byte_ends = np.minimum(
            np.append(words.starts, len(text.values))[spans.ends], text.bounds[row + 1]
        )
        removed_bytes = RaggedArray(
            byte_ends - words.starts[spans.starts], spans.bounds
        )
        split_points = np.column_stack([words.starts[spans.starts], byte_ends]).ravel()
        bounds = text.bounds - np.cumulative_sum(
            removed_bytes.sums(removed_bytes.values), include_initial=True
        )
        remaining = from_utf8_bytes(
            RaggedArray(
                np.concatenate(np.split(text.values, split_points)[::2]), bounds
            )
        )

        span_offsets = [
            spans.starts - words.bounds[row],
            spans.ends - words.bounds[row],
        ]
        removed_spans = RaggedArray(
            pa.StructArray.from_arrays(span_offsets, ["start", "end"]), spans.bounds
        ).to_lists()
        return (
            pc.if_else(texts.is_valid(), remaining, None),
            removed.sizes,
            removed.sums(removed.values),
            removed_spans,
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
