"""Align the output of two tokenizers on the same texts and count token id co-occurrences.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. The tokens of both decode to a space followed
by the text. Shared token boundaries split it into *groups*, and two tokens whose bytes overlap form a *link*.

Most groups consist of one A token and its *exact match* (``twin``), the B token with identical bytes. These
links need no pair key: they are counted and looked up in dense arrays indexed by A id. Only the remaining
links, those of irregular groups, are shuffled as id pairs.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hedgerow.kernels.arrays import sizes_to_offsets, reduce_by_key, run_start_mask
from hedgerow.llm.corpus import (
    with_batch_columns,
    map_batches,
    slice_batches,
    temp_column_name,
)
from hedgerow.llm.hashing import RaggedArray, distinct, from_utf8_bytes, to_utf8_bytes
from hedgerow.llm.sentence_pieces import piece_encoder, build_decode_table
from hedgerow.llm.tokenizing import byte_level_token_bytes, text_encoder
from hedgerow.llm.word_cache import LOOKUP_BYTES
from hedgerow.storage import scratch

# Number of most frequent irregular pairs to broadcast, at 17 bytes each. The rest are looked up with a join.
BROADCAST_PAIRS = 1 << 19
# Number of pairs a task buffers before aggregating, and of distinct pairs it holds before flushing.
PAIRS_PER_SUM = 1 << 21

_GROUPS_SCHEMA = "array<struct<a: array<int>, b: array<int>>>"
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class VocabularyPair(NamedTuple):
    """Byte lengths of the A and B tokens. ``twin`` maps each A id to its exact match in B, or -1 if there is none."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray
    twin: np.ndarray

    @classmethod
    def of(cls, a_tokens: pa.Array, b_tokens: pa.Array) -> VocabularyPair:
        # Byte-fallback pieces come first in a model, so a regular piece for the same byte overrides them.
        b_ids = {token: token_id for token_id, token in enumerate(b_tokens.to_pylist())}
        a_to_b = np.array(
            [b_ids.get(token, -1) for token in a_tokens.to_pylist()], dtype=np.int32
        )
        return cls(
            *(
                pc.binary_length(side).to_numpy().astype(np.int64)
                for side in (a_tokens, b_tokens)
            ),
            a_to_b,
        )

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(max(len(self.a_lengths), len(self.b_lengths)))

    def pair(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        """Encode each pair of ids as a single int64 key."""
        return a_ids.astype(np.int64) * len(self.b_lengths) + b_ids


class _TokenLinks:
    """Token links for a batch of documents. Every token end offset is the end of exactly one link."""

    def __init__(self, tokens: pa.Array, vocabularies: VocabularyPair):
        self._vocabularies = vocabularies
        self.a, self.b = (
            _unpack_ids(pc.list_element(tokens, side), vocabularies.id_type)
            for side in (0, 1)
        )
        a_ends = np.cumsum(vocabularies.a_lengths[self.a.values])
        end_flags = np.zeros(a_ends[-1:].sum() + 1, dtype=np.uint8)
        end_flags[a_ends] = 1
        end_flags[np.cumsum(vocabularies.b_lengths[self.b.values])] += 2
        link_ends = np.flatnonzero(end_flags > 0)
        end_flags = end_flags[link_ends]
        # For each link, the indices of its A and B tokens within the batch.
        self._a_place, self._b_place = (
            sizes_to_offsets(is_end)[:-1] for is_end in (end_flags & 1, end_flags >> 1)
        )
        self._group_ends = np.flatnonzero(end_flags == 3)
        self.bounds = np.searchsorted(self._a_place, self.a.bounds)
        self.group_bounds = np.searchsorted(self._group_ends, self.bounds)

    def divided(self) -> tuple[RaggedArray, RaggedArray]:
        """Return, per document, the A ids of exact-match links and the pair keys of all other links.

        Exact matches can also overlap inside an irregular group. They still count as exact, so no pair is counted twice.
        """
        a_ids = self.a.values[self._a_place]
        b_ids = self.b.values[self._b_place]
        is_exact = self._vocabularies.twin[a_ids] == b_ids
        exact = np.flatnonzero(is_exact)
        irregular = np.flatnonzero(~is_exact)
        pairs = self._vocabularies.pair(a_ids[irregular], b_ids[irregular])
        exact_bounds = np.searchsorted(exact, self.bounds)
        return RaggedArray(a_ids[exact].astype(np.int32), exact_bounds), RaggedArray(
            pairs, self.bounds - exact_bounds
        )

    def grouped(self) -> tuple[RaggedArray, RaggedArray]:
        """Return the A ids and the B ids of each group."""
        sides = (self.a, self._a_place), (self.b, self._b_place)
        return tuple(
            RaggedArray(ids.values, np.append(0, indices[self._group_ends] + 1))
            for ids, indices in sides
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each document's groups serialized like ``1,2|3;4|5,6``, or "" if it has none."""
        a, b = self.grouped()
        interleaved = np.empty(len(a.values) + len(b.values), dtype=np.int32)
        for side, offsets, separator_index in (
            (a, b.bounds[:-1], 1),
            (b, a.bounds[1:], 2),
        ):
            codes = side.values.astype(np.int32) * 3
            codes[side.bounds[1:] - 1] += separator_index
            interleaved[np.arange(len(codes)) + np.repeat(offsets, side.sizes)] = codes
        vocab_size = max(
            len(self._vocabularies.a_lengths), len(self._vocabularies.b_lengths)
        )
        serialized = to_utf8_bytes(_id_strings(vocab_size).take(interleaved))
        per_document = RaggedArray(
            serialized.values, serialized.bounds[self.a.bounds + self.b.bounds]
        ).each()
        return [
            hashlib.sha256(groups[:-1]).hexdigest() if len(groups) else ""
            for groups in per_document
        ]


class _PairCounts(NamedTuple):
    """Lookup table for a subset of the pair counts, sorted by ``keys``."""

    keys: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> _PairCounts:
        """Collect a bounded number of rows. A max-key sentinel row with zero documents keeps lookups in bounds."""
        table = (
            rows.selectExpr(f"bigint({key}) AS key", "documents", "is_best")
            .toArrow()
            .sort_by("key")
        )
        sentinel = np.iinfo(np.int64).max, 0, False
        return cls(
            *(
                np.append(column.to_numpy(), value)
                for column, value in zip(table.columns, sentinel)
            )
        )

    def at(self, keys: np.ndarray) -> _PairCounts:
        """Look up the row for each key. Missing keys get a document count of zero."""
        indices = np.searchsorted(self.keys, keys)
        indices[self.keys[indices] != keys] = -1
        return _PairCounts(keys, self.documents[indices], self.is_best[indices])


@dataclass(frozen=True)
class TokenAlignment:
    """A corpus encoded by two tokenizers. ``tokens`` names the column of checkpointed ``rows`` with the A and B ids.

    Special token strings are treated as plain text. Null and empty texts have no tokens, nor do texts
    that fail to round-trip byte for byte through either tokenizer, such as those with a literal U+2581.
    Texts are never truncated. Every row counts as a document, including duplicates and rows with a
    null id. Columns other than ``text`` are passed through unless their name collides with a result
    column. Empty input produces empty results.
    """

    rows: DataFrame
    tokens: str
    vocabularies: Broadcast[VocabularyPair]

    @classmethod
    def of(
        cls, documents: DataFrame, byte_level: bytes, sentence_piece: bytes
    ) -> TokenAlignment:
        """Encode every ``text`` once, given the contents of a ``tokenizers`` file and of a ``.model`` file."""
        sc = documents.sparkSession.sparkContext
        tokens_col = temp_column_name()
        vocabularies = VocabularyPair.of(*_spellings(byte_level, sentence_piece))
        id_type = vocabularies.id_type
        models_bc = sc.broadcast((byte_level, sentence_piece))

        def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            packed = pa.concat_arrays(
                [
                    _pack_ids(ids, id_type)
                    for ids in _encode(batch["text"], *models_bc.value)
                ]
            )
            interleave_order = np.arange(len(packed)).reshape(2, -1).T.ravel()
            return [
                pa.ListArray.from_arrays(
                    np.arange(0, len(packed) + 1, 2), packed.take(interleave_order)
                )
            ]

        encoded_df = with_batch_columns(
            documents,
            "text",
            encode_batch,
            f"{tokens_col} array<binary>",
            LOOKUP_BYTES,
            consumed=True,
        )
        return cls(
            scratch.checkpoint(encoded_df, "tokens"),
            tokens_col,
            sc.broadcast(vocabularies),
        )

    def groups(self) -> DataFrame:
        """Return each document with its ordered ``groups``, whose ids ``a`` and ``b`` cover the same bytes."""
        tokens_col = self.tokens
        vocabularies = self.vocabularies

        def compute_groups(batch: pa.RecordBatch) -> list[pa.Array]:
            links = _TokenLinks(batch[tokens_col], vocabularies.value)
            groups = pa.StructArray.from_arrays(
                [side.to_lists() for side in links.grouped()], ["a", "b"]
            )
            return [pa.ListArray.from_arrays(links.group_bounds, groups)]

        return with_batch_columns(
            self.rows,
            tokens_col,
            compute_groups,
            f"groups {_GROUPS_SCHEMA}",
            consumed=True,
        )

    @functools.cached_property
    def pair_counts(self) -> DataFrame:
        """The number of ``documents`` linking each ``a_id`` and ``b_id``; ``are_twins`` flags exact matches.

        ``is_best`` flags the pairs with the highest document count for their A id, including ties.
        """
        tokens_col = self.tokens
        vocabularies = self.vocabularies

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return _count_pairs(
                (batch[tokens_col] for batch in slice_batches(batches, tokens_col)),
                vocabularies.value,
            )

        schema = "a_id int, b_id int, documents long, are_twins boolean"
        partial_df = map_batches(self.rows.select(tokens_col), count_partition, schema)
        totals_df = partial_df.groupBy("a_id", "b_id", "are_twins").agg(
            F.sum("documents").alias("documents")
        )
        # Window partitions are bounded: an A id has at most one row per B id.
        is_best_expr = "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        return scratch.checkpoint(totals_df.selectExpr("*", is_best_expr), "pairs")

    def summary(self) -> DataFrame:
        """Return each document with ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the digest ``groups_sha256``.

        ``n_best`` counts its links whose pair has ``is_best`` set. ``count_sum`` sums pair document counts over its links.
        """
        tokens_col = self.tokens
        vocabularies = self.vocabularies
        rare_col = temp_column_name()
        row_id_col = temp_column_name()
        pair_expr = f"bigint(a_id) * {len(vocabularies.value.b_lengths)} + b_id"
        irregular_df = self.pair_counts.where("NOT are_twins").withColumn(
            "pair", F.expr(pair_expr)
        )
        exact_counts = _PairCounts.of(self.pair_counts.where("are_twins"), "a_id").at(
            np.arange(len(vocabularies.value.twin))
        )
        frequent_counts = _PairCounts.of(
            irregular_df.orderBy(F.desc("documents"), "pair").limit(BROADCAST_PAIRS),
            "pair",
        )
        counts_bc = self.rows.sparkSession.sparkContext.broadcast(
            (exact_counts, frequent_counts)
        )

        def compute_batch_metrics(batch: pa.RecordBatch) -> list:
            return _compute_metrics(
                _TokenLinks(batch[tokens_col], vocabularies.value), *counts_bc.value
            )

        fields = [
            *(f"{name} long" for name in _METRIC_COLUMNS),
            "groups_sha256 string",
            f"{rare_col} map<long, long>",
        ]
        metrics_df = with_batch_columns(
            self.rows,
            tokens_col,
            compute_batch_metrics,
            ", ".join(fields),
            consumed=True,
        )
        metrics_df = scratch.checkpoint(
            metrics_df.withColumn(row_id_col, F.monotonically_increasing_id()),
            "measured",
        )

        # No pair in this join occurs in more documents than any broadcast pair, so there are no hot keys.
        rare_df = metrics_df.selectExpr(
            row_id_col, f"explode({rare_col}) AS (pair, links)"
        ).join(irregular_df.hint("merge"), "pair")
        sums_expr = f"struct(sum(links * int(is_best)) AS n_best, sum(links * documents) AS count_sum) AS {rare_col}"
        combined_df = metrics_df.drop(rare_col).join(
            rare_df.groupBy(row_id_col).agg(F.expr(sums_expr)).hint("merge"),
            row_id_col,
            "left",
        )
        totals = {
            name: F.expr(f"{name} + coalesce({rare_col}.{name}, 0)")
            for name in ("n_best", "count_sum")
        }
        return combined_df.withColumns(totals).drop(row_id_col, rare_col)


@functools.lru_cache(maxsize=1)
def _spellings(byte_level: bytes, sentence_piece: bytes) -> tuple[pa.Array, pa.Array]:
    return byte_level_token_bytes(json.loads(byte_level)), build_decode_table(
        ModelProto.FromString(sentence_piece)
    )


@functools.lru_cache(maxsize=1)
def _id_strings(size: int) -> pa.Array:
    """Build a lookup table of every decimal id followed by each of the three separators."""
    return pa.array(
        [f"{token_id}{separator}" for token_id in range(size) for separator in ",|;"]
    )


def _encode(
    texts: pa.Array, byte_level: bytes, sentence_piece: bytes
) -> list[RaggedArray]:
    """Return the A and B ids of each text. Texts that do not round-trip through both tokenizers get no ids."""
    texts = texts.fill_null("").cast(pa.string())
    prefixed = pc.binary_join_element_wise(" ", texts, "")
    encodings = [
        text_encoder(byte_level, plain_specials=True).encode(prefixed),
        piece_encoder(sentence_piece).encode(texts),
    ]
    is_lossless = np.ones(len(texts), dtype=bool)
    for ids, decode_table in zip(encodings, _spellings(byte_level, sentence_piece)):
        token_bytes = to_utf8_bytes(decode_table.take(ids.values).view(pa.string()))
        decoded = from_utf8_bytes(
            RaggedArray(token_bytes.values, token_bytes.bounds[ids.bounds])
        )
        is_lossless &= pc.equal(decoded, prefixed).to_numpy(zero_copy_only=False)
    return [
        RaggedArray(
            ids.values[np.repeat(is_lossless, ids.sizes)],
            sizes_to_offsets(ids.sizes * is_lossless),
        )
        for ids in encodings
    ]


def _pack_ids(ids: RaggedArray, id_type: np.dtype) -> pa.Array:
    return from_utf8_bytes(
        RaggedArray(ids.values.astype(id_type), ids.bounds * id_type.itemsize)
    ).view(pa.binary())


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> RaggedArray:
    data = to_utf8_bytes(packed.cast(pa.binary()).view(pa.string()))
    return RaggedArray(
        data.values.view(id_type).astype(np.int64), data.bounds // id_type.itemsize
    )


def _count_pairs(
    batches: Iterator[pa.Array], vocabularies: VocabularyPair
) -> Iterator[tuple]:
    """Yield partial document counts per id pair for one partition."""

    def to_columns(pairs: np.ndarray, documents: np.ndarray, is_exact: bool) -> tuple:
        return (
            *np.divmod(pairs, len(vocabularies.b_lengths)),
            documents,
            np.full(len(pairs), is_exact),
        )

    def aggregate_buffer() -> tuple[np.ndarray, np.ndarray]:
        new_counts = np.unique(np.concatenate([empty, *buffer]), return_counts=True)
        return reduce_by_key(np.add, *map(np.append, irregular_counts, new_counts))

    empty = np.empty(0, dtype=np.int64)
    exact_counts = np.zeros(len(vocabularies.twin), dtype=np.int64)
    irregular_counts, buffer, num_buffered = (empty, empty), [], 0
    for batch in batches:
        exact, irregular = map(distinct, _TokenLinks(batch, vocabularies).divided())
        np.add.at(exact_counts, exact.values, 1)
        buffer.append(irregular.values)
        if (num_buffered := num_buffered + len(irregular.values)) >= PAIRS_PER_SUM:
            irregular_counts, buffer, num_buffered = aggregate_buffer(), [], 0
        if len(irregular_counts[0]) >= PAIRS_PER_SUM:
            yield to_columns(*irregular_counts, False)
            irregular_counts = empty, empty
    yield to_columns(*aggregate_buffer(), False)
    seen_ids = np.flatnonzero(exact_counts)
    yield to_columns(
        vocabularies.pair(seen_ids, vocabularies.twin[seen_ids]),
        exact_counts[seen_ids],
        True,
    )


def _compute_metrics(
    links: _TokenLinks, exact_counts: _PairCounts, frequent_counts: _PairCounts
) -> list:
    """Return partial ``_METRIC_COLUMNS`` from the given counts, the digests, and link counts for the missing pairs."""
    exact, irregular = links.divided()
    irregular_counts = frequent_counts.at(irregular.values)
    n_best = exact.sums(exact_counts.is_best[exact.values]) + irregular.sums(
        irregular_counts.is_best
    )
    count_sum = exact.sums(exact_counts.documents[exact.values]) + irregular.sums(
        irregular_counts.documents
    )

    missing = np.flatnonzero(irregular_counts.documents == 0)
    doc_indices = np.searchsorted(irregular.bounds, missing, "right") - 1
    pairs = irregular.values[missing]
    pairs = pairs[np.lexsort([pairs, doc_indices])]
    run_starts = np.flatnonzero(run_start_mask(doc_indices, pairs))
    bounds = np.searchsorted(doc_indices[run_starts], np.arange(len(links.bounds)))
    rare_link_counts = pa.MapArray.from_arrays(
        bounds, pairs[run_starts], np.diff(run_starts, append=len(pairs))
    )
    sizes = (
        links.a.sizes,
        links.b.sizes,
        np.diff(links.group_bounds),
        np.diff(links.bounds),
    )
    return [*sizes, n_best, count_sum, links.digests(), rare_link_counts]
