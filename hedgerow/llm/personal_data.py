"""Detect personal data (PII) by bootstrapping from the kinds that can be validated.

Email addresses, IP addresses, card numbers and international phone numbers are the *seeds*. Other
strings that might be identifiers are *candidates*. Each distinct seed or candidate is an *instance*,
linked to every lexical pattern it occurs in across the corpus. Confidence then propagates through
this graph, from instances to patterns and on to new instances (Brin, 1998; Agichtein and Gravano,
2000). For example, if ``reach me on <X>`` mostly occurs around seeds, it also detects local numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.llm import mentions
from hedgerow.llm.corpus import (
    Corpus,
    with_batch_columns,
    map_batches,
    slice_batches,
    with_struct_fields,
)
from hedgerow.operators.skew import skew_join
from hedgerow.session import run_concurrently
from hedgerow.storage import scratch

LEARNED_KIND = "learned"
KINDS = (*mentions.SEED_KINDS, LEARNED_KIND)
# Confidences are fixed-point integers (millionths), so results do not depend on summation order.
MAX_CONFIDENCE = 1_000_000

_MENTIONS_SCHEMA = "doc long, kind string, start long, end long, instance binary, patterns array<string>"
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, confidence: double, pattern: string>>"


@dataclass(frozen=True)
class PatternBootstrapper:
    """Learns patterns from a corpus in at most ``rounds`` iterations, starting from the seeds.

    A pattern's confidence is the sum of its instances' confidences divided by (instance count + 1).
    Seeds score 1, unknown candidates score 0, and each distinct instance counts once. A pattern is
    accepted when its confidence reaches ``percent`` and at least ``support`` of its instances are
    known. Its remaining instances then inherit the confidence of their best pattern. Both scores are
    frozen once assigned, so a pattern cannot reinforce itself and confidence decays with each round.
    """

    percent: int = 60
    support: int = 3
    rounds: int = 3

    def run(self, documents: DataFrame) -> PersonalDataResult:
        """Extract mentions in a single pass over ``text`` and score the corpus-wide pattern-instance graph."""
        corpus = Corpus.of(documents)
        mentions_df = scratch.checkpoint(
            map_batches(corpus.select("text"), _find_mentions, _MENTIONS_SCHEMA),
            "mentions",
        )
        seeds_df = mentions_df.where("kind IS NOT NULL").select("instance").distinct()
        seeds_df = seeds_df.selectExpr(
            "instance", f"{MAX_CONFIDENCE}L AS confidence", "string(NULL) AS found_by"
        )
        edges_df, known_df = run_concurrently(
            documents.sparkSession,
            lambda: self._edges(mentions_df),
            lambda: scratch.checkpoint(seeds_df, "seeds"),
        )
        accepted_df = (
            self._convincing(edges_df, known_df).withColumn("round", F.lit(0)).limit(0)
        )
        for round_number in range(1, self.rounds + 1):
            new_patterns_df = self._convincing(edges_df, known_df).join(
                accepted_df, "pattern", "left_anti"
            )
            new_patterns_df, new_count = scratch.checkpoint_and_count(
                new_patterns_df.withColumn("round", F.lit(round_number)), "patterns"
            )
            if not new_count:
                break
            accepted_df = accepted_df.unionByName(new_patterns_df)
            known_df = known_df.unionByName(
                scratch.checkpoint(
                    _find_new_instances(edges_df, new_patterns_df, known_df),
                    "instances",
                )
            )
        patterns_df = accepted_df.withColumn(
            "confidence", F.col("confidence") / MAX_CONFIDENCE
        )
        return PersonalDataResult(corpus, _spans(mentions_df, known_df), patterns_df)

    def _edges(self, mentions_df: DataFrame) -> DataFrame:
        """Return distinct (``pattern``, ``instance``) edges for patterns with at least ``support`` instances."""

        def build() -> DataFrame:
            edges_df = scratch.checkpoint(
                mentions_df.selectExpr(
                    "explode(patterns) AS pattern", "instance"
                ).distinct(),
                "edges",
            )
            counts_df = edges_df.groupBy("pattern").agg(F.count("*").alias("instances"))
            return skew_join(
                edges_df,
                counts_df.where(F.col("instances") >= self.support),
                "pattern",
                "inner",
                "merge",
            )

        return scratch.checkpoint_and_clean_up(mentions_df.sparkSession, build, "graph")

    def _convincing(self, edges_df: DataFrame, known_df: DataFrame) -> DataFrame:
        by_pattern = skew_join(
            edges_df, known_df, "instance", "inner", "merge"
        ).groupBy("pattern", "instances")
        scored_df = by_pattern.agg(
            F.expr("count(*) AS known"),
            F.expr("sum(confidence) DIV (instances + 1) AS confidence"),
        )
        return scored_df.where(
            f"known >= {self.support} AND 100 * confidence >= {self.percent * MAX_CONFIDENCE}"
        )


@dataclass(frozen=True)
class PersonalDataResult:
    """The spans and patterns that a ``PatternBootstrapper`` found in a corpus.

    Null or empty texts have no spans, and texts are never truncated. Rows with a duplicate or null
    ``doc_id`` are scanned independently, and duplicate texts add no evidence. Ties between patterns
    go to the lexicographically greatest. Other columns are passed through, except one named
    ``personal_data``. Empty input produces empty output.
    """

    corpus: Corpus
    spans: DataFrame
    patterns: DataFrame
    """Each accepted ``pattern`` with its ``round``, ``confidence``, ``instances`` and ``known`` count at acceptance."""

    def marked(self) -> DataFrame:
        """Add a ``personal_data`` array of spans: ``kind``, ``start``, ``end``, ``confidence`` and ``pattern``.

        Offsets are zero-based, end-exclusive code points. Spans are sorted in ``KINDS`` order, then by start.
        Seeds of different kinds may overlap. Every occurrence of a learned instance is annotated with the
        pattern that found it. Formatting variants of a seed are also annotated, with a null pattern.
        """
        joined_df, result_col = self.corpus.attach(self.spans)
        spans = F.coalesce(F.col(result_col)["spans"], F.array().cast(_SPANS_SCHEMA))
        return with_struct_fields(
            joined_df, F.struct(spans.alias("personal_data"))
        ).drop(result_col)

    def redacted(self) -> DataFrame:
        """Like ``marked``, but replace each run of overlapping spans in ``text`` with a tag such as ``[EMAIL]``."""

        def redact_batch(batch: pa.RecordBatch) -> list:
            return [
                list(
                    map(
                        _redact,
                        batch["text"].to_pylist(),
                        batch["personal_data"].to_pylist(),
                    )
                )
            ]

        return with_batch_columns(self.marked(), "text", redact_batch, "text string")


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[zip]:
    for batch in slice_batches(batches, "text"):
        rows = [
            (
                doc,
                *mention,
                mentions.instance(text, mention),
                mentions.patterns(text, mention),
            )
            for doc, text in zip(
                batch["doc"].to_pylist(), batch["text"].fill_null("").to_pylist()
            )
            for mention in mentions.mentions(text)
        ]
        if rows:
            yield zip(*rows)


def _find_new_instances(
    edges_df: DataFrame, patterns_df: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Return the unknown instances matched by ``patterns_df``, each with its highest-confidence pattern."""
    matches_df = skew_join(
        edges_df,
        patterns_df.select("pattern", "confidence"),
        "pattern",
        "inner",
        "merge",
    )
    best_match_df = matches_df.groupBy("instance").agg(
        F.expr("max(struct(confidence, pattern AS found_by)) AS best")
    )
    return best_match_df.join(known_df.hint("merge"), "instance", "left_anti").select(
        "instance", "best.*"
    )


def _spans(mentions_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Collect the mentions of known instances into a sorted ``spans`` array per ``doc``."""
    matched_df = skew_join(
        mentions_df.drop("patterns"), known_df, "instance", "inner", "merge"
    ).fillna(LEARNED_KIND, "kind")
    ranked_df = matched_df.withColumn(
        "rank", F.array_position(F.lit(list(KINDS)), F.col("kind"))
    )
    span_expr = f"struct(kind, start, end, confidence / {MAX_CONFIDENCE} AS confidence, found_by AS pattern) AS span"
    spans_df = ranked_df.groupBy("doc").agg(
        F.expr(f"sort_array(collect_list(struct(rank, {span_expr}))).span AS spans")
    )
    return scratch.checkpoint(spans_df, "spans")


def _redact(text: str | None, spans: list[dict]) -> str | None:
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= pos:
            parts += [text[pos : span["start"]], f"[{span['kind'].upper()}]"]
        pos = max(pos, span["end"])
    return text and "".join([*parts, text[pos:]])
