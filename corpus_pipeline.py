"""Pipeline that turns raw documents into a cleaned, deduplicated, decontaminated and tokenized training corpus.

Each stage consumes the full output of the previous one. All stages except the last preserve the input
columns, regardless of their names or null values. Texts are never truncated, rows with a null or
duplicate id are treated as separate documents, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.llm.decontamination import Decontaminator
from hedgerow.llm.fuzzy_lines import FuzzyLineDeduplicator
from hedgerow.llm.jobs import SENTENCE_PIECE_FILE, read_table
from hedgerow.llm.near_duplicates import NearDuplicateDetector
from hedgerow.llm.quality import QualityRules
from hedgerow.llm.sentence_pieces import SentencePieceTokenizer
from hedgerow.llm.tokenizing import read_vocabulary
from hedgerow.storage import scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and filter out documents that fail the quality rules.

    Null and blank texts are dropped. Each row is evaluated independently on its full text, so duplicate
    rows are either all kept or all dropped.
    """
    return _refresh_char_count(QualityRules().clean(docs))


def remove_similar_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each group of similar lines, and drop documents with too little text remaining.

    The thresholds come from the quality rules. Without them, the edited lines of a near-duplicate would
    remain and differ too much from the original for the next stage to detect. Null and blank texts are
    dropped, and duplicate rows are reduced to one.
    """
    return _refresh_char_count(
        FuzzyLineDeduplicator().clean(
            docs, QualityRules.loss_percent, QualityRules.least_words
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster that shares 80% of its five-word shingles.

    Null and blank texts never match other documents and are kept. Duplicate rows are reduced to one.
    """
    return NearDuplicateDetector().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table in ``sf_dir``.

    Null and blank texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return Decontaminator().drop(docs, read_table(spark, sf_dir, "benchmark"))


def encode_sentence_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    All rows are kept; null or empty text yields no ids. Existing columns with those three names are overwritten.
    """
    return (
        SentencePieceTokenizer(read_vocabulary(spark, SENTENCE_PIECE_FILE))
        .encode(docs)
        .drop("text")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
