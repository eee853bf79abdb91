"""Jobs that run each operator on its input table in a data directory: ``documents``, or ``pages`` for HTML."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.llm import filter_audit, token_store
from hedgerow.llm.alignment import TokenAlignment
from hedgerow.llm.corpus import split_words
from hedgerow.llm.credentials import DETECTORS, CredentialScanner
from hedgerow.llm.decontamination import Decontaminator
from hedgerow.llm.fuzzy_lines import FuzzyLineDeduplicator
from hedgerow.llm.html_text import extract_text
from hedgerow.llm.mentions import SEED_KINDS
from hedgerow.llm.near_duplicates import NearDuplicateDetector
from hedgerow.llm.personal_data import LEARNED_KIND, PatternBootstrapper
from hedgerow.llm.quality import QualityRules
from hedgerow.llm.sentence_pieces import SentencePieceTokenizer
from hedgerow.llm.sharding import KdTreeSharder, document_size
from hedgerow.llm.substrings import RepeatedPassageRemover
from hedgerow.llm.tokenizing import read_vocabulary
from hedgerow.storage import scratch

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each web page as plain text, preserving paragraphs, lists and tables."""
    return extract_text(read_table(spark, data_dir, "pages"))


def _count(spans_col: str, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(spans_col, predicate)).cast("long")


def _span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each of ``base_kinds``, a digest of those spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def has_kind(*kinds: str) -> Callable[[Column], Column]:
        return lambda span: span["kind"].isin(*kinds)

    return [
        *(_count(spans_col, has_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(F.filter(spans_col, has_kind(*base_kinds))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts and a digest of strong detector matches."""
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]
    linked_count = _count("secrets", lambda span: span["linked"]).alias("n_linked")
    return (
        CredentialScanner()
        .find(_read_texts(spark, data_dir))
        .select("doc_id", *_span_summary_columns("secrets", strong_kinds), linked_count)
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``benchmark`` items each document quotes, including matches with word substitutions."""
    return (
        Decontaminator()
        .flag(_read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
        .drop("text")
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as rANS-compressed token ids, then read it back and return per-document checksums."""
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/tokens"
    tokenizer = read_vocabulary(spark, BYTE_LEVEL_FILE, tokenizer_dir)
    token_store.write_tokens(_read_texts(spark, data_dir), path, tokenizer, end_id)
    return token_store.read_checksums(spark, path)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with the underlying metrics."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return QualityRules().assess(documents).drop("text", "source")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return NearDuplicateDetector(shingle_words).components(_read_texts(spark, data_dir))


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return FuzzyLineDeduplicator().remove(_read_texts(spark, data_dir))


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words."""
    cleaned_df = RepeatedPassageRemover(window).remove(_read_texts(spark, data_dir))
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and report whether the text round-trips."""
    tokenizer = SentencePieceTokenizer(
        read_vocabulary(spark, SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    return tokenizer.encode(_read_texts(spark, data_dir)).drop("text")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Partition documents into shards of equal byte size, clustered by language, source and length."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    checksummed_df = documents.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    sharded_df = KdTreeSharder(shards).assign(
        checksummed_df, ["lang", "source", F.log(document_size())]
    )
    # Shards are balanced by bytes, so assignments are not guaranteed to be stable when the shard count grows.
    balance_mode_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode_expr,
        "shard",
        "slot",
        grown_shard_expr,
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data as ``kind:start:end``, with counts and a digest of the validated kinds."""
    annotated_df = PatternBootstrapper().run(_read_texts(spark, data_dir)).marked()
    learned_count = _count(
        "personal_data", lambda span: span["kind"] == LEARNED_KIND
    ).alias(f"n_{LEARNED_KIND}")
    return annotated_df.select(
        "doc_id", *_span_summary_columns("personal_data", SEED_KINDS), learned_count
    )


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how common its links are in the corpus."""
    vocabularies = (
        read_vocabulary(spark, name, tokenizer_dir)
        for name in (BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE)
    )
    return TokenAlignment.of(_read_texts(spark, data_dir), *vocabularies).summary()


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents kept, removed and lost by label, per source, for every ordering of five filters."""
    filters = {
        "A": filter_audit.min_words_filter(200),
        "B": filter_audit.distinct_words_filter(percent=50),
        "C": filter_audit.uppercase_ratio_filter(percent=2),
        "D": filter_audit.holds("[#$%&*|]"),
        "E": filter_audit.exact_duplicate_filter(),
    }
    labels = read_table(spark, data_dir, "labels")
    audit = filter_audit.FilterAudit.of(
        read_table(spark, data_dir, "documents"), filters
    )
    return audit.report(
        {
            "good_lost": labels.where("quality = 1"),
            "toxic_lost": labels.where("toxic = 1"),
        }
    )
