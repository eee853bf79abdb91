"""Detect each site's boilerplate lines by their document frequency within that site.

No phrase list is needed, so this works in any language. Only line hashes are shuffled for counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.llm.corpus import has_word, let, materialize_steps, temp_column_name
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Broadcast threshold for the template table. Above it, a salted join is used instead.
BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class SiteTemplates:
    """Finds each site's template: lines in at least ``percent`` of its distinct texts and at least ``least_texts`` texts.

    ``site`` names the column that identifies a document's origin. A document has no template if that
    column is null or missing. Duplicate texts count once, as do repeated lines within a text; null
    and blank texts are ignored. Lines are compared exactly, using a 64-bit hash.
    """

    site: str = "source"
    percent: int = 25
    least_texts: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    def attach(
        self, documents: DataFrame, max_line_chars: int
    ) -> tuple[DataFrame, str]:
        """Add a column with the site's template (lines up to ``max_line_chars``); return the result and the column name."""
        template_col = temp_column_name()
        if self.site not in documents.columns:
            return (
                documents.withColumn(template_col, F.lit(None).cast("array<long>")),
                template_col,
            )
        site = F.col(f"`{self.site}`").cast("string").alias("site")
        texts = documents.select(site, "text")
        templates = materialize_steps(
            documents.sparkSession,
            lambda: self._templates(texts, max_line_chars),
            "templates",
        )
        packed = documents.select(site, F.struct("*").alias("row"))
        (estimated_bytes,) = templates.selectExpr(
            "coalesce(sum(64 + octet_length(site) + 8L * size(template)), 0)"
        ).first()
        if estimated_bytes <= BROADCAST_BYTES:
            joined = packed.join(F.broadcast(templates), "site", "left")
        else:
            joined = skew_join(packed, templates, "site", by="row.text")
        return (
            joined.select("row.*", F.col("template").alias(template_col)),
            template_col,
        )

    def _templates(self, texts: DataFrame, max_line_chars: int) -> DataFrame:
        """Return sorted line hashes per ``site``, at most 100 / ``percent`` times its average line count per text."""
        short_lines = F.filter(
            F.split("text", "\n"),
            lambda line: (F.length(line) <= max_line_chars) & has_word(line),
        )
        # Append a null sentinel to every text, so its count is the site's number of distinct texts.
        line_hashes = F.array_append(
            F.transform(short_lines, lambda line: F.xxhash64(line)), F.lit(None)
        )
        valid_texts = texts.where(F.isnotnull("site") & has_word(F.col("text")))
        hashed = valid_texts.select(
            "site", F.xxhash64("text").alias("text_hash"), line_hashes.alias("lines")
        )
        counts = hashed.withColumn("line", F.explode("lines")).groupBy("site", "line")
        counts = counts.agg(F.count_distinct("text_hash").alias("texts")).where(
            F.col("texts") >= self.least_texts
        )
        counts = scratch.checkpoint(counts, "lines")

        totals = counts.where("line IS NULL").selectExpr("site", "texts AS all_texts")
        with_totals = skew_join(
            counts.where("line IS NOT NULL"), totals, "site", "inner"
        )
        frequent_lines = with_totals.where(f"100 * texts >= {self.percent} * all_texts")
        return frequent_lines.groupBy("site").agg(
            F.sort_array(F.collect_list("line")).alias("template")
        )


def in_template(line: Column, template: Column) -> Column:
    """Check whether a template contains a line, using binary search. Returns null for a null template."""

    def binary_search(line_hash: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(template, index + step) <= line_hash, index + step
            ).otherwise(index)

        steps = F.lit([1 << bit for bit in reversed(range(31))])
        return F.get(template, F.aggregate(steps, F.lit(0), advance)) == line_hash

    return F.when(template.isNotNull(), let(F.xxhash64(line), binary_search))
