"""Audit filter interactions: removals, redundancy and losses at each step of every possible filter order.

Each filter is evaluated once and its failing documents are checkpointed. All metrics come from joins
on these tables. The documents that survive a prefix of an order depend only on the set of filters in it,
so a prefix is encoded as a bitmask: five filters need 32 bitmasks, while their orders have 600 steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.functions.sql_text import quoted
from hedgerow.llm.corpus import let, materialize_steps, split_words
from hedgerow.session import map_concurrently, min_partition_count
from hedgerow.storage import scratch

# The number of permutations grows factorially: eight filters would produce 322,560 report rows per part.
MAX_FILTERS = 7
# Documents per join partition, which bounds the size of the hash tables.
IDS_PER_TASK = 500_000
_RESERVED_COLUMNS = {
    "part",
    "filter_order",
    "step",
    "filter",
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "shapley",
}


@dataclass(frozen=True)
class PredicateFilter:
    """A filter that rejects documents for which ``evidence`` is true."""

    evidence: Column

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that fail the filter. The input must have ``doc_id`` and ``evidence`` columns."""
        return rows.where("evidence")


class DuplicateFilter(PredicateFilter):
    """A filter that rejects a document if one with a smaller id has the same ``evidence``. Null ids sort last."""

    def failing(self, rows: DataFrame) -> DataFrame:
        first_ids = (
            rows.groupBy("evidence").agg(F.min("doc_id")).toDF("value", "first_id")
        )
        # Including the id in the join key avoids skew by spreading large duplicate groups across all tasks.
        return rows.join(
            first_ids.hint("merge"),
            F.expr("evidence <=> value AND doc_id <=> first_id"),
            "left_anti",
        )


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def min_words_filter(min_words: int) -> PredicateFilter:
    return PredicateFilter(F.size(split_words(_text())) < min_words)


def distinct_words_filter(percent: int) -> PredicateFilter:
    def is_below_threshold(words: Column) -> Column:
        return 100 * F.size(F.array_distinct(words)).cast("long") < percent * F.size(
            words
        ).cast("long")

    return PredicateFilter(let(split_words(_text()), is_below_threshold))


def uppercase_ratio_filter(percent: int) -> PredicateFilter:
    return PredicateFilter(
        100 * F.regexp_count(_text(), F.lit("[A-Z]")).cast("long")
        > percent * F.length(_text()).cast("long")
    )


def holds(pattern: str) -> PredicateFilter:
    return PredicateFilter(_text().rlike(pattern))


def exact_duplicate_filter() -> PredicateFilter:
    return DuplicateFilter(F.unhex(F.sha2(_text(), 256)))


@dataclass(frozen=True)
class FilterAudit:
    """Checkpointed ``documents`` (``doc``, ``doc_id``, ``part``) and the ``doc`` ids that fail each filter.

    The filters in this module treat null text as empty and never truncate it. Every row counts as a
    document, including duplicate rows and rows with a duplicate or null id. A null part becomes the empty
    string. Other columns are ignored, regardless of name. Empty input produces an empty report.
    """

    documents: DataFrame
    failing: Mapping[str, DataFrame]
    partitions: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        filters: Mapping[str, PredicateFilter],
        part: str = "source",
    ) -> FilterAudit:
        """Evaluate the named filters in a single scan. ``part`` names the column to group the report by."""
        if not 0 < len(filters) <= MAX_FILTERS:
            raise ValueError(
                f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
            )
        spark = documents.sparkSession
        rules = list(filters.values())
        evaluated = documents.select(
            F.monotonically_increasing_id().alias("doc"),
            "doc_id",
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            *(
                rule.evidence.alias(f"evidence_{index}")
                for index, rule in enumerate(rules)
            ),
        )
        evaluated, row_count = scratch.checkpoint_and_count(evaluated, "judged")

        def checkpoint_failing(index: int) -> DataFrame:
            failing = rules[index].failing(
                evaluated.selectExpr("doc", "doc_id", f"evidence_{index} AS evidence")
            )
            return scratch.checkpoint(failing.select("doc"), "failing")

        failing = dict(
            zip(filters, map_concurrently(spark, checkpoint_failing, range(len(rules))))
        )
        return cls(
            evaluated.select("doc", "doc_id", "part"),
            failing,
            max(min_partition_count(spark), row_count // IDS_PER_TASK),
        )

    def survivors(self, *names: str) -> DataFrame:
        """Return the ``documents`` that pass all the named filters."""
        return reduce(
            lambda df, name: df.join(self._ids(name), "doc", "left_anti"),
            names,
            self.documents,
        )

    def removals(self, name: str, *preceding: str) -> DataFrame:
        """Return the ``documents`` that a filter removes when it runs after the ``preceding`` filters."""
        return self.survivors(*preceding).join(self._ids(name), "doc", "left_semi")

    def report(
        self, losses: Mapping[str, DataFrame] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return document counts per ``part``, ``filter_order`` and the 1-based ``step`` at which ``filter`` runs.

        - ``kept`` counts documents remaining after the step, and ``removed`` those dropped by it.
        - ``redundant`` counts failing documents already removed, and ``unique_fails`` those failing only this filter.
        - ``losses`` maps extra column names to id tables. Each column counts the removed documents whose
          ``doc_id`` is in its table. Duplicate ids in that table count once, and null ids never match.
        - ``shapley`` is the filter's total removals across all orders.
        """
        losses = losses or {}
        if conflicts := _RESERVED_COLUMNS & {name.lower() for name in losses}:
            raise ValueError(f"the report has its own columns {sorted(conflicts)}")
        counts = materialize_steps(
            self.documents.sparkSession, lambda: self._counts(losses), "counts"
        )

        def count_sql(measure: str, prefix: str = "prefix", bit: str = "bit") -> str:
            return f"coalesce(counts[concat_ws(' ', {quoted(measure)}, {prefix}, {bit})], 0)"

        steps = counts.selectExpr(
            "*", f"inline(array({', '.join(self._steps(separator))}))"
        ).selectExpr(
            "part",
            "filter_order",
            "step",
            "filter",
            f"{count_sql('clean', '0', '0')} + {count_sql('kept', 'prefix | bit', '0')} AS kept",
            f"{count_sql('removed')} AS removed",
            f"{count_sql('redundant')} AS redundant",
            f"{count_sql('removed', f'{self._all_bits} - bit')} AS unique_fails",
            *(f"{count_sql(f'lost {name}')} AS `{name}`" for name in losses),
        )
        shapley = "sum(removed) OVER (PARTITION BY part, filter) AS shapley"
        return steps.selectExpr("* EXCEPT (filter)", shapley, "filter")

    @property
    def _bits(self) -> dict[str, int]:
        return {name: 1 << index for index, name in enumerate(self.failing)}

    @property
    def _all_bits(self) -> int:
        return sum(self._bits.values())

    def _steps(self, separator: str) -> list[str]:
        """Build a SQL struct for each step of each order, with its filter's ``bit`` and the ``prefix`` bitmask."""
        return [
            f"""struct({quoted(separator.join(order))} AS filter_order, {position + 1} AS step, {quoted(name)} AS filter,
                       {sum(map(self._bits.get, order[:position]))} AS prefix, {self._bits[name]} AS bit)"""
            for order in permutations(self.failing)
            for position, name in enumerate(order)
        ]

    def _counts(self, losses: Mapping[str, DataFrame]) -> DataFrame:
        """Return a ``counts`` map for each part, keyed by measure, prefix and the next filter's bit.

        Documents that pass all filters survive every prefix, so they are counted only once, as ``clean``.
        """
        failures = _union_all(
            self.failing[name].withColumn("bit", F.lit(bit))
            for name, bit in self._bits.items()
        )
        failures = (
            self._spread(failures).toDF("failed_doc", "failed_bit").hint("shuffle_hash")
        )

        def select_failing(rows: DataFrame, bitmask: str | int) -> DataFrame:
            return rows.join(
                failures,
                F.expr(f"doc = failed_doc AND {bitmask} & failed_bit != 0"),
                "left_semi",
            )

        def explode_prefixes(documents: DataFrame) -> DataFrame:
            failed_docs = select_failing(documents, self._all_bits)
            return failed_docs.selectExpr(
                "*", f"explode(sequence(0, {self._all_bits})) AS prefix"
            )

        def select_failing_next(rows: DataFrame) -> DataFrame:
            with_next_bit = rows.withColumn(
                "bit", F.explode(F.lit(list(self._bits.values())))
            )
            return select_failing(with_next_bit.where("prefix & bit = 0"), "bit")

        def select_removed(documents: DataFrame) -> DataFrame:
            return select_failing_next(self._surviving(explode_prefixes(documents)))

        def checkpoint_labelled(ids: DataFrame) -> DataFrame:
            matched = self.documents.join(
                ids.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
            )
            return scratch.checkpoint(matched, "labelled")

        kept = self._surviving(explode_prefixes(self.documents).where("prefix > 0"))
        rows_by_measure = {
            "clean": self.survivors(*self.failing).selectExpr(
                "part", "0 AS prefix", "0 AS bit"
            ),
            "kept": kept.withColumn("bit", F.lit(0)),
            "removed": select_removed(self.documents),
            "redundant": select_failing_next(
                select_failing(explode_prefixes(self.documents), "prefix")
            ),
            **{
                f"lost {name}": select_removed(checkpoint_labelled(ids))
                for name, ids in losses.items()
            },
        }
        totals = _union_all(
            rows.groupBy(
                "part", F.lit(measure).alias("measure"), "prefix", "bit"
            ).count()
            for measure, rows in rows_by_measure.items()
        )
        counts_map_sql = "map_from_entries(collect_list(struct(concat_ws(' ', measure, prefix, bit), count))) AS counts"
        return totals.groupBy("part").agg(F.expr(counts_map_sql))

    def _surviving(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose document passes every filter in their ``prefix``."""
        for name, bit in self._bits.items():
            join_condition = F.expr(f"doc = failed_doc AND prefix & {bit} != 0")
            rows = rows.join(
                self._ids(name).toDF("failed_doc"), join_condition, "left_anti"
            )
        return rows

    def _spread(self, ids: DataFrame) -> DataFrame:
        """Co-partition id tables by ``doc`` so that rows exploded per prefix are never shuffled."""
        return ids.repartition(self.partitions, "doc")

    def _ids(self, name: str) -> DataFrame:
        return self._spread(self.failing[name]).hint("shuffle_hash")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
