"""Line-first quality rules, in built-in functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.llm.corpus import (
    WORD_PATTERN,
    let,
    filter_and_replace_text,
    with_struct_fields,
    split_words,
)
from hedgerow.llm.templates import SiteTemplates, in_template

SYMBOL_PATTERN = r"[#*$%&|<>]"
# A sentence ends in one of these marks, perhaps inside quotes or brackets. Chinese and Japanese need no space after it.
_SENTENCE_END_PATTERN = r"""(?:[.!?…।؟]["'”’»)\]]{0,3}(?=\s|$)|[。！？][」』”]?)"""
# What menus and breadcrumb trails put between their entries.
MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>»/]\s"
# Whole lines that are a link or a button.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "print",
    "read more",
    "search",
    "share",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases of notices that sites put on every page.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "все права защищены",
    "版权所有",
)
# In any language, the sign and a year.
_COPYRIGHT_PATTERN = r"©\D{0,40}[12][0-9]{3}"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]*+"
LINE_RULES = ("navigation", "boilerplate", "symbols", "shouting", "unpunctuated")


def _phrases_to_pattern(phrases: tuple[str, ...]) -> str:
    """A pattern for any of some phrases, in lower case, capitals or a mixture."""
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


@dataclass(frozen=True)
class QualityRules:
    """Removes the lines that are not prose, and then rejects documents that have lost too much.

    Lines end at ``\\n``, and blank ones stay. Any other fails by the first of these rules that applies:

    - ``navigation``: it is one of the ``labels``, or has two or more menu separators, one per ``menu_entry_chars``.
    - ``boilerplate``: it has at most ``notice_chars`` characters, and holds a copyright notice or one of the
      ``phrases``, or is on many pages of its own site, as ``templates`` defines.
    - ``symbols``: more than ``symbol_percent`` of it are the characters ``#*$%&|<>``.
    - ``shouting``: all its letters are capitals, and it doubles an exclamation or question mark.
    - ``unpunctuated``: more than half of it comes after its last sentence end.

    A document is rejected if the failed lines are more than ``loss_percent`` of its line characters.
    It is also rejected if, as it came, it has fewer than ``least_words`` words, or more than
    ``repeat_percent`` of them lie in runs of ``repeat_words`` that it has more than once.

    A null text has no words, stays null and is rejected, like a blank one. Texts of any length are
    read whole. Each row is judged on its text and its site alone, so ids may be null and rows may repeat.
    An empty table gives an empty result.
    """

    loss_percent: int = 50
    least_words: int = 20
    repeat_words: int = 8
    repeat_percent: int = 30
    symbol_percent: int = 10
    menu_entry_chars: int = 30
    notice_chars: int = 200
    labels: tuple[str, ...] = NAVIGATION_LABELS
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    templates: SiteTemplates = SiteTemplates()

    def assess(self, documents: DataFrame) -> DataFrame:
        """Every document with its cleaned ``text``, the counts behind the verdict, and ``kept``.

        ``base_failed`` is the verdict on words and repeats alone, and ``failed_rules`` lists the rules
        that removed a line. Other columns are carried over, unless they have the name of a result column.
        """
        documents, template = self.templates.attach(documents, self.notice_chars)
        return with_struct_fields(
            documents, self._assessment(F.col("text"), F.col(template))
        ).drop(template)

    def clean(self, documents: DataFrame) -> DataFrame:
        """The documents that are kept, with their cleaned ``text`` and all their other columns."""
        documents, template = self.templates.attach(documents, self.notice_chars)
        assessment = self._assessment(F.col("text"), F.col(template))
        return filter_and_replace_text(
            documents, assessment, lambda outcome: outcome["kept"]
        ).drop(template)

    def failed_rule(self, line: Column, template: Column | None = None) -> Column:
        """The name of the first rule that a line fails, or null. ``template`` is that of the line's site."""
        is_stock = F.lit(False) if template is None else in_template(line, template)

        def judge(length: Column) -> Column:
            is_label = line.rlike(
                f"^{_NON_ALPHANUMERIC_PATTERN}{_phrases_to_pattern(self.labels)}{_NON_ALPHANUMERIC_PATTERN}$"
            )
            least_separators = F.greatest(F.lit(2), length / self.menu_entry_chars)
            is_menu = (
                F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) >= least_separators
            )
            is_notice = (length <= self.notice_chars) & (
                is_stock
                | line.rlike(
                    f"{_COPYRIGHT_PATTERN}|{_phrases_to_pattern(self.phrases)}"
                )
            )
            in_sentences = F.length(
                F.regexp_extract(line, f"(?s)^.*{_SENTENCE_END_PATTERN}", 0)
            )
            tests = [
                is_label | is_menu,
                is_notice,
                100.0 * F.regexp_count(line, F.lit(SYMBOL_PATTERN))
                > self.symbol_percent * length,
                ~line.rlike(r"\p{Ll}") & line.rlike("[!?]{2}") & ~line.rlike(r"\p{Lo}"),
                2.0 * in_sentences < length,
            ]
            return F.coalesce(
                *(
                    F.when(test, name)
                    for name, test in zip(LINE_RULES, tests, strict=True)
                )
            )

        return F.when(line.rlike(WORD_PATTERN), let(F.length(line).cast("long"), judge))

    def _assessment(self, text: Column, template: Column) -> Column:
        def judge(line: Column) -> Column:
            return F.struct(
                line.alias("line"), self.failed_rule(line, template).alias("rule")
            )

        def measure_words(words: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("all"),
                self._repeated_words(words).alias("repeated"),
            )

        lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), judge)
        measured = F.struct(
            lines.alias("lines"), let(split_words(text), measure_words).alias("words")
        )
        return let(
            measured, lambda found: self._verdict(text, found["lines"], found["words"])
        )

    def _verdict(self, text: Column, lines: Column, words: Column) -> Column:
        def characters(some: Column) -> Column:
            return F.length(F.array_join(some["line"], "")).cast("long")

        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        filled = F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN))
        base_failed = (words["all"] < self.least_words) | (
            100 * words["repeated"] > self.repeat_percent * words["all"]
        )
        return F.struct(
            F.when(text.isNotNull(), F.array_join(passed["line"], "\n")).alias("text"),
            words["all"].alias("n_words"),
            F.coalesce(F.length(F.regexp_replace(text, r"\s+", "")), F.lit(0))
            .cast("long")
            .alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOL_PATTERN)), F.lit(0))
            .cast("long")
            .alias("n_symbols"),
            let(filled, lambda some: F.size(some) - F.size(F.array_distinct(some)))
            .cast("long")
            .alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * characters(failed) <= self.loss_percent * characters(lines))
            ).alias("kept"),
            F.size(failed).cast("long").alias("n_removed_lines"),
            characters(failed).alias("removed_chars"),
            F.sort_array(F.array_distinct(failed["rule"])).alias("failed_rules"),
        )

    def _repeated_words(self, words: Column) -> Column:
        """How many words lie in a window that the text has more than once."""
        width = self.repeat_words

        def covered(starts: Column) -> Column:
            steps = F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
            return F.aggregate(
                steps, F.lit(0).cast("long"), lambda total, step: total + step
            )

        def repeated_starts(ordered: Column) -> Column:
            def has_twin(item: Column, i: Column) -> Column:
                return item["window"].isin(
                    F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
                )

            return F.sort_array(F.filter(ordered, has_twin)["start"])

        # ``slice`` would copy all words for each window.
        def window(start: Column) -> list[Column]:
            return [words[start + place] for place in range(width)]

        starts = F.sequence(F.lit(0), F.size(words) - width)
        placed = F.transform(
            starts,
            lambda i: F.struct(
                F.concat_ws(" ", *window(i)).alias("window"), i.alias("start")
            ),
        )
        # Most texts repeat nothing, which a set of hashes tells without building and sorting the windows.
        hashes = F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*window(start)))
        )
        may_repeat = (F.size(words) > width) & (F.size(hashes) <= F.size(words) - width)
        return F.when(
            may_repeat, let(let(F.sort_array(placed), repeated_starts), covered)
        ).otherwise(0)
