"""Test the filter audit against a reference that applies every filter permutation to every document."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hedgerow.llm import filter_audit
from hedgerow.llm.filter_audit import FilterAudit, PredicateFilter
from hedgerow.session import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import split_words
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def make_filters():
    return {
        "short": filter_audit.min_words_filter(4),
        "dull": filter_audit.distinct_words_filter(50),
        "loud": filter_audit.uppercase_ratio_filter(10),
        "marked": filter_audit.holds("[#|]"),
        "copy": filter_audit.exact_duplicate_filter(),
    }


def failed_filters(doc_id, text, rows):
    words, text = split_words(text), text or ""
    earlier_texts = [
        other or ""
        for i, other, _ in rows
        if i is not None and (doc_id is None or i < doc_id)
    ]
    checks = {
        "short": len(words) < 4,
        "dull": 2 * len(set(words)) < len(words),
        "loud": 10 * len(re.findall("[A-Z]", text)) > len(text),
        "marked": "#" in text or "|" in text,
        "copy": text in earlier_texts,
    }
    return {name for name, fails in checks.items() if fails}


def reference_audit(rows, good_ids):
    report_rows, shapley = [], Counter()
    for group in {source or "" for *_, source in rows}:
        doc_failures = [
            (i, failed_filters(i, text, rows))
            for i, text, source in rows
            if (source or "") == group
        ]
        for order in permutations(["short", "dull", "loud", "marked", "copy"]):
            remaining, already_removed = doc_failures, []
            for step, name in enumerate(order, 1):
                removed, remaining = [d for d in remaining if name in d[1]], [
                    d for d in remaining if name not in d[1]
                ]
                redundant = sum(name in failed for _, failed in already_removed)
                unique = sum(f == {name} for _, f in doc_failures)
                good_lost = sum(i in good_ids for i, _ in removed)
                report_rows.append(
                    (
                        group,
                        ">".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        good_lost,
                        name,
                    )
                )
                shapley[group, name] += len(removed)
                already_removed += removed
    return [(*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in report_rows]


def report(spark, documents_df, good_ids):
    labelled_df = create_local_dataframe(
        spark,
        [(i, "x") for i in [*good_ids, *good_ids, None]],
        "doc_id long, part string",
    )
    return FilterAudit.of(documents_df, make_filters()).report(
        {"good_lost": labelled_df}, ">"
    )


def test_report_matches_reference_for_every_filter_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "IDS_PER_TASK", 100)
    rng = random.Random(0)

    def generate_text():
        words = rng.choices(
            ["é", "b", "B", "#", "😀"], [9, 4, 2, 1, 1], k=rng.randrange(9)
        )
        return rng.choice(" \t\n").join(words)

    rows = [
        (i, generate_text() or None, rng.choice(["web", "web", "books", "", None]))
        for i in range(500)
    ]
    rows += [(900, "nothing fails in here", "clean"), (901, "", "blank")]
    good_ids = set(range(0, 1000, 3))
    assert len({frozenset(failed_filters(i, text, rows)) for i, text, _ in rows}) > 15
    assert_same_rows(
        report(
            spark, create_local_dataframe(spark, rows, SCHEMA).repartition(3), good_ids
        ),
        reference_audit(rows, good_ids),
    )


def test_edge_case_rows_are_counted_independently(spark):
    rows = [(*row, None) for row in samples.EDGE_CASE_ROWS]
    assert_same_rows(
        report(spark, samples.edge_case_documents(spark), {2, 4}),
        reference_audit(rows, {2, 4}),
    )
    assert report(spark, samples.empty_documents(spark), {1}).collect() == []


def test_lists_retained_and_removed_documents(spark):
    rows = [
        ("a", "one two three four", None),
        ("b", "one #", "x"),
        ("c", "one two three #", "x"),
        ("d", None, "y"),
    ]
    documents_df = create_local_dataframe(
        spark, rows, "doc_id string, text string, lang string"
    )
    audit = FilterAudit.of(
        documents_df,
        make_filters() | {"foreign": PredicateFilter(F.col("lang") == "y")},
        part="lang",
    )

    def collect_ids(df):
        return sorted(row.doc_id for row in df.collect())

    assert collect_ids(audit.survivors("foreign")) == ["a", "b", "c"] and collect_ids(
        audit.survivors("short", "marked")
    ) == ["a"]
    assert collect_ids(audit.removals("marked")) == ["b", "c"] and collect_ids(
        audit.removals("marked", "short")
    ) == ["c"]


def test_counts_use_only_anti_and_semi_joins_without_shuffling_intermediate_results(
    spark,
):
    audit = FilterAudit.of(
        create_local_dataframe(spark, [(1, "a", "web")], SCHEMA), make_filters()
    )
    plan = audit._counts({})._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Join .*?\], (Left\w+|Inner)", plan)) == {
        "LeftAnti",
        "LeftSemi",
    }
    assert "Broadcast" not in plan and "Cartesian" not in plan
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(doc#.*\n[ :+-]*(\w+)", plan
    )
    assert shuffle_inputs and set(shuffle_inputs) <= {"FileScan", "Filter", "Union"}


def test_rejects_invalid_arguments(spark):
    documents_df = samples.empty_documents(spark)
    for count in (0, 8):
        with pytest.raises(ValueError, match="1 to 7 filters"):
            FilterAudit.of(
                documents_df,
                {str(n): filter_audit.min_words_filter(n) for n in range(count)},
            )
    with pytest.raises(ValueError, match="kept"):
        FilterAudit.of(
            documents_df, {"short": filter_audit.min_words_filter(4)}
        ).report({"kept": documents_df})
