import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hedgerow.llm import jobs
from hedgerow.llm.quality import BOILERPLATE_PHRASES, NAVIGATION_LABELS, QualityRules
from tests.llm import samples
from tests.llm.samples import documents, random_text, split_words
from tests.support import to_tuples

LINES = {
    "The harbour was quiet that morning.": None,
    "“Is it far?” she asked (twice).": None,
    "今日は晴れです。": None,
    "Write to us if anything is unclear. Thanks": None,
    "NASA AND ESA AGREE.": None,
    "Функция print выводит текст на экран.": None,
    "これはsearchの説明です。": None,
    "今日は本当に楽しかった!!": None,
    "Alle Rechte vorbehalten.": "boilerplate",
    "© Примерная газета, 2024.": "boilerplate",
    "КУПИ!! СЕЙЧАС!!": "shouting",
    " \t": None,
    "Home | News | Sport | Contact us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "» Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "The court read the terms of use closely. " * 6: None,
    "win### big*** now$$$.": "symbols",
    "BUY!! NOW!!": "shouting",
    "Opening hours and prices": "unpunctuated",
    "See www.example.com": "unpunctuated",
    "No. 5 and a long tail that never ends": "unpunctuated",
}


def test_failed_rule_matches_expected_for_each_line(spark):
    result_df = documents(spark, LINES).select(
        "text", QualityRules().failed_rule(F.col("text"))
    )
    assert dict(to_tuples(result_df)) == LINES


def plain_rule(line):
    """Pure-Python reference: return the first rule that the line fails, or None."""
    letters = [c for c in line if c.isalpha()]
    lower = line.lower()
    separators = sum(c in "|•·›" for c in line) + len(re.findall(" [>»/] ", line))
    sentence_ends = (
        n
        for n in range(len(line) + 1)
        if re.search("[.!?]$", line[:n]) and line[n : n + 1] in " "
    )
    sentence_chars = max([*sentence_ends, line.rfind("。") + 1])
    checks = {
        "navigation": lower.strip(" .!|#>。") in NAVIGATION_LABELS
        or separators >= max(2, len(line) / 30),
        "boilerplate": len(line) <= 200
        and any(phrase in lower for phrase in BOILERPLATE_PHRASES),
        "symbols": 10 * sum(c in "#*$%&|<>" for c in line) > len(line),
        "shouting": all(c.isupper() for c in letters) and "!!" in line,
        "unpunctuated": 2 * sentence_chars < len(line),
    }
    return (
        next((name for name, failed in checks.items() if failed), None)
        if line.strip()
        else None
    )


def test_assess_matches_reference_implementation(spark):
    def reference_assess(text):
        lines = text.split("\n")
        valid_lines = [line for line in lines if not plain_rule(line)]
        rules = set(map(plain_rule, lines)) - {None}
        is_kept = len(split_words(text)) >= 3 and 2 * len("".join(valid_lines)) >= len(
            "".join(lines)
        )
        return "\n".join(valid_lines), is_kept, sorted(rules)

    fragments = [
        "some words",
        "LOUD",
        "жук",
        "日本",
        "Home",
        "Terms of Use",
        ". ",
        "!!",
        " | ",
        " > ",
        *".。# \n",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 25))
        for seed in range(2000)
    ]
    result_df = (
        QualityRules(least_words=3).assess(documents(spark, texts)).orderBy("doc_id")
    )
    assert to_tuples(result_df.select("text", "kept", "failed_rules")) == list(
        map(reference_assess, texts)
    )


def test_clean_drops_documents_that_are_too_short_or_lose_over_half_their_text(spark):
    body = random_text(0, 25)
    texts = [
        f"{'x' * len(body)}\n\n{body}",
        f"{'x' * len(body)}y\n{body}",
        random_text(1, 20),
        random_text(1, 19),
    ]
    assert sorted(to_tuples(QualityRules().clean(documents(spark, texts)))) == [
        (0, f"\n{body}"),
        (2, texts[2]),
    ]


def test_rejects_documents_with_over_thirty_percent_repeated_words(spark):
    passage = " ".join(samples.random_words(0, 15))
    texts = [
        f"{passage} {random_text(1, n_filler_words)} {passage}"
        for n_filler_words in (70, 69)
    ]
    rows = sorted(QualityRules().assess(documents(spark, texts)).collect())
    assert [(row.n_repeat_words, row.base_failed, row.kept) for row in rows] == [
        (30, False, True),
        (30, True, False),
    ]


def test_counts_match_reference_implementation(spark):
    def reference_counts(text):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {
            i + k
            for i, window in enumerate(windows)
            if windows.count(window) > 1
            for k in range(8)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text)
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated),
        )

    rng = random.Random(0)
    fragments = ["a ", "b\n", "😀<", "\r\n", "\xa0\x1c\x0b", " "]
    weights = [30, 8, 1, 1, 1, 1]
    texts = [
        "".join(rng.choices(fragments, weights, k=size)) for size in range(150)
    ] + ["a " * 8, "a " * 9]
    result_df = QualityRules().assess(documents(spark, texts)).orderBy("doc_id")
    result_df = result_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_tuples(result_df) == list(map(reference_counts, texts))


def test_filter_decisions_agree_with_quality_labels(spark, data):
    labels = {row["doc_id"]: row["quality"] for row in data.rows("labels")}
    rows = [
        row
        for row in jobs.apply_quality_rules(spark, data.folder).collect()
        if not row.base_failed
    ]
    confusion = Counter((labels.get(row.doc_id), row.kept) for row in rows)
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 2 * confusion[1, False]
    )


def test_handles_edge_case_rows(spark):
    rows = (
        QualityRules()
        .assess(samples.edge_case_documents(spark).withColumn("KEPT", F.lit("old")))
        .collect()
    )
    expected = [
        (i, text, len(split_words(text)) > 0) for i, text in samples.EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text, row.kept) for row in rows) == Counter(
        expected
    )
    assert samples.preserves_extra_columns(rows)
