import random
from collections import Counter
from itertools import combinations

import pytest

from hedgerow.llm import decontamination
from hedgerow.llm.decontamination import Decontaminator
from hedgerow.session import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import documents, random_words, random_text


def flag_texts(spark, texts, items):
    benchmark_df = create_local_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    return sorted(
        Decontaminator().flag(documents(spark, texts), benchmark_df).collect()
    )


def test_tolerates_three_substitutions_but_not_four(spark):
    item = random_words(0, 40)
    cases = [*combinations(range(13), 3), *combinations(range(13), 4)]
    quotes = [
        " ".join("other" if i in replaced else item[9 + i] for i in range(13))
        for replaced in cases
    ]
    texts = [
        f"{random_text(seed + 1, seed % 80)} {quote} {random_text(-seed, seed % 3)}"
        for seed, quote in enumerate(quotes)
    ]
    rows = flag_texts(spark, texts, [" ".join(item)])
    assert [row.contaminated for row in rows] == [
        len(replaced) == 3 for replaced in cases
    ]


def test_ignores_case_and_punctuation_and_requires_full_length_match_for_short_items(
    spark,
):
    items = ["Which river flows through the old town of Århus?", "What is two and two?"]
    texts = [
        "Quiz: “WHICH river—flows through the\xa0old town, of århus”",
        "Which river flows through the new town of Århus?",
        "What is two and two?",
        "Which river flows through the old town of",
        "What is three and four?",
    ]
    assert [row.item_ids for row in flag_texts(spark, texts, items)] == [
        [0],
        [0],
        [1],
        [],
        [],
    ]


def test_items_below_minimum_length_are_skipped_and_logged(spark, caplog):
    benchmark_df = create_local_dataframe(
        spark, [(0, "Yes."), (1, "No, never.")], "item_id long, text string"
    )
    clean_df = Decontaminator(least_words=2).drop(
        documents(spark, ["yes", "no never"]), benchmark_df
    )
    assert [row.text for row in clean_df.collect()] == [
        "yes"
    ] and "1 benchmark items are too short" in caplog.text


@pytest.mark.parametrize(
    "stock",
    ["which of the following is the", "which one of the following four is the most"],
)
def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch, stock):
    hit_counts = []
    original_hits = Decontaminator._hits
    monkeypatch.setattr(
        Decontaminator,
        "_hits",
        lambda *args: hit_counts.append((hits_df := original_hits(*args)).count())
        or hits_df,
    )
    texts = [
        f"{random_text(seed, 9)} {seed} {stock} {seed}a {seed}b {seed}c {random_text(seed + 999, 9)}"
        for seed in range(600)
    ]
    quote = f"{stock} 7a x 7c {random_text(1006, 9)}".split()[:13]
    rows = flag_texts(
        spark,
        [*texts[300:], " ".join([*quote[:11], quote[11].replace("7c", "x"), "x"])],
        texts[:300],
    )
    assert [row.item_ids for row in rows if row.contaminated][-1] == [7] and hit_counts[
        0
    ] < 300


@pytest.mark.parametrize("common", [0, 4])
def test_matches_brute_force_even_with_saturated_filter(
    spark, salting, monkeypatch, common
):
    monkeypatch.setattr(decontamination, "COMMON_SEED", common)
    monkeypatch.setattr(decontamination, "MAX_FILTER_ORDER", 15)
    rng = random.Random(0)
    texts = [rng.choices("abc", k=rng.randrange(150)) for _ in range(30)]
    items = [rng.choices("abc", k=size) for size in (*range(1, 14), 20, 30, 140)]

    def find_leaked_positions(text, item):
        n = min(len(item), 13)
        pairs = (
            (i, j) for i in range(len(text) - n + 1) for j in range(len(item) - n + 1)
        )
        starts = [
            i
            for i, j in pairs
            if 13 * sum(a != b for a, b in zip(text[i : i + n], item[j : j + n]))
            <= 3 * n
        ]
        return {start + k for start in starts for k in range(n)}

    leaks_per_text = [
        [find_leaked_positions(text, item) for item in items] for text in texts
    ]
    expected = [
        (
            [i for i, positions in enumerate(leaks) if positions],
            len(set().union(*leaks)),
        )
        for leaks in leaks_per_text
    ]
    rows = flag_texts(
        spark,
        map(" ".join, texts),
        [*map(" ".join, items), random_text(0, 8000 if common else 20)],
    )
    assert [(row.item_ids, row.n_leaked_words) for row in rows] == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        Decontaminator(substitutions=4)


def test_handles_edge_case_rows(spark):
    suffix = samples.LONG[-200:]
    items = [
        (1, None),
        (2, ""),
        (3, samples.COPIED),
        (3, samples.COPIED),
        (None, suffix),
    ]
    benchmark_df = create_local_dataframe(spark, items, "item_id long, text string")
    rows = (
        Decontaminator()
        .flag(samples.edge_case_documents(spark), benchmark_df)
        .collect()
    )
    actual = Counter((row.doc_id, *row.item_ids) for row in rows if row.contaminated)
    assert actual == {(4, 3): 2, (None, 3): 1, (6,): 1}
    assert len(rows) == len(samples.EDGE_CASE_ROWS) and samples.preserves_extra_columns(
        rows
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert [row.contaminated for row in flag_texts(spark, [samples.COPIED], [])] == [
        False
    ]
