import random
from collections import Counter

import pytest

from hedgerow.llm.substrings import DIFFERENCE_COVERS, RepeatedPassageRemover
from tests.llm import samples
from tests.llm.samples import documents, random_words, split_words


def reference_remaining_words(texts, window_size):
    texts = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    removed = [
        {
            i + k
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(window_size)
        }
        for doc_windows in windows
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed_indices]
        for words, removed_indices in zip(texts, removed)
    ]


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 35, 50])
def test_removes_repeats_at_all_offset_pairs_unless_shorter_than_window(
    spark, small_tasks, window
):
    remover, texts = RepeatedPassageRemover(window), []
    for case in range(2 * remover.period**2):
        pair, is_short = divmod(case, 2)
        for offset in divmod(pair, remover.period):
            prefix = [f"{len(texts)}-{i}" for i in range(offset)]
            texts.append(
                " ".join(
                    prefix
                    + random_words(case, window - is_short)
                    + [f"end{len(texts)}"] * (pair % 2)
                )
            )
    rng = random.Random(0)
    texts += [
        "la " * window,
        "lo " * (window + 1),
        "x y " * 90,
        " ".join(rng.choices("ab", (20, 1), k=3000)),
    ]
    texts += [
        f"{samples.random_text(-seed, seed)} {samples.COPIED}" for seed in range(1, 200)
    ]

    rows = sorted(remover.remove(documents(spark, texts)).collect())
    expected = reference_remaining_words(texts, window)
    assert [split_words(row.text) for row in rows] == expected
    assert [row.n_words - row.n_removed for row in rows] == list(map(len, expected))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " é\tone two\nthree \n\nend ",
        "one  two three",
        "One two three",
        "a b c - a b c",
    ]
    rows = sorted(RepeatedPassageRemover(3).remove(documents(spark, texts)).collect())
    assert [
        (row.text, [tuple(span) for span in row.removed_spans]) for row in rows
    ] == [
        (" é\tend ", [(1, 4)]),
        ("", [(0, 3)]),
        ("One two three", []),
        ("- ", [(0, 3), (4, 7)]),
    ]


def test_handles_edge_case_rows(spark):
    rows = RepeatedPassageRemover().remove(samples.edge_case_documents(spark)).collect()
    expected = [
        (i, "", 60) if text == samples.COPIED else (i, text, 0)
        for i, text in samples.EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text, row.n_removed) for row in rows) == Counter(
        expected
    )
    assert samples.preserves_extra_columns(rows)
