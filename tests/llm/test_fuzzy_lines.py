import random
from collections import Counter

from hedgerow.llm.fuzzy_lines import FuzzyLineDeduplicator
from tests.llm import samples
from tests.llm.samples import (
    documents,
    replace_random_words,
    random_words,
    shingle_set,
    reference_similarity_components,
)
from tests.support import to_tuples


def test_keeps_first_near_duplicate_line_and_preserves_blank_lines(spark):
    boilerplate = "Subscribe today and get our weekly letter about gardens for free"
    texts = [
        f"Roses need sun.\n\n{boilerplate}\nok\nRoses need sun.",
        f"  {boilerplate.upper()}!\r\n \nFerns need shade.\nOK\nno\n",
        boilerplate,
    ]
    assert sorted(
        to_tuples(FuzzyLineDeduplicator().remove(documents(spark, texts)))
    ) == [
        (0, f"Roses need sun.\n\n{boilerplate}\nok", 4, 1),
        (1, " \nFerns need shade.\nno\n", 4, 2),
        (2, "", 1, 1),
    ]


def test_ignores_unicode_case_and_treats_only_ascii_whitespace_as_blank(spark):
    texts = ["ЖУК É\nΟΔΟΣ\n\xa0\n\v\f\t", "жук é\nοδος\n\xa0\n\v\f\t\n\x1c"]
    assert sorted(
        to_tuples(FuzzyLineDeduplicator().remove(documents(spark, texts)))
    ) == [
        (0, texts[0], 3, 0),
        (1, "\v\f\t\n\x1c", 4, 3),
    ]


def test_line_clusters_match_all_pairs_reference(spark, small_tasks):
    lines = [
        " ".join(replace_random_words(random_words(seed % 3, 30), seed, seed % 5))
        for seed in range(150)
    ]
    lines += [samples.random_text(seed, 8) for seed in range(10, 50)] + [
        "Everywhere."
    ] * 110
    random.Random(0).shuffle(lines)
    component_ids = reference_similarity_components(
        [shingle_set(line.lower(), 5) for line in lines]
    )
    line_ranges = [range(start, start + 5) for start in range(0, len(lines), 5)]
    deduplicated_df = FuzzyLineDeduplicator().remove(
        documents(
            spark, ["\n".join(lines[i] for i in indices) for indices in line_ranges]
        )
    )
    expected = [
        "\n".join(lines[i] for i in indices if component_ids[i] == i)
        for indices in line_ranges
    ]
    assert [row[1] for row in sorted(to_tuples(deduplicated_df))] == expected


def test_handles_edge_case_rows(spark):
    rows = FuzzyLineDeduplicator().remove(samples.edge_case_documents(spark)).collect()
    duplicates = Counter([(4, samples.COPIED), (None, samples.COPIED)])
    expected = (
        Counter(samples.EDGE_CASE_ROWS) - duplicates + Counter([(4, ""), (None, "")])
    )
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert Counter((row.n_lines, row.n_removed_lines) for row in rows) == {
        (0, 0): 4,
        (1, 0): 6,
        (1, 1): 2,
    }
    assert samples.preserves_extra_columns(rows)
