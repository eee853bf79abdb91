"""Test PII extraction by pattern bootstrapping. All addresses, numbers and names in this module are fake."""

import random
import re
import time
from collections import defaultdict

import pytest

from hedgerow.llm import mentions
from hedgerow.llm.personal_data import MAX_CONFIDENCE, PatternBootstrapper
from hedgerow.session import create_local_dataframe
from tests.llm import samples
from tests.llm.samples import random_text

CARD_NUMBER = "4111 1111 1111 1111"


def reference_seeds(text):
    def reversed_digits(value):
        return [int(digit) for digit in reversed(value) if digit.isdigit()]

    def passes_luhn(values):
        return (
            sum(values[::2])
            + sum(int(digit) for value in values[1::2] for digit in str(2 * value))
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and passes_luhn(reversed_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in detectors.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def test_seeds_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@...--  +()_%aé\n٣",
        "b.c",
        "x@",
        "1",
        "25",
        "255",
        "256",
        "0007",
        "1.2.",
        "+44 ",
        "4111",
        CARD_NUMBER,
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        assert (actual := list(mentions.seeds(text))) == reference_seeds(text), text
        seen_kinds.update(seed.kind for seed in actual)
    assert seen_kinds == set(mentions.SEED_KINDS)


@pytest.mark.parametrize(
    "unit", "a|1|1.|1 |a.|@|@a|@a.b|a@b.c |+1|(1) |1-a|1.1a ".split("|")
)
def test_long_repetitive_text_takes_linear_time(unit):
    start_time = time.process_time()
    text = unit * (300_000 // len(unit))
    for mention in mentions.mentions(text):
        mentions.patterns(text, mention)
    assert time.process_time() - start_time < 10


def test_candidates_are_identifier_like_spans_excluding_seeds():
    text = f"In 2024 Zoë_77x (@someone) paid {CARD_NUMBER}, see AB-123456. Ring (020) 7946 0000 or 555.0100.22; plainword v1.2"
    candidates = [
        text[start:end] for kind, start, end in mentions.mentions(text) if kind is None
    ]
    assert candidates == [
        "Zoë_77x",
        "@someone",
        "AB-123456",
        "(020) 7946 0000",
        "555.0100.22",
    ]


def test_patterns_capture_mention_context_and_word_shape():
    text = "Other line\nRoom 12, Tel: AB-1234, after six"
    (mention,) = mentions.mentions(text)
    assert mentions.patterns(text, mention) == [
        "tel : <X>",
        ", tel : <X>",
        "<X> , after",
        "<a-0000>",
    ]


def spans_by_text(result, kind="learned"):
    rows = result.marked().collect()
    return {
        row.text[span.start : span.end]: span
        for row in rows
        for span in row.personal_data
        if span.kind == kind
    }


def test_bootstrapping_finds_held_out_identifiers_over_multiple_rounds(spark):
    rng = random.Random(1)

    def generate_identifiers(template, count):
        return [
            re.sub("#", lambda _: rng.choice("0123456789"), template)
            for _ in range(count)
        ]

    seeds, order_ids = generate_identifiers(
        "+44 20 #### ####", 200
    ), generate_identifiers("########", 100)
    local_numbers, handles = generate_identifiers(
        "(020) #### ####", 30
    ), generate_identifiers("@user_####", 4)
    lines = [
        *(f"Please ring me on {number} tonight." for number in seeds + local_numbers),
        *(f"My contact is {name} these days." for name in local_numbers + handles),
        *(f"Your order {number} has left." for number in order_ids + seeds[:5]),
        f"Somebody wrote {handles[0]} on a wall.",
    ]
    texts = [
        f"{random_text(i, 9)} {line} {random_text(-i, 9)}"
        for i, line in enumerate(lines, 1)
    ]
    documents_df = samples.documents(spark, texts)

    assert set(spans_by_text(PatternBootstrapper(rounds=1).run(documents_df))) == set(
        local_numbers
    )
    result = PatternBootstrapper().run(documents_df)
    learned_spans = spans_by_text(result)
    assert set(learned_spans) == {*local_numbers, *handles} and set(
        spans_by_text(result, "phone")
    ) == set(seeds)
    assert (
        0.6
        < learned_spans[handles[1]].confidence
        < learned_spans[local_numbers[0]].confidence
        == pytest.approx(200 / 231, abs=1e-6)
    )
    round_by_pattern = {row.pattern: row.round for row in result.patterns.collect()}
    assert (round_by_pattern["ring me on <X>"], round_by_pattern["contact is <X>"]) == (
        1,
        2,
    ) and "order <X>" not in round_by_pattern
    assert (
        "Somebody wrote [LEARNED] on a wall."
        in max(result.redacted().select("doc_id", "text").collect()).text
    )


def test_duplicate_texts_do_not_increase_pattern_support(spark):
    texts = ["Write to jo@example.org today."] * 50 + ["Write to ref-123456 today."]
    assert not spans_by_text(PatternBootstrapper().run(samples.documents(spark, texts)))


def reference_bootstrap(texts, bootstrapper):
    """Return the PII spans of each text, computed from an in-memory pattern-instance graph."""
    mentions_per_text = [
        [
            (m, mentions.instance(t, m), mentions.patterns(t, m))
            for m in mentions.mentions(t)
        ]
        for t in texts
    ]
    graph, known = defaultdict(set), {}
    for mention, instance, patterns in sum(mentions_per_text, []):
        for pattern in patterns:
            graph[pattern].add(instance)
        if mention.kind:
            known[instance] = MAX_CONFIDENCE, None
    for _ in range(bootstrapper.rounds):
        candidates = defaultdict(list)
        for pattern, instances in graph.items():
            known_scores = [
                known[instance][0] for instance in instances if instance in known
            ]
            confidence = sum(known_scores) // (len(instances) + 1)
            if (
                len(known_scores) >= bootstrapper.support
                and confidence >= bootstrapper.percent * MAX_CONFIDENCE // 100
            ):
                for instance in instances - known.keys():
                    candidates[instance].append((confidence, pattern))
        known |= {
            instance: max(scored_patterns)
            for instance, scored_patterns in candidates.items()
        }
    return [
        [
            (
                m.kind or "learned",
                m.start,
                m.end,
                known[i][0] / MAX_CONFIDENCE,
                known[i][1],
            )
            for m, i, _ in text_mentions
            if i in known
        ]
        for text_mentions in mentions_per_text
    ]


def test_scoring_with_salted_keys_matches_in_memory_reference(spark, salting):
    rng = random.Random(2)
    words = samples.random_words(2, 40)
    values = [f"n{n}@example.org" for n in range(60)]
    values += [f"{'k-' * (n % 9)}id{'7' * (n % 7)}{n:04}" for n in range(90)]
    texts = [
        " ".join(rng.choice(values if i % 3 == 1 else words) for i in range(9))
        for _ in range(150)
    ]
    bootstrapper = PatternBootstrapper(percent=50)
    expected = reference_bootstrap(texts, bootstrapper)
    assert (
        expected
        != reference_bootstrap(texts, PatternBootstrapper(percent=50, rounds=1))
        != reference_bootstrap(texts, PatternBootstrapper(rounds=0))
    )
    rows = sorted(bootstrapper.run(samples.documents(spark, texts)).marked().collect())
    assert [list(map(tuple, row.personal_data)) for row in rows] == expected


def test_overlapping_spans_are_redacted_together(spark):
    texts = [
        f"🦜 10.0.0.1@example.org paid {CARD_NUMBER}.",
        "+1 555 010 0000 is 1-555-010-0000",
        None,
        "",
    ]
    rows = sorted(
        PatternBootstrapper().run(samples.documents(spark, texts)).redacted().collect()
    )
    assert [row.text for row in rows] == [
        "🦜 [EMAIL] paid [CARD].",
        "[PHONE] is [LEARNED]",
        None,
        "",
    ]
    assert [span[:3] for span in rows[0].personal_data] == [
        ("email", 2, 22),
        ("ip", 2, 10),
        ("card", 28, 47),
    ]


def test_edge_case_rows_are_scanned_independently(spark):
    extra_rows = [
        (i, text, None, None, None, *samples.CLASHING_COLUMNS)
        for i in (4, None)
        for text in [f"{samples.LONG} a@b.c"] * 2
    ]
    documents_df = samples.edge_case_documents(spark).union(
        create_local_dataframe(spark, extra_rows, samples.EDGE_CASE_SCHEMA)
    )
    rows = (
        PatternBootstrapper()
        .run(documents_df.selectExpr("*", "1 AS personal_data"))
        .marked()
        .collect()
    )
    assert len(rows) == len(
        samples.EDGE_CASE_ROWS
    ) + 4 and samples.preserves_extra_columns(rows)
    assert all(
        [span[:3] for span in row.personal_data] == reference_seeds(row.text or "")
        for row in rows
    )
    assert (
        PatternBootstrapper().run(samples.empty_documents(spark)).redacted().collect()
        == []
    )
