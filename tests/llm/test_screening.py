"""Screening prunes false-positive candidates without reading their texts, and never drops a true match."""

import random

import numpy as np
import pytest

import corpus_pipeline
from hedgerow.kernels.arrays import sizes_to_offsets
from hedgerow.llm import screening, similarity
from hedgerow.llm.fuzzy_lines import FuzzyLineDeduplicator
from hedgerow.llm.hashing import RaggedArray, mix_bits
from tests.llm.samples import (
    documents,
    replace_random_words,
    random_words,
    reference_similarity_components,
)


def make_overlapping_lines(count):
    """Generate long lines from a small vocabulary, so they share many shingles without being near-duplicates."""
    words = random_words(0, 80)
    return [
        " ".join(random.Random(seed).choices(words, k=500)) for seed in range(count)
    ]


@pytest.fixture
def seats(monkeypatch):
    """Record how many texts each step sends to exact comparison."""
    counts, compare = [], similarity._meet
    monkeypatch.setattr(
        similarity,
        "_meet",
        lambda *args: counts.append(args[0].count()) or compare(*args),
    )
    return counts


@pytest.mark.parametrize(
    "percent, most_words",
    [(80, screening.MAX_WORDS), (40, screening.MAX_WORDS), (80, 4)],
)
def test_similar_sets_stay_in_same_candidate_group(monkeypatch, percent, most_words):
    monkeypatch.setattr(screening, "MAX_WORDS", most_words)
    sets = []
    for group, size in enumerate([5, 50, 175, 200, 400, 700, 3000]):
        start = 10_000 * group
        sets += [
            set(range(start, start + length))
            for length in (size, size * percent // 100)
        ]
        sets += [
            set(range(start + shift, start + shift + size))
            for shift in (size // 9, size // 5, size)
        ]
    sets.sort(key=len)
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = RaggedArray(
        mix_bits(
            np.array(
                [value for shingles in sets for value in shingles], dtype=np.uint64
            )
        ),
        sizes_to_offsets(sizes),
    )
    labels = screening.find_candidate_groups(
        np.zeros(len(sets)), sizes, screening.build_bitmaps(hashes), percent
    )
    assert (
        labels.tolist()
        == labels[reference_similarity_components(sets, percent)].tolist()
    )


def test_false_positive_band_collisions_skip_exact_comparison(spark, seats):
    lines = make_overlapping_lines(200)
    result_df = FuzzyLineDeduplicator().remove(
        documents(spark, [*lines, f"{lines[7]} again"])
    )
    assert [row.doc_id for row in result_df.where("n_removed_lines > 0").collect()] == [
        200
    ]
    assert sum(seats) == 2


def test_candidate_group_too_large_to_screen_is_still_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SCREENED_MEMBERS", 5)
    lines = [
        " ".join(replace_random_words(random_words(seed // 20, 80), seed, 1))
        for seed in range(23)
    ]
    result_df = FuzzyLineDeduplicator().remove(documents(spark, lines))
    assert sorted(
        row.doc_id for row in result_df.where("n_removed_lines = 0").collect()
    ) == [0, 20]


def test_pipeline_skips_exact_comparison_for_unrelated_lines(
    spark, tiny, seats, monkeypatch
):
    monkeypatch.setattr(similarity, "BLOCK_BYTES", 1 << 14)
    deduplicated_df = corpus_pipeline.remove_similar_lines(
        spark, documents(spark, make_overlapping_lines(200)), tiny.folder
    )
    assert deduplicated_df.count() == 200 and sum(seats) == 0
