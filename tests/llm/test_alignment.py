"""Test token alignment against a reference that compares byte ranges from the two tokenizer libraries."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hedgerow.llm import alignment, jobs
from hedgerow.llm.alignment import TokenAlignment
from tests.llm import samples
from tests.support import assert_same_rows

METRIC_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)
# Synthetic strings on which the tokenizers differ: special tokens, repeated characters, byte fallback and the space marker.
FRAGMENTS = [
    *(
        "the",
        "unbelievably",
        "Straße",
        "œuvre",
        "2024",
        "1000000",
        "it's",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
    ),
    *(
        "<0x41>",
        "日本語",
        "🦜",
        "ᚠᛇᚻ",
        "e\u0301",
        "\x00",
        "aaaaaaa",
        "......",
        "====",
        "\u00a0",
        "\u3000",
        "\ufffd",
    ),
    *(" ", " ", " ", " ", " ", "  ", "     ", "\n", "\n\n", "\t", "\r\n"),
]


@cache
def files():
    return samples.read_tokenizer_file(
        jobs.BYTE_LEVEL_FILE
    ), samples.read_tokenizer_file(jobs.SENTENCE_PIECE_FILE)


@cache
def libraries():
    tokenizer_a = Tokenizer.from_buffer(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_proto=files()[1])


def groups_of(text):
    """Return the aligned groups, each holding the ID and byte range of its tokens from tokenizers A and B."""
    tokenizer_a, tokenizer_b = libraries()
    a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b = tokenizer_b.encode(text or "")
    pieces = map(tokenizer_b.id_to_piece, b)
    piece_bytes = [
        (
            bytes.fromhex(p[3:5])
            if tokenizer_b.is_byte(i)
            else p.replace("▁", " ").encode()
        )
        for i, p in zip(b, pieces)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    boundaries = [
        list(accumulate(map(len, tokens), initial=0))
        for tokens in (a.tokens, piece_bytes)
    ]
    sides = [
        [(i, *span) for i, span in zip(ids, pairwise(offsets))]
        for ids, offsets in zip((a.ids, b), boundaries)
    ]
    offset_indexes = [
        {end: position for position, end in enumerate(offsets)}
        for offsets in boundaries
    ]
    shared_spans = pairwise(sorted(set(boundaries[0]) & set(boundaries[1])))
    return [
        [side[index[start] : index[end]] for side, index in zip(sides, offset_indexes)]
        for start, end in shared_spans
    ]


def reference_alignment(texts):
    """Return the metrics of each text, and each token pair's document count and best-match flag."""
    groups_per_text = list(map(groups_of, texts))
    links = [
        [(i, j) for a, b in g for i, s, e in a for j, t, f in b if s < f and t < e]
        for g in groups_per_text
    ]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    max_counts = Counter()
    for (i, _), count in counts.items():
        max_counts[i] = max(max_counts[i], count)

    def compute_metrics(groups, pairs):
        serialized = ";".join(
            "|".join(",".join(str(token[0]) for token in side) for side in group)
            for group in groups
        )
        sizes = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        count_sum = sum(map(counts.get, pairs))
        return (
            *sizes,
            len(groups),
            len(pairs),
            n_best,
            count_sum,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    return list(map(compute_metrics, groups_per_text, links)), [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)
    ]
    return [
        *random_texts,
        *random_texts[:9],
        *FRAGMENTS,
        "a▁b",
        None,
        "",
        samples.random_text(0, 300),
        "▁",
    ]


@pytest.fixture(scope="module")
def aligned(spark, texts):
    return TokenAlignment.of(samples.documents(spark, texts), *files())


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST_PAIRS, 20, 0])
def test_metrics_are_independent_of_broadcast_limit(
    aligned, texts, monkeypatch, broadcast
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    assert_same_rows(
        aligned.summary(),
        [(i, *row) for i, row in enumerate(reference_alignment(texts)[0])],
    )


def test_groups_contain_token_ids_covering_the_same_bytes(aligned, texts):
    actual = [
        [[group.a, group.b] for group in row.groups]
        for row in sorted(aligned.groups().collect())
    ]
    assert actual == [
        [[[token[0] for token in side] for side in group] for group in groups_of(text)]
        for text in texts
    ]


def test_pair_counts_match_reference_and_flag_identical_tokens(aligned, texts):
    assert_same_rows(
        aligned.pair_counts.drop("are_twins"), reference_alignment(texts)[1]
    )
    tokenizer_a, tokenizer_b = libraries()
    identical_pairs = {
        (row.a_id, row.b_id) for row in aligned.pair_counts.where("are_twins").collect()
    }
    assert {
        (tokenizer_a.token_to_id(a), tokenizer_b.piece_to_id(b))
        for a, b in (("Ġthe", "▁the"), ("Ċ", "<0x0A>"))
    } < identical_pairs
    assert {
        (a[0][0], b[0][0])
        for text in texts
        for a, b in groups_of(text)
        if len(a) == len(b) == 1
    } <= identical_pairs


def test_task_flushes_pair_counts_when_buffer_is_full(aligned, texts, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_PER_SUM", 50)
    tokens = aligned.rows.toArrow()[aligned.tokens].combine_chunks()
    actual = Counter()
    chunks = (tokens[start : start + 3] for start in range(0, len(tokens), 3))
    batches = list(alignment._count_pairs(chunks, aligned.vocabularies.value))
    for a_ids, b_ids, doc_counts, _ in batches:
        actual.update(
            dict(zip(zip(a_ids.tolist(), b_ids.tolist()), doc_counts.tolist()))
        )
    assert len(batches) > 10 and actual == {
        (a, b): count for a, b, count, _ in reference_alignment(texts)[1]
    }


def test_job_computes_metrics_for_every_document(spark, tiny):
    rows = tiny.rows("documents")
    expected = [
        (row["doc_id"], *metrics)
        for row, metrics in zip(
            rows, reference_alignment([row["text"] for row in rows])[0]
        )
    ]
    assert_same_rows(
        jobs.align_tokenizers(spark, tiny.folder).select("doc_id", *METRIC_COLUMNS),
        expected,
    )


def test_edge_case_rows_are_counted_independently(spark):
    summary_df = TokenAlignment.of(
        samples.edge_case_documents(spark).selectExpr("*", "'x' AS n_links"), *files()
    ).summary()
    ids, texts = zip(*samples.EDGE_CASE_ROWS)
    assert_same_rows(
        summary_df.select("doc_id", *METRIC_COLUMNS),
        [(i, *row) for i, row in zip(ids, reference_alignment(texts)[0])],
    )
    assert samples.preserves_extra_columns(summary_df.collect())
    empty = TokenAlignment.of(samples.empty_documents(spark), *files())
    assert (
        empty.summary().collect()
        == empty.groups().collect()
        == empty.pair_counts.collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary(spark):
    tokenizer_json = json.dumps(
        {"model": {"vocab": {"日": 0}}, "added_tokens": []}
    ).encode()
    with pytest.raises(ValueError, match="not byte-level"):
        TokenAlignment.of(samples.empty_documents(spark), tokenizer_json, files()[1])
