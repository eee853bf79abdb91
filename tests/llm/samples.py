"""Synthetic test documents, and reference implementations to check the operators against."""

import os
import random
import re
from itertools import combinations
from pathlib import Path

from hedgerow.session import create_local_dataframe

# Column names that the operators use internally, which may collide with input columns.
CLASHING_COLUMNS = (
    "doc",
    "id",
    "size",
    "start",
    "rank",
    "key",
    "count",
    "digest",
    "words",
    "a.b",
)
EDGE_CASE_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
)


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvwyzéü", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count)) + "."


def replace_random_words(words, seed, count):
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), count),
        random_words(-seed - 1, count),
    ):
        words[index] = word
    return words


def documents(spark, texts, num_partitions=3):
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(num_partitions)


COPIED = random_text(1, 60)
LONG = random_text(2, 60_000)
EDGE_CASE_ROWS = [
    (-5, random_text(3, 40)),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, COPIED),
    (4, COPIED),
    (5, random_text(4, 40)),
    (5, random_text(5, 40)),
    (6, LONG),
    (None, COPIED),
    (None, random_text(6, 40)),
    (None, None),
]


def edge_case_documents(spark):
    """Return documents with nulls in every standard column, blank and long texts, duplicate rows and IDs, and extra columns."""
    return create_local_dataframe(
        spark,
        [(*row, None, None, None, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS],
        EDGE_CASE_SCHEMA,
    )


def empty_documents(spark):
    return create_local_dataframe(spark, [], EDGE_CASE_SCHEMA)


def preserves_extra_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens, width):
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def reference_similarity_components(sets, threshold_percent=80):
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return list(reference_components(range(len(sets)), edges).values())
