import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from hedgerow.llm.sharding import KdTreeSharder, document_size
from hedgerow.session import create_local_dataframe
from tests.llm import samples


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # The two grid columns with x < 2 have the same total weight as the other six.
    rows = [
        (8 * x + y, f"{x}{y}" * (11 if x < 2 else 1), x, y)
        for x in range(8)
        for y in range(8)
    ]
    grid_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, x int, y int"
    )
    actual = KdTreeSharder(target_bytes=240).assign(grid_df, ["x", "y"]).collect()
    assert all(row.shard == 2 * (row.x >= 2) + (row.y >= 4) for row in actual)
    assert all(
        shard_rows == sorted(shard_rows)
        for shard_rows in group_by_shard(actual).values()
    )


def split_recursively(points, first_shard, n_shards):
    """Reference k-d tree: map each (weight, x, y) point to its shard. Coordinates range from 0 to 1."""
    if n_shards == 1:
        return dict.fromkeys(points, first_shard)
    axis = max(
        (1, 2),
        key=lambda axis: max(p[axis] for p in points) - min(p[axis] for p in points),
    )
    ordered = sorted(points, key=lambda point: point[axis])
    n_left = n_shards // 2
    prefix_sums = list(accumulate((point[0] for point in ordered), initial=0))
    split = min(
        reversed(range(len(prefix_sums))),
        key=lambda i: abs(n_shards * prefix_sums[i] - n_left * prefix_sums[-1]),
    )
    return split_recursively(ordered[:split], first_shard, n_left) | split_recursively(
        ordered[split:], first_shard + n_left, n_shards - n_left
    )


def test_shards_match_reference_kd_tree_and_colocate_duplicates(spark):
    rng = random.Random(1)
    xs, ys = ([0, 10_000, *rng.sample(range(1, 10_000), 298)] for _ in "xy")
    rows = [
        (i, f"{i} " + "a" * rng.randrange(200), x, y)
        for i, (x, y) in enumerate(zip(xs, ys))
    ]
    duplicates = [
        (1000 + i, text, x + 1, rng.randrange(10_000)) for i, text, x, _ in rows[2:60]
    ]
    points = {
        text: ((len(text) + 8) * (1 + (2 <= i < 60)), x / 10_000, y / 10_000)
        for i, text, x, y in rows
    }
    expected = split_recursively(list(points.values()), 0, 6)
    df = create_local_dataframe(
        spark, rows + duplicates, "doc_id long, text string, x int, y int"
    )
    actual = (
        KdTreeSharder(6, tolerance=0, group_tolerance=0.1)
        .assign(df, ["x", "y"])
        .collect()
    )
    assert len(actual) == 358 and all(
        row.shard == expected[points[row.text]] for row in actual
    )


def test_splits_skewed_source_and_duplicate_group_across_shards(spark):
    rng = random.Random(0)
    texts = [
        ("é" * rng.randrange(100) + str(i), rng.choice(["hot", f"s{i % 9}", None]))
        for i in range(4000)
    ]
    rows = [(i, *row) for i, row in enumerate(texts + [("copy " * 30, "hot")] * 2000)]
    df = create_local_dataframe(spark, rows, "doc_id long, text string, source string")
    actual = KdTreeSharder(7).assign(df, ["source", document_size()]).collect()
    assert sorted((row.doc_id, row.size) for row in actual) == [
        (i, len(text.encode()) + 8) for i, text, _ in rows
    ]
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(actual).items()
    }
    assert sizes == pytest.approx(
        dict.fromkeys(range(7), sum(sizes.values()) / 7), rel=0.006
    )


def test_handles_edge_case_rows_and_more_shards_than_documents(spark):
    actual = (
        KdTreeSharder(14)
        .assign(samples.edge_case_documents(spark), ["lang", "n_chars"])
        .collect()
    )
    expected = [
        (i, len((text or "").encode()) + 8) for i, text in samples.EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(expected)
    assert set(group_by_shard(actual)) <= set(range(14))
    assert all(row.key == "key" and row.doc == "doc" for row in actual)
