"""Tests for detecting spatial outliers: points far from all other points in their group."""

import random

import pytest

from hedgerow.operators.isolation import isolated, strays
from hedgerow.session import create_local_dataframe
from tests.support import assert_same_rows

POINTS = "id long, kind string, x long, y long"
POSITION = ("x", "y")


def brute_force_isolated(rows, radius):
    def is_neighbour(a, b):
        return (
            a is not b
            and a[1] == b[1]
            and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= radius**2
        )

    return [row for row in rows if not any(is_neighbour(row, other) for other in rows)]


@pytest.mark.parametrize("radius", [5, 12.5])
def test_isolated_points_match_brute_force(spark, salting, radius):
    rng = random.Random(0)
    spreads = [3, 40, 120] * 400
    rows = [
        (i, rng.choice("ab"), rng.randint(-s, s), rng.randint(-s, s))
        for i, s in enumerate(spreads)
    ]
    expected = brute_force_isolated(rows, radius)
    assert 30 < len(expected) < 600
    assert_same_rows(
        isolated(create_local_dataframe(spark, rows, POINTS), "kind", POSITION, radius),
        expected,
    )


def test_handles_ties_duplicates_nulls_and_singleton_groups(spark):
    at_radius = [(1, "a", 0, 0), (2, "a", 3, 4)]
    duplicates = [(3, "a", 30, 40)] * 2
    null_rows = [
        (4, None, 500, 500),
        (5, None, 900, 900),
        (6, "b", None, 0),
        (7, "b", 0, None),
    ]
    outlier = (8, "b", 0, 0)
    singleton = (9, "c", 0, 0)
    rows = [
        *at_radius,
        *duplicates,
        *null_rows,
        outlier,
        singleton,
        (10, "b", 29, 40),
        (11, "b", 31, 40),
    ]
    points_df = create_local_dataframe(spark, rows, POINTS)
    assert_same_rows(isolated(points_df, "kind", POSITION, 5), [outlier, singleton])
    assert_same_rows(strays(points_df, "kind", POSITION, 5), [(*outlier, 2, 50.0)])
    with pytest.raises(ValueError, match="positive"):
        isolated(points_df, "kind", POSITION, 0)


def test_million_point_cluster_avoids_all_pairs_comparison(spark):
    cluster_df = spark.range(1_000_000).selectExpr(
        "id", "'a' AS kind", "id % 1000 AS x", "id DIV 1000 AS y"
    )
    at_radius = (-1, "a", 2999, 500)
    outside_radius = (-2, "a", 500, -2001)
    points_df = cluster_df.union(
        create_local_dataframe(spark, [at_radius, outside_radius], POINTS)
    )
    assert_same_rows(isolated(points_df, "kind", POSITION, 2000), [outside_radius])
