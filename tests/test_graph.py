import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from hedgerow.operators import graph
from hedgerow.session import create_local_dataframe
from tests.support import assert_same_rows

EDGE_SCHEMA = "code_a string, code_b string"


def build_adjacency(codes, edges):
    neighbours = {code: set() for code in codes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def reference_components(codes, edges):
    """Return (code, smallest code in its component, component size, degree) for each node."""
    neighbours = build_adjacency(codes, edges)
    rows = []
    visited = set()
    for root in sorted(codes):
        component = [] if root in visited else [root]
        visited.add(root)
        for code in component:
            component += neighbours[code] - visited
            visited |= neighbours[code]
        rows += [
            (code, root, len(component), len(neighbours[code])) for code in component
        ]
    return rows


def reference_fill(amounts, edges):
    neighbours = build_adjacency(amounts, edges)
    known = {
        code: (amount, 0) for code, amount in amounts.items() if amount is not None
    }
    for step in range(1, len(amounts)):
        known_neighbours = {
            code: neighbours[code] & known.keys()
            for code in amounts.keys() - known.keys()
        }
        if not any(known_neighbours.values()):
            break
        known |= {
            code: (mean(known[source][0] for source in sources), step)
            for code, sources in known_neighbours.items()
            if sources
        }
    return [(code, *known.get(code, (None, None))) for code in amounts]


@pytest.mark.parametrize(
    "links_per_task", [1000, 5], ids=["in one step", "in several steps"]
)
def test_connected_components_handles_long_chains_and_stars(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    codes = [f"c{i:03d}" for i in range(70)]
    random.Random(8).shuffle(codes)
    edges = [
        *zip(codes[:29], codes[1:30]),
        *((codes[30], leaf) for leaf in codes[31:60]),
        (codes[60], codes[61]),
    ]
    areas_df = create_local_dataframe(
        spark, [(code,) for code in codes], "area_code string"
    )
    result_df = graph.connected_components(
        areas_df,
        create_local_dataframe(spark, edges, EDGE_SCHEMA),
        F.count("*").alias("size"),
    )
    assert_same_rows(
        result_df["area_code", "group_code", "size", "neighbour_count"],
        reference_components(codes, edges),
    )


def test_fill_propagates_from_neighbours_and_leaves_unreachable_nodes_null(spark):
    amounts = {
        "a": 1.0,
        "b": 3.0,
        "c": None,
        "d": None,
        "e": None,
        "f": None,
        "g": 8.0,
        "x": None,
        "y": None,
    }
    edges = ["ab", "ac", "bc", "cd", "de", "ce", "df", "ef", "bg", "xy"]
    amounts_df = create_local_dataframe(
        spark, amounts.items(), "area_code string, amount double"
    )
    result_df = graph.fill_from_neighbours(
        amounts_df, create_local_dataframe(spark, map(tuple, edges), EDGE_SCHEMA)
    )
    assert_same_rows(result_df, reference_fill(amounts, edges))
