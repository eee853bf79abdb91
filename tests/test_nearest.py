"""Tests for nearest-site search and Voronoi cells, checked against a brute-force reference."""

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hedgerow.functions.projection import transform_arrays
from hedgerow.functions.systems import EPSG_BRITISH_GRID
from hedgerow.operators import reshape
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.locate import locate
from hedgerow.plans import lookups
from tests.geodesy import BAVARIAN_GRID, IRISH, grid_to_wkt
from tests.support import assert_same_rows, to_tuples


def make_skewed_sites(rng):
    """Generate a lattice with many distance ties, a dense cluster, collinear and cocircular sites, and outliers."""
    positions = [
        *product(range(0, 100, 10), repeat=2),
        *((n, 300) for n in range(-50, 200, 2)),
    ]
    positions += [(400 + rng.randrange(30), rng.randrange(30)) for _ in range(500)]
    positions += [
        (x - 200, y - 200)
        for x, y in product(range(-65, 66), repeat=2)
        if x * x + y * y == 65**2
    ]
    return [
        (*position, f"s{rng.randrange(10**6)}")
        for position in [*positions, (10**6, -(10**6)), (-9000, 7)]
    ]


def test_reverse_geocode_uses_declared_crs_of_each_input_file(
    spark, tiny, tmp_path, out
):
    tiny.defined("nearest_postcodes"), tiny.defined("smallest_codes")
    expected = tiny.database.sql("""
        SELECT n.*, parl25 FROM nearest_postcodes AS n LEFT JOIN smallest_codes USING (eastings, northings)
    """).fetchall()
    crs_by_file = {
        "a": grid_to_wkt(IRISH),
        "b": grid_to_wkt(BAVARIAN_GRID, 0.3048),
        "c": "EPSG:3857",
        "d": "EPSG:3857",
    }
    for i, (name, crs) in enumerate(
        [*crs_by_file.items(), ("site", EPSG_BRITISH_GRID), ("bare", EPSG_BRITISH_GRID)]
    ):
        x, y = transform_arrays(
            *np.array([row[:2] for row in expected[i::4]], float).T,
            EPSG_BRITISH_GRID,
            crs,
        )
        pq.write_table(
            pa.table({"label": [name] * len(x), "x": x, "y": y}),
            tmp_path / f"{name}.parquet",
        )
    pq.write_table(
        pa.table({"label": ["nowhere"] * 2, "x": [None, 1e300], "y": [1.0, 1.0]}),
        tmp_path / "e.parquet",
    )
    for name, crs in (
        crs_by_file | {"e": grid_to_wkt(IRISH), "site": 'PROJCS["Site"]'}
    ).items():
        (tmp_path / f"{name}.prj").write_text(crs)

    actual = lookups.reverse_geocode(spark, tiny.folder, str(tmp_path), out).collect()
    assert_same_rows([row[4:] for row in actual], [*expected, *[(None,) * 5] * 2])
    assert {row.label: row.epsg for row in actual} == {
        "a": 29903,
        "b": None,
        "c": 3857,
        "d": 3857,
        "nowhere": 29903,
    }
    assert sorted(
        pq.read_table(f"{out}/unplaced_deliveries.parquet")["delivery"].to_pylist()
    ) == ["bare", "site"]


def exact_voronoi_cell(site, other_sites, ring):
    """Clip a bounding ring to the points that are at least as close to `site` as to any other site."""
    for other in other_sites:
        margins = [
            sum((o - c) ** 2 - (s - c) ** 2 for c, s, o in zip(vertex, site, other))
            for vertex in ring
        ]
        clipped = []
        for (p, q), (margin_p, margin_q) in zip(pairwise(ring), pairwise(margins)):
            clipped += [p] * (margin_p >= 0)
            if margin_p * margin_q < 0:
                clipped.append(
                    tuple(
                        a + (b - a) * Fraction(margin_p) / (margin_p - margin_q)
                        for a, b in zip(p, q)
                    )
                )
        ring = clipped + clipped[:1]
    return ring


LAYOUTS = {
    "scattered": lambda rng: [
        (rng.randint(-4, 20), rng.randint(-4, 20)) for _ in range(14)
    ],
    "lattice": lambda rng: list(product(range(2, 16, 4), repeat=2)),
    "in a line": lambda rng: [(x, 40) for x in (0, 1, 7, 8, 15, 500)],
    "alone": lambda rng: [(-70, 3)],
}
