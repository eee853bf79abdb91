"""Tests for coordinate reference systems parsed from their definitions."""

import math
import random

import numpy as np
import pytest

from hedgerow.functions import systems
from hedgerow.functions.projection import transform_arrays, transform_points
from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID, EPSG_IRISH_GRID
from hedgerow.session import create_local_dataframe
from tests.geodesy import (
    BAVARIAN_GRID,
    BRITISH_GRID,
    IRISH,
    grid_to_wkt,
    grid_to_degrees,
)

UTM_30_ON_ED_50 = (
    (6378388.0, 6378388 * 296 / 297, 0.9996),
    (math.radians(-3), 0.0, 500000, 0),
    ((-87, -98, -121), (0, 0, 0), 0),
)


def geographic_wkt(datum="WGS_1984", spheroid="6378137,298.257223563", shift=""):
    unit = 'UNIT["Degree",0.0174532925199433,AUTHORITY["EPSG","9122"]]'
    return f'GEOGCS["Any",DATUM["{datum}",SPHEROID["Any",{spheroid}]{shift}],PRIMEM["Greenwich",0.0],{unit}]'


def projected_wkt(method, base=geographic_wkt(), name="Any", unit=1.0, **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["{name}",{base},PROJECTION["{method}"],{parameters_wkt}UNIT["Any",{unit}]]'


def random_grid(seed):
    """Return a random Transverse Mercator grid anywhere on the globe and its unit length in metres."""
    rng = random.Random(seed)
    a = rng.uniform(6_377_000, 6_378_500)
    uniform = rng.uniform
    origin = (
        math.radians(uniform(-170, 170)),
        math.radians(uniform(-60, 60)),
        uniform(0, 1e6),
        uniform(-1e6, 1e7),
    )
    shift = (
        [uniform(-600, 600) for _ in "xyz"],
        [uniform(-3, 3) for _ in "xyz"],
        uniform(-20, 20),
    )
    return (
        (a, a - a / uniform(293, 301), uniform(0.999, 1.0001)),
        origin,
        shift,
    ), rng.choice([1.0, 0.3048])


@pytest.mark.parametrize("seed", range(40))
def test_transverse_mercator_with_datum_shift_matches_reference_implementation(seed):
    grid, unit = random_grid(seed)
    metres = np.reshape(grid[1][2:], (2, 1)) + np.random.default_rng(seed).uniform(
        -200_000, 200_000, (2, 20)
    )
    actual = transform_arrays(*metres / unit, grid_to_wkt(grid, unit), EPSG_WGS84)
    assert np.transpose(actual) == pytest.approx(
        np.array([grid_to_degrees(*p, grid) for p in metres.T]), abs=1e-7
    )
    round_trip = transform_arrays(*actual, EPSG_WGS84, grid_to_wkt(grid, unit))
    assert np.array(round_trip) * unit == pytest.approx(metres, abs=0.005)


# Worked examples from the EPSG guidance note on coordinate conversions, each on the projection's own datum.
CLARKE = geographic_wkt("NAD27", "6378206.4,294.9787", ",TOWGS84[-8,160,176]")
BESSEL = geographic_wkt(
    "Makassar", "6377397.155,299.1528128", ",TOWGS84[-587.8,519.75,145.76]"
)
TEXAS = {
    "standard_parallel_1": 28 + 23 / 60,
    "standard_parallel_2": 30 + 17 / 60,
    "latitude_of_origin": 27 + 50 / 60,
}
TEXAS |= {"central_meridian": -99, "false_easting": 2_000_000}
JAMAICA = {
    "latitude_of_origin": 18,
    "central_meridian": -77,
    "false_easting": 250_000,
    "false_northing": 150_000,
}
MAKASSAR = {
    "central_meridian": 110,
    "scale_factor": 0.997,
    "false_easting": 3_900_000,
    "false_northing": 900_000,
}
EXAMPLES = [
    (
        projected_wkt("Lambert_Conformal_Conic_2SP", CLARKE, unit=1200 / 3937, **TEXAS),
        CLARKE,
        (-96, 28.5),
        (2_963_503.91, 254_759.80),
    ),
    (
        projected_wkt("Lambert_Conformal_Conic_1SP", CLARKE, **JAMAICA),
        CLARKE,
        (-76 - 56 / 60 - 37.26 / 3600, 17 + 55 / 60 + 55.80 / 3600),
        (255_966.58, 142_493.51),
    ),
    (
        projected_wkt("Mercator_1SP", BESSEL, **MAKASSAR),
        BESSEL,
        (120, -3),
        (5_009_726.58, 569_150.82),
    ),
    (
        3857,
        EPSG_WGS84,
        (-100 - 20 / 60, 24 + 22 / 60 + 54.433 / 3600),
        (-11_169_055.58, 2_800_000.00),
    ),
]


@pytest.mark.parametrize(
    "grid, base, angles, position",
    EXAMPLES,
    ids=["cone", "tangent cone", "Mercator", "web"],
)
def test_other_projections_match_epsg_examples_in_numpy_and_spark(
    spark, grid, base, angles, position
):
    forward_and_inverse = (angles, base, grid, position, 0.02), (
        position,
        grid,
        base,
        angles,
        2e-7,
    )
    for coords, source, target, expected, tolerance in forward_and_inverse:
        assert transform_arrays(
            *np.array(coords, float), source, target
        ) == pytest.approx(expected, abs=tolerance)
        points_df = create_local_dataframe(
            spark, [coords, (None, 1.0)], "x double, y double"
        )
        rows = transform_points(
            points_df, ("x", "y"), ("u", "v"), source, target
        ).collect()
        assert (
            rows[0][2:] == pytest.approx(expected, abs=tolerance) and rows[1].u is None
        )


@pytest.mark.parametrize(
    "code, definition",
    [
        (EPSG_WGS84, geographic_wkt()),
        (EPSG_WGS84, geographic_wkt("Unnamed")),
        (4258, geographic_wkt("D_ETRS_1989", "6378137,298.257222101")),
        (
            4258,
            geographic_wkt(
                "Unnamed", "6378137,298.257222101", ",TOWGS84[0,0,0,0,0,0,0]"
            ),
        ),
        (
            3857,
            projected_wkt(
                "Mercator_Auxiliary_Sphere",
                Standard_Parallel_1=0,
                Auxiliary_Sphere_Type=0,
            ),
        ),
        (
            3857,
            projected_wkt(
                "Mercator_1SP", name="WGS 84 / Pseudo-Mercator", scale_factor=1
            ),
        ),
        (
            32630,
            projected_wkt(
                "Transverse_Mercator",
                central_meridian=-3,
                scale_factor=0.9996,
                false_easting=500_000,
            ),
        ),
        (23030, grid_to_wkt(UTM_30_ON_ED_50)),
        (
            EPSG_BRITISH_GRID,
            grid_to_wkt(BRITISH_GRID)
            .replace("0.1502", "0.15")
            .replace("20.4894", "20.489"),
        ),
        (
            EPSG_IRISH_GRID,
            f'COMPD_CS["With heights",{grid_to_wkt(IRISH)},VERT_CS["Any",UNIT["foot",0.3048]]]',
        ),
        (None, grid_to_wkt(BAVARIAN_GRID)),
        (None, grid_to_wkt(BRITISH_GRID).replace("446.448", "375")),
        (None, projected_wkt("Mercator_1SP")),
    ],
    ids=lambda value: str(value)[:6],
)
def test_identify_returns_epsg_code_only_for_matching_definition(code, definition):
    assert systems.is_usable(definition) and systems.identify(definition) == code


@pytest.mark.parametrize(
    "definition",
    [
        geographic_wkt("Tokyo", "6377397.155,299.1528128"),
        geographic_wkt("North_American_1983", "6378137,298.257222101"),
        geographic_wkt("WGS_1984", "6378388,297"),
        geographic_wkt(shift=",TOWGS84[1,2]"),
        geographic_wkt().replace("0.0174532925199433", "0.015707963267949"),
        geographic_wkt().replace("GEOGCS", "GEOCCS"),
        projected_wkt("Albers_Conic_Equal_Area"),
        projected_wkt("Transverse_Mercator", azimuth=12),
        projected_wkt("Transverse_Mercator", scale_factor=0),
        projected_wkt("Lambert_Conformal_Conic"),
        projected_wkt("Transverse_Mercator")[:-1] + ',AXIS["Westing",WEST]]',
        'LOCAL_CS["Site"]',
        "EPSG:3035",
        "",
    ],
    ids=lambda value: value[:6],
)
def test_rejects_unsupported_datum_projection_or_parameter(definition):
    assert not systems.is_usable(definition)
    with pytest.raises(systems.UnsupportedCRSError, match="unknown coordinate system"):
        transform_arrays(np.zeros(1), np.zeros(1), definition, EPSG_BRITISH_GRID)
