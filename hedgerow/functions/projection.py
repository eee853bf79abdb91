"""Transformations between coordinate reference systems (CRS), via WGS 84 longitude and latitude.

The projections are conformal, so each is a function of the isometric latitude; Transverse Mercator
uses the Krueger series. Datum shifts use a seven-parameter Helmert transformation. The formulas are
shared by two backends: Spark SQL expressions for point tables, and NumPy arrays for geometry
vertices. A CRS is specified by EPSG code or WKT definition, as accepted by ``systems.resolve``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from hedgerow.functions import systems
from hedgerow.functions.systems import (
    EPSG_WGS84,
    ETRS_89,
    EPSG_BRITISH_GRID,
    WGS_84,
    Datum,
    Ellipsoid,
    CoordinateSystem,
)

_UNARY_FUNCTIONS = (
    "sin",
    "cos",
    "sinh",
    "cosh",
    "tanh",
    "asin",
    "atanh",
    "sqrt",
    "exp",
    "log",
    "radians",
    "degrees",
)
_ARITY = dict.fromkeys(_UNARY_FUNCTIONS, 1) | {"atan2": 2, "hypot": 2}


class _SqlExpr:
    """SQL expression string that can be composed with Python arithmetic operators."""

    def __init__(self, text: str):
        self.text = text

    def __repr__(self) -> str:
        return self.text

    @staticmethod
    def template(fmt: str) -> Callable[..., _SqlExpr]:
        return lambda *args: _SqlExpr(
            fmt.format(
                *(arg if isinstance(arg, _SqlExpr) else f"{arg!r}D" for arg in args)
            )
        )

    __add__, __radd__ = template("({0} + {1})"), template("({1} + {0})")
    __sub__, __rsub__ = template("({0} - {1})"), template("({1} - {0})")
    __mul__, __rmul__ = template("({0} * {1})"), template("({1} * {0})")
    __truediv__, __rtruediv__ = template("({0} / {1})"), template("({1} / {0})")


# The formulas take their math backend as ``ops``; ``ops.let`` binds a subexpression that is used more than once.
_NUMPY_BACKEND = SimpleNamespace(
    let=lambda value: value, **{name: getattr(np, name) for name in _ARITY}
)
_SQL_FUNCTIONS = {
    name: _SqlExpr.template(f"{name}({', '.join(['{}'] * arity)})")
    for name, arity in _ARITY.items()
}


def _kruger_series(ops, north, east, coefficients):
    north, east = ops.let(north), ops.let(east)
    return (
        ops.let(
            sum(
                (
                    c * ops.sin(k * north) * ops.cosh(k * east)
                    for k, c in coefficients.items()
                ),
                north,
            )
        ),
        ops.let(
            sum(
                (
                    c * ops.cos(k * north) * ops.sinh(k * east)
                    for k, c in coefficients.items()
                ),
                east,
            )
        ),
    )


def _geodetic_to_ecef(ops, longitude, latitude, ellipsoid: Ellipsoid, height=0.0):
    axis_ratio_sq = (ellipsoid.b / ellipsoid.a) ** 2
    sin_lat = ops.let(ops.sin(latitude))
    normal_radius = ops.let(
        ellipsoid.a / ops.sqrt(1 - (1 - axis_ratio_sq) * sin_lat * sin_lat)
    )
    axis_distance = ops.let((normal_radius + height) * ops.cos(latitude))
    return (
        axis_distance * ops.cos(longitude),
        axis_distance * ops.sin(longitude),
        (normal_radius * axis_ratio_sq + height) * sin_lat,
    )


def _ecef_to_geodetic(ops, x, y, z, ellipsoid: Ellipsoid):
    """Convert ECEF to geodetic coordinates with Bowring's formula, which needs no iteration near the surface."""
    a, b = ellipsoid.a, ellipsoid.b
    axis_distance = ops.let(ops.sqrt(x * x + y * y))
    reduced_lat = ops.let(ops.atan2(z * (a / b), axis_distance))
    sine = ops.let(ops.sin(reduced_lat))
    cosine = ops.let(ops.cos(reduced_lat))
    numerator = z + (a * a - b * b) / b * sine * sine * sine
    return ops.atan2(y, x), ops.atan2(
        numerator, axis_distance - (a * a - b * b) / a * cosine * cosine * cosine
    )


def _apply_affine(ops, matrix: np.ndarray, translation: np.ndarray, point):
    x, y, z = map(ops.let, point)
    return [
        ops.let(a * x + b * y + c * z + t)
        for (a, b, c), t in zip(matrix.tolist(), translation.tolist())
    ]


def _helmert_parameters(datum: Datum) -> tuple[np.ndarray, np.ndarray]:
    rx, ry, rz = np.radians(np.array(datum.shift[3:6]) / 3600)
    return (1 + datum.shift[6] / 1e6) * np.array(
        [[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]]
    ), np.array(datum.shift[:3])


def _datum_to_wgs84(ops, longitude, latitude, datum: Datum):
    if datum in (WGS_84, ETRS_89):
        return longitude, latitude
    wgs84_ecef = _apply_affine(
        ops,
        *_helmert_parameters(datum),
        _geodetic_to_ecef(ops, longitude, latitude, datum.ellipsoid),
    )
    return _ecef_to_geodetic(ops, *wgs84_ecef, WGS_84.ellipsoid)


def _wgs84_to_datum(ops, longitude, latitude, datum: Datum):
    if datum in (WGS_84, ETRS_89):
        return longitude, latitude
    (matrix, translation), (a, b) = _helmert_parameters(datum), datum.ellipsoid
    inverse = np.linalg.inv(matrix)

    def to_datum_ecef(height):
        return _apply_affine(
            ops,
            inverse,
            -inverse @ translation,
            _geodetic_to_ecef(ops, longitude, latitude, WGS_84.ellipsoid, height),
        )

    # The input has no height, so a first pass estimates the height that puts the point on the datum's ellipsoid.
    x, y, z = to_datum_ecef(0.0)
    return _ecef_to_geodetic(
        ops,
        *to_datum_ecef(ops.let(a - ops.hypot(ops.hypot(x, y), z * (a / b)))),
        datum.ellipsoid,
    )


class _Geographic:
    """Geographic CRS. ``angles`` converts to longitude and latitude in radians on its datum; ``coordinates`` converts back."""

    def __init__(self, crs: CoordinateSystem):
        self.system = crs

    def angles(self, ops, x, y):
        return ops.radians(x), ops.radians(y)

    def coordinates(self, ops, longitude, latitude):
        return ops.degrees(longitude), ops.degrees(latitude)


class _Mercator(_Geographic):
    """Mercator projection: isometric latitude and longitude, scaled by ``radius``.

    Subclasses implement other projections as conformal mappings of this plane.
    """

    def __init__(self, crs: CoordinateSystem):
        super().__init__(crs)
        self.a, b = crs.datum.ellipsoid
        self.n = n = (
            0.0
            if crs.projection == systems.WEB_MERCATOR
            else (self.a - b) / (self.a + b)
        )
        self.eccentricity = 2 * n**0.5 / (1 + n)
        self.to_latitude = {
            2: 2 * n - 2 * n**2 / 3 - 2 * n**3,
            4: 7 * n**2 / 3 - 8 * n**3 / 5,
            6: 56 * n**3 / 15,
        }
        self.meridian, origin_lat = map(math.radians, crs.origin_degrees)
        self.radius = crs.scale_factor * self._fit(
            *map(math.radians, crs.parallels or crs.origin_degrees[1:])
        )
        self.easting, false_northing = crs.origin_metres
        self.equator = false_northing - self.radius * float(
            self._bend(
                _NUMPY_BACKEND, self._isometric(_NUMPY_BACKEND, origin_lat), 0.0
            )[0]
        )

    def angles(self, ops, x, y):
        x = x * self.system.unit - self.easting
        y = y * self.system.unit - self.equator
        sin_conformal_lat, delta_lon = self._unbend(
            ops, ops.let(y / self.radius), ops.let(x / self.radius)
        )
        conformal_lat = ops.let(ops.asin(sin_conformal_lat))
        latitude = sum(
            (c * ops.sin(k * conformal_lat) for k, c in self.to_latitude.items()),
            conformal_lat,
        )
        return _wrap_angle(ops, delta_lon + self.meridian), latitude

    def coordinates(self, ops, longitude, latitude):
        north, east = self._bend(
            ops,
            self._isometric(ops, latitude),
            _wrap_angle(ops, longitude - self.meridian),
        )
        x = east * self.radius + self.easting
        y = north * self.radius + self.equator
        return x / self.system.unit, y / self.system.unit

    def _isometric(self, ops, latitude):
        sin_lat = ops.let(ops.sin(latitude))
        return ops.let(
            ops.atanh(sin_lat)
            - self.eccentricity * ops.atanh(self.eccentricity * sin_lat)
        )

    def _from_axis(self, latitude: float) -> float:
        return (
            self.a
            * math.cos(latitude)
            / math.sqrt(1 - (self.eccentricity * math.sin(latitude)) ** 2)
        )

    def _fit(self, *parallels: float) -> float:
        """Initialize the projection constants and return the radius that gives true scale."""
        return self._from_axis(parallels[0])

    def _bend(self, ops, isometric_lat, delta_lon):
        return isometric_lat, delta_lon

    def _unbend(self, ops, north, east):
        """Return the sine of the conformal latitude and the longitude offset from the central meridian."""
        return ops.tanh(north), east


class _TransverseMercator(_Mercator):
    def _fit(self, *parallels: float) -> float:
        n = self.n
        self.forward = {
            2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
            4: 13 * n**2 / 48 - 3 * n**3 / 5,
            6: 61 * n**3 / 240,
        }
        self.backward = {
            2: -n / 2 + 2 * n**2 / 3 - 37 * n**3 / 96,
            4: -(n**2) / 48 - n**3 / 15,
            6: -17 * n**3 / 480,
        }
        return self.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def _bend(self, ops, isometric_lat, delta_lon):
        north = ops.atan2(ops.sinh(isometric_lat), ops.cos(delta_lon))
        east = ops.atanh(ops.sin(delta_lon) / ops.cosh(isometric_lat))
        return _kruger_series(ops, north, east, self.forward)

    def _unbend(self, ops, north, east):
        north, east = _kruger_series(ops, north, east, self.backward)
        return ops.sin(north) / ops.cosh(east), ops.atan2(
            ops.sinh(east), ops.cos(north)
        )


class _LambertConformalConic(_Mercator):
    def _fit(self, *parallels: float) -> float:
        lat1, lat2 = parallels[0], parallels[-1]
        isometric_lat1, isometric_lat2 = (
            float(self._isometric(_NUMPY_BACKEND, parallel))
            for parallel in (lat1, lat2)
        )
        log_radius_ratio = math.log(self._from_axis(lat1) / self._from_axis(lat2))
        self.cone = (
            math.sin(lat1)
            if lat1 == lat2
            else log_radius_ratio / (isometric_lat2 - isometric_lat1)
        )
        return self._from_axis(lat1) * math.exp(self.cone * isometric_lat1) / self.cone

    def _bend(self, ops, isometric_lat, delta_lon):
        apex_distance = ops.let(ops.exp(-self.cone * isometric_lat))
        return 0.0 - apex_distance * ops.cos(
            self.cone * delta_lon
        ), apex_distance * ops.sin(self.cone * delta_lon)

    def _unbend(self, ops, north, east):
        return (
            ops.tanh(ops.log(ops.hypot(north, east)) / -self.cone),
            ops.atan2(east, 0.0 - north) / self.cone,
        )


_PROJECTION_CLASSES = {
    None: _Geographic,
    systems.TRANSVERSE: _TransverseMercator,
    systems.CONIC: _LambertConformalConic,
}


def _wrap_angle(ops, angle):
    """Normalize an angle to the range [-pi, pi]."""
    angle = ops.let(angle)
    return ops.let(ops.atan2(ops.sin(angle), ops.cos(angle)))


def _transform_coordinates(ops, x, y, source_crs: int | str, target_crs: int | str):
    source_crs, target_crs = systems.resolve(source_crs), systems.resolve(target_crs)
    if source_crs == target_crs:
        return x, y
    source_proj, target_proj = (
        _PROJECTION_CLASSES.get(crs.projection, _Mercator)(crs)
        for crs in (source_crs, target_crs)
    )
    wgs84_lon_lat = _datum_to_wgs84(
        ops, *map(ops.let, source_proj.angles(ops, x, y)), source_crs.datum
    )
    return target_proj.coordinates(
        ops,
        *map(
            ops.let,
            _wgs84_to_datum(ops, *map(ops.let, wgs84_lon_lat), target_crs.datum),
        ),
    )


def require_supported_crs(*crs_definitions: int | str) -> None:
    """Raise ``UnsupportedCRSError`` if any of the given coordinate systems is unsupported."""
    for crs in crs_definitions:
        systems.resolve(crs)


def transform_arrays(
    x: np.ndarray, y: np.ndarray, source_crs: int | str, target_crs: int | str
) -> tuple[np.ndarray, np.ndarray]:
    """Reproject coordinate arrays; ``x`` is the easting or longitude."""
    return _transform_coordinates(_NUMPY_BACKEND, x, y, source_crs, target_crs)


def transform_points(
    points_df: DataFrame,
    input_cols: tuple[str, str],
    output_cols: tuple[str, str],
    source_crs: int | str = EPSG_BRITISH_GRID,
    target_crs: int | str = EPSG_WGS84,
) -> DataFrame:
    """Reproject the (x, y) coordinates in ``input_cols`` and add the result as ``output_cols``."""
    temp_cols: dict[str, _SqlExpr] = {}

    def bind(expr: _SqlExpr) -> _SqlExpr:
        name = f"_step{len(temp_cols)}"
        temp_cols[name] = expr
        return _SqlExpr(name)

    transformed = _transform_coordinates(
        SimpleNamespace(let=bind, **_SQL_FUNCTIONS),
        *(_SqlExpr(f"double({c})") for c in input_cols),
        source_crs,
        target_crs,
    )
    column_exprs = temp_cols | dict(zip(output_cols, transformed))
    return points_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    ).drop(*temp_cols)
