"""Coordinate reference systems (CRS), resolved from a known EPSG code or a complete well-known text (WKT) definition."""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

EPSG_BRITISH_GRID = 27700
EPSG_IRISH_GRID = 29903
EPSG_WGS84 = 4326

TRANSVERSE = "Transverse Mercator"
MERCATOR = "Mercator"
WEB_MERCATOR = "Web Mercator"
CONIC = "Lambert Conformal Conic"


class UnsupportedCRSError(ValueError):
    """Raised when a CRS is unknown or unsupported."""


class Ellipsoid(NamedTuple):
    a: float
    b: float

    @classmethod
    def flattened(cls, a: float, inverse_flattening: float) -> Ellipsoid:
        """Create an ellipsoid from its semi-major axis and inverse flattening, where 0 denotes a sphere."""
        return cls(a, a - a / inverse_flattening if inverse_flattening else a)


class Datum(NamedTuple):
    ellipsoid: Ellipsoid
    shift: tuple[float, ...] = (0.0,) * 7
    """Position-vector Helmert parameters to EPSG:4326: three translations (m), three rotations (arcsec) and scale (ppm)."""


class CoordinateSystem(NamedTuple):
    """A geographic CRS in degrees if ``projection`` is None, otherwise a projected CRS with ``unit`` metres per unit."""

    name: str
    datum: Datum
    projection: str | None = None
    origin_degrees: tuple[float, float] = (0.0, 0.0)
    origin_metres: tuple[float, float] = (0.0, 0.0)
    scale_factor: float = 1.0
    parallels: tuple[float, ...] = ()
    unit: float = 1.0

    def _grid(self) -> list[float]:
        return [
            *self.origin_degrees,
            *self.origin_metres,
            self.scale_factor,
            sum(self.parallels),
            self.unit,
        ]

    def is_laid_out_like(self, other: CoordinateSystem) -> bool:
        """Check whether two systems are equivalent, ignoring their names and datum shifts."""
        same_grid = self.projection == other.projection and np.allclose(
            self._grid(), other._grid(), rtol=1e-8
        )
        return same_grid and _is_same_ellipsoid(self.datum, other.datum)


# Published definitions of the datums and coordinate systems commonly used for British and Irish data.
WGS_84 = Datum(Ellipsoid.flattened(6378137.0, 298.257223563))
ETRS_89 = Datum(Ellipsoid.flattened(6378137.0, 298.257222101))
OSGB_36 = Datum(
    Ellipsoid(6377563.396, 6356256.909),
    (446.448, -125.157, 542.060, 0.1502, 0.2470, 0.8421, -20.4894),
)
TM_75 = Datum(
    Ellipsoid(6377340.189, 6356034.447),
    (482.5, -130.6, 564.6, -1.042, -0.214, -0.631, 8.15),
)
ED_50 = Datum(
    Ellipsoid.flattened(6378388.0, 297.0), (-87.0, -98.0, -121.0, 0.0, 0.0, 0.0, 0.0)
)
CRS_BY_EPSG = {
    EPSG_WGS84: CoordinateSystem("WGS 84", WGS_84),
    4258: CoordinateSystem("ETRS89", ETRS_89),
    EPSG_BRITISH_GRID: CoordinateSystem(
        "OSGB36 / British National Grid",
        OSGB_36,
        TRANSVERSE,
        (-2.0, 49.0),
        (400e3, -100e3),
        0.9996012717,
    ),
    EPSG_IRISH_GRID: CoordinateSystem(
        "TM75 / Irish Grid", TM_75, TRANSVERSE, (-8.0, 53.5), (200e3, 250e3), 1.000035
    ),
    2157: CoordinateSystem(
        "IRENET95 / Irish Transverse Mercator",
        ETRS_89,
        TRANSVERSE,
        (-8.0, 53.5),
        (600e3, 750e3),
        0.99982,
    ),
    3857: CoordinateSystem("WGS 84 / Pseudo-Mercator", WGS_84, WEB_MERCATOR),
} | {
    base_code
    + zone: CoordinateSystem(
        f"{name} / UTM zone {zone}{hemisphere}",
        datum,
        TRANSVERSE,
        (6.0 * zone - 183, 0.0),
        origin,
        0.9996,
    )
    for name, datum, base_code, zones, hemisphere, origin in (
        ("WGS 84", WGS_84, 32600, range(1, 61), "N", (500e3, 0.0)),
        ("WGS 84", WGS_84, 32700, range(1, 61), "S", (500e3, 10_000e3)),
        ("ETRS89", ETRS_89, 25800, range(28, 38), "N", (500e3, 0.0)),
        ("ED50", ED_50, 23000, range(28, 39), "N", (500e3, 0.0)),
    )
    for zone in zones
}
# Each of these grids is used with a single datum, so the datum can be inferred from the projection parameters.
_NATIONAL_GRIDS = (EPSG_BRITISH_GRID, EPSG_IRISH_GRID, 2157)

# WKT names for datums, projections and parameters, lowercased and stripped of punctuation.
_DATUM_NAME_PATTERNS = {
    WGS_84: "wgs(19)?84|worldgeodeticsystem1984",
    ETRS_89: "etrs(19)?89|europeanterrestrialreferencesystem1989|irenet95",
    OSGB_36: "osgb(19)?36|ordnancesurveyofgreatbritain1936",
    TM_75: "tm[67]5|geodeticdatumof1965",
    ED_50: "ed50|european(datum)?1950",
}
_PROJECTION_NAME_PATTERNS = {
    TRANSVERSE: "transversemercator|gausskruger",
    MERCATOR: "mercator([12]sp)?",
    WEB_MERCATOR: "mercatorauxiliarysphere|popularvisualisationpseudomercator",
    CONIC: "lambertconformalconic([12]sp)?",
}
_ORIGIN_PARAMETERS = (
    "centralmeridian",
    "latitudeoforigin",
    "falseeasting",
    "falsenorthing",
)
_PARALLEL_PARAMETERS = ("standardparallel1", "standardparallel2")

_WKT_ELEMENT_RE = re.compile(
    r'(\w+)\s*\[\s*(?:"([^"]*)")?((?:\s*,?\s*[-+.0-9][-+.0-9e]*)*)'
)


@functools.lru_cache(maxsize=1024)
def resolve(declared: int | str) -> CoordinateSystem:
    """Resolve a CRS from an EPSG code (a number or a string like ``EPSG:27700``) or WKT, as in a ``.prj`` file.

    The WKT projection, ellipsoid, units and ``TOWGS84`` shift are used as given. Without a shift, the datum
    must be recognized by name or inferred from a national grid. Anything else raises ``UnsupportedCRSError``.
    """
    epsg_match = re.fullmatch(r"(?:EPSG:)?(-?[0-9]+)", str(declared))
    try:
        return (
            CRS_BY_EPSG[int(epsg_match[1])]
            if epsg_match
            else _parse_wkt(declared.lower())
        )
    except (LookupError, ValueError, StopIteration) as error:
        raise UnsupportedCRSError(
            f"unknown coordinate system {f'EPSG:{epsg_match[1]}' if epsg_match else declared}"
        ) from error


def is_usable(declared: int | str) -> bool:
    try:
        return bool(resolve(declared))
    except UnsupportedCRSError:
        return False


@functools.lru_cache(maxsize=1024)
def identify(declared: str) -> int | None:
    """Return the EPSG code of the known CRS whose parameters match a definition, ignoring its name, or None."""
    if not is_usable(declared):
        return None
    return next(
        (
            code
            for code, known_crs in CRS_BY_EPSG.items()
            if known_crs[1:] == resolve(declared)[1:]
        ),
        None,
    )


def _parse_wkt(wkt: str) -> CoordinateSystem:
    elements = defaultdict(list)
    for keyword, name, numbers in _WKT_ELEMENT_RE.findall(wkt):
        elements[keyword].append(
            (
                re.sub("[^a-z0-9]", "", name),
                *map(float, numbers.replace(",", " ").split()),
            )
        )
    is_projected = {"geogcs": False, "projcs": True}[
        next(keyword for keyword in elements if keyword != "compd_cs")
    ]
    (_, a, inverse_flattening), (_, prime_meridian), (_, radians_per_unit) = (
        elements[k][0] for k in ("spheroid", "primem", "unit")
    )
    degrees_per_unit = round(math.degrees(radians_per_unit), 9)
    metres_per_unit = elements["unit"][1][1] if is_projected else 1.0

    params = dict(elements["parameter"])
    longitude, latitude, false_easting, false_northing = (
        params.pop(name, 0.0) for name in _ORIGIN_PARAMETERS
    )
    crs = CoordinateSystem(
        elements["projcs" if is_projected else "geogcs"][0][0],
        Datum(Ellipsoid.flattened(a, inverse_flattening)),
        (
            _match_name(_PROJECTION_NAME_PATTERNS, elements["projection"][0][0])
            if is_projected
            else None
        ),
        (prime_meridian + longitude * degrees_per_unit, latitude * degrees_per_unit),
        (false_easting * metres_per_unit, false_northing * metres_per_unit),
        params.pop("scalefactor", 1.0),
        tuple(
            params.pop(name) * degrees_per_unit
            for name in _PARALLEL_PARAMETERS
            if name in params
        ),
        metres_per_unit,
    )
    if crs.projection == MERCATOR and re.search(r"pseudo.mercator|\+b=6378137\b", wkt):
        crs = crs._replace(projection=WEB_MERCATOR)

    # Reject any other WKT settings: they would affect the coordinates in ways that are not implemented.
    if any(params.values()) or re.search(r",\s*(west|south)\s*\]", wkt):
        raise ValueError("unsupported parameters or axes")
    if not is_projected and (
        degrees_per_unit != 1 or prime_meridian or elements["projection"]
    ):
        raise ValueError("angles are not in degrees from Greenwich")
    if min(a, metres_per_unit, crs.scale_factor) <= 0 or (
        crs.projection,
        sum(crs.parallels or [latitude]),
    ) == (CONIC, 0):
        raise ValueError("impossible parameters")
    return _resolve_datum(
        crs, elements["datum"][0][0], [shift[1:] for shift in elements["towgs84"]]
    )


def _resolve_datum(
    crs: CoordinateSystem, datum_name: str, shifts: list[tuple[float, ...]]
) -> CoordinateSystem:
    """Set the datum from an explicit shift or the datum name. Return a known CRS if one matches up to rounding."""
    candidates = {
        code: known_crs
        for code, known_crs in CRS_BY_EPSG.items()
        if known_crs.is_laid_out_like(crs)
    }
    if shifts:
        datum = crs.datum._replace(
            shift=shifts[0] + {3: (0.0,) * 4, 7: ()}[len(shifts[0])]
        )
    else:
        named_datums = (
            datum
            for datum, pattern in _DATUM_NAME_PATTERNS.items()
            if re.fullmatch(f"d?({pattern})", datum_name)
        )
        national_datums = (
            candidates[code].datum for code in _NATIONAL_GRIDS if code in candidates
        )
        wgs84_fallback = [WGS_84] * math.isclose(
            crs.datum.ellipsoid.b, WGS_84.ellipsoid.b, rel_tol=1e-12
        )
        datum = next(
            datum
            for datum in (*named_datums, *national_datums, *wgs84_fallback)
            if _is_same_ellipsoid(datum, crs.datum)
        )
    matches = (
        known_crs
        for known_crs in candidates.values()
        if np.allclose(known_crs.datum.shift, datum.shift, rtol=0, atol=1e-3)
    )
    custom_crs = crs._replace(datum=datum)
    return min(
        matches,
        key=lambda known_crs: abs(known_crs.datum.ellipsoid.b - datum.ellipsoid.b),
        default=custom_crs,
    )


def _match_name(patterns: dict[str, str], name: str) -> str:
    return next(
        canonical_name
        for canonical_name, pattern in patterns.items()
        if re.fullmatch(pattern, name)
    )


def _is_same_ellipsoid(first: Datum, second: Datum) -> bool:
    return math.dist(first.ellipsoid, second.ellipsoid) < 0.01
