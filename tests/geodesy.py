"""Reference grid-to-WGS84 conversion using Redfearn's series and iteration, which the library does not use."""

from math import atan2, cos, degrees, hypot, radians, sin, sqrt, tan

# Each grid lists its ellipsoid and scale factor, its origin, and its Helmert datum transformation
# (translation in metres, rotation in arc seconds, scale in parts per million).
BRITISH_GRID = (
    (6377563.396, 6356256.909, 0.9996012717),
    (radians(-2), radians(49), 400000, -100000),
    ((446.448, -125.157, 542.060), (0.1502, 0.2470, 0.8421), -20.4894),
)
IRISH = (
    (6377340.189, 6356034.447, 1.000035),
    (radians(-8), radians(53.5), 200000, 250000),
    ((482.5, -130.6, 564.6), (-1.042, -0.214, -0.631), 8.15),
)
BAVARIAN_GRID = (
    (6377397.155, 6356078.963, 1.0),
    (radians(12), 0.0, 4500000, 0),
    ((598.1, 73.7, 418.2), (0.202, 0.045, -2.455), 6.7),
)


def grid_to_wkt(grid, metres_per_unit=1.0):
    """Return a grid's WKT definition, as found in a ``.prj`` file, using the given linear unit."""
    (
        (a, b, scale),
        (lon0, lat0, false_easting, false_northing),
        (translation, rotation, ppm),
    ) = grid
    names = (
        "central_meridian",
        "latitude_of_origin",
        "scale_factor",
        "false_easting",
        "false_northing",
    )
    values = (
        degrees(lon0),
        degrees(lat0),
        scale,
        false_easting / metres_per_unit,
        false_northing / metres_per_unit,
    )
    parameters = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in zip(names, values)
    )
    return (
        f'PROJCS["Some grid",GEOGCS["Some",DATUM["Some datum",SPHEROID["Some",{a},{a / (a - b)}],'
        f'TOWGS84{[*translation, *rotation, ppm]}],PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]],'
        f'PROJECTION["Transverse_Mercator"],{parameters}UNIT["some",{metres_per_unit}]]'
    )


def grid_to_degrees(easting, northing, grid=BRITISH_GRID):
    (
        (a, b, scale),
        (lon0, lat0, false_easting, false_northing),
        ((tx, ty, tz), rotation, ppm),
    ) = grid
    e2, n = 1 - (b / a) ** 2, (a - b) / (a + b)

    lat, arc = lat0, 0
    for _ in range(10):
        lat += (northing - false_northing - arc) / (a * scale)
        lat_diff, lat_sum = lat - lat0, lat + lat0
        terms = (
            (1 + n + 5 / 4 * n**2 + 5 / 4 * n**3) * lat_diff,
            -(3 * n + 3 * n**2 + 21 / 8 * n**3) * sin(lat_diff) * cos(lat_sum),
            15 / 8 * (n**2 + n**3) * sin(2 * lat_diff) * cos(2 * lat_sum),
            -35 / 24 * n**3 * sin(3 * lat_diff) * cos(3 * lat_sum),
        )
        arc = b * scale * sum(terms)

    nu = a * scale / sqrt(1 - e2 * sin(lat) ** 2)
    ratio = (1 - e2 * sin(lat) ** 2) / (1 - e2)
    t = tan(lat)
    d = (easting - false_easting) / nu
    lon_series = (
        d - d**3 / 6 * (ratio + 2 * t**2) + d**5 / 120 * (5 + 28 * t**2 + 24 * t**4)
    )
    lon = lon0 + (
        lon_series - d**7 / 5040 * (61 + 662 * t**2 + 1320 * t**4 + 720 * t**6)
    ) / cos(lat)
    lat_series = d**2 / 2 - d**4 / 24 * (5 + 3 * t**2 + (ratio - 1) * (1 - 9 * t**2))
    lat -= t * ratio * (lat_series + d**6 / 720 * (61 + 90 * t**2 + 45 * t**4))

    nu = a / sqrt(1 - e2 * sin(lat) ** 2)
    x = nu * cos(lat) * cos(lon)
    y = nu * cos(lat) * sin(lon)
    z = nu * (1 - e2) * sin(lat)
    (rx, ry, rz), s = (radians(seconds / 3600) for seconds in rotation), 1 + ppm / 1e6
    x, y, z = (
        tx + s * x - rz * y + ry * z,
        ty + rz * x + s * y - rx * z,
        tz - ry * x + rx * y + s * z,
    )

    a, e2 = 6378137.0, 0.00669437999014
    for _ in range(10):
        lat = atan2(z + e2 * a / sqrt(1 - e2 * sin(lat) ** 2) * sin(lat), hypot(x, y))
    return degrees(atan2(y, x)), degrees(lat)
