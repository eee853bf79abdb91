"""Brute-force reference geometry in exact rational arithmetic, sharing no code with the library.

A shape is a list of polygons, a polygon a list of closed rings, a ring a list of (x, y).
"""

import math
import struct
from fractions import Fraction
from itertools import combinations, pairwise

EPSILON = Fraction(1, 10**24)


def ring(*points):
    return [*points, points[0]]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def to_wkb(shape, byte_order="<"):
    def pack_header(geometry_type, count):
        return struct.pack(byte_order + "BII", byte_order == "<", geometry_type, count)

    def pack_polygon(rings):
        packed = (
            struct.pack(
                f"{byte_order}I{2 * len(r)}d",
                len(r),
                *(c for point in r for c in point),
            )
            for r in rings
        )
        return pack_header(3, len(rings)) + b"".join(packed)

    if shape is None:
        return None
    return (
        pack_polygon(shape[0])
        if len(shape) == 1
        else pack_header(6, len(shape)) + b"".join(map(pack_polygon, shape))
    )


def from_wkb(wkb):
    offset = 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, wkb, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_geometry():
        byte_order = "<" if unpack("B")[0] else ">"
        geometry_type, count = unpack(byte_order + "II")
        if geometry_type == 6:
            return [read_geometry()[0] for _ in range(count)]
        rings = [
            unpack(f"{byte_order}{2 * unpack(byte_order + 'I')[0]}d")
            for _ in range(count)
        ]
        rings = [[int(c) if c.is_integer() else c for c in coords] for coords in rings]
        return [[list(zip(coords[0::2], coords[1::2])) for coords in rings]]

    return [] if wkb is None else read_geometry()


def vertices(shape):
    return [point for polygon in shape for points in polygon for point in points]


def edges(shape):
    return [
        (a, b)
        for polygon in shape
        for points in polygon
        for a, b in pairwise(points)
        if a != b
    ]


def bounding_box(shape):
    xs, ys = zip(*vertices(shape)) if vertices(shape) else ([None], [None])
    return min(xs), min(ys), max(xs), max(ys)


def bounding_boxes_intersect(a, b, margin=0):
    return (
        a[0] - margin <= b[2]
        and b[0] - margin <= a[2]
        and a[1] - margin <= b[3]
        and b[1] - margin <= a[3]
    )


def cross_product(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def signed_area(points):
    return (
        Fraction(sum(cross_product(points[0], a, b) for a, b in pairwise(points))) / 2
    )


def is_on_edge(p, a, b):
    return min(a, b) <= p <= max(a, b) and cross_product(a, b, p) == 0


def edges_cross(a, b, c, d):
    return (
        cross_product(a, b, c) * cross_product(a, b, d) < 0
        and cross_product(c, d, a) * cross_product(c, d, b) < 0
    )


def touch_points(first, second):
    (a, b), (c, d) = first, second
    if max(a[0], b[0]) < min(c[0], d[0]) or max(c[0], d[0]) < min(a[0], b[0]):
        return set()
    if edges_cross(a, b, c, d):
        t = Fraction(cross_product(c, d, a)) / Fraction(
            cross_product(c, d, a) - cross_product(c, d, b)
        )
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    return {p for p in first if is_on_edge(p, c, d)} | {
        p for p in second if is_on_edge(p, a, b)
    }


def covers(shape, p):
    """Return whether a point is in the shape's interior. The point must not lie on an edge."""
    # Skip edges that are clearly above or below the point to avoid slow rational arithmetic.
    y_min = float(p[1]) - 1e-3
    y_max = float(p[1]) + 1e-3

    def ring_covers(points):
        winding = sum(
            (1 if b[1] > a[1] else -1)
            for a, b in pairwise(points)
            if (float(a[1]) > y_min or float(b[1]) > y_min)
            and (float(a[1]) < y_max or float(b[1]) < y_max)
            if (a[1] <= p[1]) != (b[1] <= p[1])
            and cross_product(a, b, p) * (b[1] - a[1]) > 0
        )
        return winding != 0 and winding * signed_area(points) > 0

    return any(
        rings and ring_covers(rings[0]) and not any(map(ring_covers, rings[1:]))
        for rings in shape
    )


def sector_coverage(shape, p):
    """Return, for each sector between the edges through a point, whether it is inside the shape."""
    rays = {
        (q[0] - p[0], q[1] - p[1])
        for edge in edges(shape)
        if is_on_edge(p, *edge)
        for q in edge
        if q != p
    }
    probes = [
        (p[0] + EPSILON * (dx - EPSILON * dy), p[1] + EPSILON * (dy + EPSILON * dx))
        for dx, dy in rays
    ]
    return [covers(shape, probe) for probe in probes or [p]]


def inside(shape, p):
    return all(sector_coverage(shape, p))


def intersects(first, second, outlines=None):
    """Return whether two shapes share a point, boundaries included. Precomputed ``outlines`` may be passed in."""
    first_outline, second_outline = outlines or (outline(first), outline(second))
    return (
        any(touch_points(e, f) for e in first_outline for f in second_outline)
        or any(
            any(sector_coverage(second, a))
            for a, _ in first_outline
            if bounding_boxes_intersect(bounding_box(second), a * 2)
        )
        or any(
            any(sector_coverage(first, a))
            for a, _ in second_outline
            if bounding_boxes_intersect(bounding_box(first), a * 2)
        )
    )


def outline(shape):
    """Return the boundary: the edge segments that have the shape's interior on exactly one side."""
    segments, all_edges = set(), edges(shape)
    for edge in all_edges:
        segments.update(
            pairwise(
                sorted(set().union(*(touch_points(edge, other) for other in all_edges)))
            )
        )

    def covers_side(a, b, offset):
        midpoint = Fraction(a[0] + b[0]) / 2, Fraction(a[1] + b[1]) / 2
        return covers(
            shape,
            (
                midpoint[0] - offset * (b[1] - a[1]),
                midpoint[1] + offset * (b[0] - a[0]),
            ),
        )

    return [
        (a, b)
        for a, b in segments
        if covers_side(a, b, EPSILON) != covers_side(a, b, -EPSILON)
    ]


def length(segments):
    return sum(math.hypot(b[0] - a[0], b[1] - a[1]) for a, b in segments)


def shared_length(first_outline, second_outline):
    intersections = (touch_points(e, f) for e in first_outline for f in second_outline)
    return length(sorted(points) for points in intersections if len(points) == 2)


def distance_to_edge(p, a, b):
    dx, dy, px, py = (
        float(v) for v in (b[0] - a[0], b[1] - a[1], p[0] - a[0], p[1] - a[1])
    )
    t = min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if a != b else 0
    return math.hypot(px - t * dx, py - t * dy)


def height(a, b, x):
    return a[1] + Fraction(x - a[0]) * (b[1] - a[1]) / (b[0] - a[0])


def cells(*shapes):
    """Yield a trapezoidal decomposition of the intersection of all the shapes."""
    if not all(map(vertices, shapes)):
        return
    x_min = max(bounding_box(s)[0] for s in shapes)
    x_max = min(bounding_box(s)[2] for s in shapes)
    non_vertical = {
        tuple(sorted(e)) for shape in shapes for e in edges(shape) if e[0][0] != e[1][0]
    }
    non_vertical = [(a, b) for a, b in non_vertical if a[0] < x_max and b[0] > x_min]
    xs = {p[0] for e in non_vertical for p in e} | {
        p[0] for e, f in combinations(non_vertical, 2) for p in touch_points(e, f)
    }
    for x0, x1 in pairwise(sorted(x for x in xs if x_min <= x <= x_max)):
        spanning = [(a, b) for a, b in non_vertical if a[0] <= x0 and x1 <= b[0]]
        heights = {(height(*edge, x0), height(*edge, x1)) for edge in spanning}
        for low, high in pairwise(sorted(heights)):
            if all(
                covers(shape, (Fraction(x0 + x1) / 2, (sum(low) + sum(high)) / 4))
                for shape in shapes
            ):
                yield ring((x0, low[0]), (x1, low[1]), (x1, high[1]), (x0, high[0]))


def area(*shapes):
    return sum(map(signed_area, cells(*shapes)))


def centroid(weighted_rings):
    """Return the centroid of (ring, sign) pairs."""
    triangles = [
        (sign * cross_product(r[0], a, b), r[0], a, b)
        for r, sign in weighted_rings
        for a, b in pairwise(r)
    ]
    denominator = 3 * sum(triangle[0] for triangle in triangles)
    return tuple(
        Fraction(sum(weight * (o[k] + a[k] + b[k]) for weight, o, a, b in triangles))
        / denominator
        for k in (0, 1)
    )


def hull(points):
    def build_half_hull(sorted_points):
        chain = []
        for p in sorted_points:
            while len(chain) > 1 and cross_product(chain[-2], chain[-1], p) <= 0:
                chain.pop()
            chain.append(p)
        return chain[:-1]

    points = sorted(set(points))
    return ring(*build_half_hull(points), *build_half_hull(points[::-1]))


def is_simple(points):
    """Return whether a ring neither crosses, touches nor retraces itself."""
    ring_edges = edges([[points]])
    pairs = combinations(enumerate(ring_edges), 2)
    return all(
        len(touch_points(e, f)) == (j - i in (1, len(ring_edges) - 1))
        for (i, e), (j, f) in pairs
    )


def to_exact_shape(shape, max_denominator=100_000):
    """Recover exact rational intersection points from a computed shape's floating-point coordinates."""

    def to_rational(c):
        return (
            c if isinstance(c, int) else Fraction(c).limit_denominator(max_denominator)
        )

    return [
        [[(to_rational(x), to_rational(y)) for x, y in points] for points in polygon]
        for polygon in shape
    ]


def assert_valid(shape):
    """Assert that rings are simple and meet only at points, holes lie within their shell, and interiors are connected."""
    rings = [points for polygon in shape for points in polygon]
    assert all(
        points[0] == points[-1] and signed_area(points) and is_simple(points)
        for points in rings
    )
    for first, second in combinations(rings, 2):
        for e in pairwise(first):
            assert not any(
                edges_cross(*e, *f) or len(touch_points(e, f)) > 1
                for f in pairwise(second)
            )
    shoelace_area = sum(
        abs(signed_area(p[0])) - sum(abs(signed_area(hole)) for hole in p[1:])
        for p in shape
    )
    assert shoelace_area == area(shape)
    for polygon in shape:
        # Rings that touch in a cycle would disconnect the interior.
        component_ids = list(range(len(polygon)))
        for p in set(vertices([polygon])):
            touching = [
                component_ids[i]
                for i, points in enumerate(polygon)
                if any(is_on_edge(p, *e) for e in pairwise(points))
            ]
            assert len(set(touching)) == len(touching)
            component_ids = [touching[0] if c in touching else c for c in component_ids]
