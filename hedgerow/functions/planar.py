"""Spark SQL expressions for planar point and line segment geometry.

``segment`` is the alias of a row with endpoints ``x0, y0`` and ``x1, y1``; ``x`` and ``y`` are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _segment_fraction_sql(segment: str, x: str, y: str) -> str:
    dx = f"({segment}.x1 - {segment}.x0)"
    dy = f"({segment}.y1 - {segment}.y0)"
    projected = f"(({x} - {segment}.x0) * {dx} + ({y} - {segment}.y0) * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1e-300D)"
    return f"least(1D, greatest(0D, {projected}))"


def segment_fraction(segment: str, x: str, y: str) -> Column:
    """Return the fractional position (0 to 1) along a segment that is nearest to a point."""
    return F.expr(_segment_fraction_sql(segment, x, y))


def nearest_point(segment: str, x: str, y: str) -> tuple[Column, Column]:
    """Return the coordinates of the point on a segment that is nearest to ``(x, y)``."""
    fraction = _segment_fraction_sql(segment, x, y)
    return tuple(
        F.expr(
            f"{segment}.{axis}0 + {fraction} * ({segment}.{axis}1 - {segment}.{axis}0)"
        )
        for axis in "xy"
    )


def distance_to_segment(segment: str, x: str, y: str) -> Column:
    """Return the shortest distance from a point to a segment."""
    dx, dy = (
        nearest - F.col(name)
        for nearest, name in zip(nearest_point(segment, x, y), (x, y))
    )
    return F.sqrt(dx * dx + dy * dy)
