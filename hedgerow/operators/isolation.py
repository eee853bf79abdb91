"""Finding the points that lie far from all others of their group, in built-in functions only.

Points are counted per group in squares so small that any two in one square are near each other.
Only a point that is alone in its square can be isolated, and it asks the 24 squares around it for
company. So no point is compared with more than 24 others, however large or dense its group is.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# A square's diagonal is shorter than the radius, and two of its sides together are longer.
_CELL_SIZE_PER_RADIUS = 0.7
_NEIGHBOUR_OFFSETS = [steps for steps in product(range(-2, 3), repeat=2) if any(steps)]


def isolated(
    points: DataFrame, group: str, position: tuple[str, str], radius: float
) -> DataFrame:
    """The stored points that are more than ``radius`` from every other point of their ``group``.

    Every row is a point, so repeated rows keep each other company. Rows with a null group or coordinate are left out.
    """
    if not radius > 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    placed = points.dropna(subset=[group, *position])
    x, y = (F.col(name).cast("double") for name in position)

    def square(east: int = 0, north: int = 0) -> Column:
        column, row = (
            F.floor(axis / (_CELL_SIZE_PER_RADIUS * radius)) for axis in (x, y)
        )
        return F.struct(
            F.col(group).alias("group"),
            (column + east).alias("column"),
            (row + north).alias("row"),
        )

    counted = (
        placed.groupBy(square())
        .agg(F.count("*"), F.first(F.struct(*placed.columns)))
        .toDF("_home", "n", "row")
    )
    alone = scratch.checkpoint(counted.where("n = 1").select("_home", "row.*"), "alone")

    around = F.explode(
        F.array(*(square(*steps) for steps in _NEIGHBOUR_OFFSETS))
    ).alias("_square")
    asking = alone.select("_home", x.alias("_x"), y.alias("_y"), around)
    met = skew_join(
        placed.select(square().alias("_square"), *position),
        asking,
        "_square",
        "inner",
        "merge",
    )
    east, north = x - F.col("_x"), y - F.col("_y")
    accompanied = (
        met.where(east * east + north * north <= radius * radius)
        .select("_home")
        .distinct()
    )
    return alone.join(accompanied, "_home", "left_anti").drop("_home")


def strays(
    points: DataFrame, group: str, position: tuple[str, str], radius: float
) -> DataFrame:
    """The ``isolated`` points of groups that have ``others``, with the ``distance`` to the centre of those."""
    placed = points.dropna(subset=[group, *position])
    totals = (
        placed.groupBy(group)
        .agg(F.count("*") - 1, *map(F.sum, position))
        .toDF(group, "others", "_x", "_y")
    )
    found = skew_join(
        scratch.checkpoint(isolated(points, group, position, radius), "isolated"),
        totals,
        group,
    )
    axes = zip(map(F.col, position), map(F.col, ("_x", "_y")))
    offsets = (own - F.try_divide(total - own, "others") for own, total in axes)
    return found.where("others > 0").select(
        *points.columns, "others", F.hypot(*offsets).alias("distance")
    )
