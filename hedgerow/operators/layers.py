"""Polygon layers: tables of areas bound to a name, an id column and a coordinate system."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.functions import geometry
from hedgerow.functions.projection import require_supported_crs
from hedgerow.functions.sql_text import is_in_sql
from hedgerow.functions.systems import EPSG_BRITISH_GRID


def require_columns(frame: DataFrame, needed: Iterable[str], what: str) -> None:
    """Refuse a table that lacks columns, before any job starts."""
    present = {name.lower() for name in frame.columns}
    missing = [name for name in needed if name.lower() not in present]
    if missing:
        raise ValueError(f"{what} lacks the columns {missing}; it has {frame.columns}")


@dataclass(frozen=True)
class Layers:
    """One or more layers, stacked as rows of ``layer``, ``area_code`` and WKB ``geometry``.

    An area code must be unique within its layer, unless only the smallest code around a point is asked for.
    """

    areas: DataFrame
    epsg: int

    @classmethod
    def declare(
        cls,
        table: DataFrame,
        id_column: str,
        name: Column | str | None = None,
        epsg: int = EPSG_BRITISH_GRID,
        geometry_column: str = "geometry",
    ) -> Layers:
        """Take a table's rows that have an id as a layer.

        ``name`` defaults to that of the id column. A Column in its place names each row's layer.
        """
        require_columns(table, [id_column, geometry_column], "the layer")
        require_supported_crs(epsg)
        layer = F.lit(id_column if name is None else name).alias("layer")
        code = table[id_column].cast("string").alias("area_code")
        areas = table.select(layer, code, table[geometry_column].alias("geometry"))
        return cls(areas.where("area_code IS NOT NULL"), epsg)

    def __add__(self, other: Layers) -> Layers:
        if self.epsg != other.epsg:
            raise ValueError(
                f"layers in EPSG:{self.epsg} and EPSG:{other.epsg} need a common coordinate system"
            )
        return Layers(self.areas.unionByName(other.areas), self.epsg)

    def only(self, *names: str) -> Layers:
        return Layers(self.areas.where(is_in_sql("layer", names)), self.epsg)

    def converted_to(self, epsg: int, digits: int | None = None) -> Layers:
        """The layers in another coordinate system, with vertices rounded to ``digits`` if given."""
        return Layers(
            self.areas.withColumn(
                "geometry", geometry.reproject("geometry", self.epsg, epsg, digits)
            ),
            epsg,
        )

    def digests(self) -> dict[str, tuple]:
        """For each layer, a value that changes with any code or geometry, but not with their order or their files."""
        sums = (
            f"sum(CAST(xxhash64({seed}, area_code, geometry) AS DECIMAL(38, 0)))"
            for seed in (1, 2)
        )
        rows = (
            self.areas.groupBy("layer").agg(F.count("*"), *map(F.expr, sums)).collect()
        )
        return {layer: (self.epsg, *map(int, digest)) for layer, *digest in rows}

    def require_metric(self) -> None:
        if self.epsg != EPSG_BRITISH_GRID:
            raise ValueError(
                f"areas and distances need a metric coordinate system, not EPSG:{self.epsg}"
            )
