"""An adaptive grid that turns spatial joins into equi-joins and aggregations on a cell ID.

Each row is replicated to every cell that its bounding box intersects, and only rows in the same
cell are compared (Patel and DeWitt, 1996). The cell size is a multiple of the mean box size, so the
average replication factor is below two. Dense cells are subdivided recursively by the same rule, which
balances the work per cell across rural and urban areas. A cell together with its rows is called a tile.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions.geometry import BBOX_COLUMNS
from hedgerow.session import small_batches
from hedgerow.storage import scratch, tables

# Maximum number of times a dense cell can be subdivided.
MAX_SUBDIVISIONS = 6
# Maximum number of parts per axis in a single subdivision.
MAX_PARTS = 64

_CELL_SIZE_COLUMNS = ("_width", "_height")
_TEMP_COLUMNS = (*_CELL_SIZE_COLUMNS, "_column", "_row")
CELL_ID_EXPR = f"xxhash64({', '.join(_TEMP_COLUMNS)}) AS cell"
_CELL_BOX_EXPRS = (
    "_column * _width AS min_x",
    "_row * _height AS min_y",
    "(_column + 1) * _width AS max_x",
    "(_row + 1) * _height AS max_y",
)


class CellSizing(NamedTuple):
    """Parameters that tune the cell size to a workload."""

    cell_to_box: float
    """Ratio of a cell's side length to the mean side length of its bounding boxes."""
    crowded: int
    """Maximum number of boxes with their south-west corner in one cell before it is subdivided."""


def expand_boxes(boxes: DataFrame, margin: float) -> DataFrame:
    """Expand bounding boxes by ``margin`` on every side."""
    return boxes.withColumns(
        {
            bound: F.expr(f"{bound} {sign} {margin}D")
            for bound, sign in zip(BBOX_COLUMNS, "--++")
        }
    )


def _cell_size_expr(size_col: str, sizing: CellSizing, within_cell: bool) -> str:
    """Build a SQL aggregate for the cell size of a group of boxes, as a power of two so that cells nest exactly.

    If a few boxes are large in both dimensions, cells grow until their area matches the mean box area.
    """
    width = "(max_x - min_x)"
    height = "(max_y - min_y)"
    min_size = "1e-6D"
    if within_cell:
        width = f"least({width}, _width)"
        height = f"least({height}, _height)"
        min_size = f"{size_col} / {MAX_PARTS}"
    skew_factor = (
        f"sqrt(try_divide(avg({width} * {height}), avg({width}) * avg({height})))"
    )
    target_size = f"avg({width if size_col == '_width' else height}) * greatest({sizing.cell_to_box}D, {skew_factor})"
    return f"pow(2, rint(log2(greatest({target_size}, {min_size}))))"


@dataclass(frozen=True)
class Grid:
    """A grid of ``width`` by ``height`` cells, with one materialised table of subdivided cells per level."""

    width: float
    height: float
    divisions: tuple[DataFrame, ...] = ()
    stacked: DataFrame | None = None
    """Cells that remain dense because their boxes overlap, with the factor by which they exceed the limit."""

    @classmethod
    def store_and_fit(
        cls, boxes: DataFrame, sizing: CellSizing
    ) -> tuple[DataFrame, Grid]:
        """Checkpoint rows with bounding boxes and fit a grid to them."""
        boxes, grid = cls.store_and_size(boxes, sizing)
        return boxes, grid.divided(boxes, sizing)

    @classmethod
    def store_and_size(
        cls, boxes: DataFrame, sizing: CellSizing
    ) -> tuple[DataFrame, Grid]:
        """Checkpoint rows with bounding boxes and compute the top-level cell size in the same pass."""
        size_exprs = (
            f"{_cell_size_expr(col, sizing, within_cell=False)} AS {col}"
            for col in _CELL_SIZE_COLUMNS
        )
        with small_batches(boxes.sparkSession):
            boxes, metrics = scratch.checkpoint_with_metrics(
                boxes, "boxes", "count(*) AS rows", *size_exprs
            )
        return boxes, (
            cls(metrics["_width"], metrics["_height"])
            if metrics["rows"]
            else cls(1.0, 1.0)
        )

    def divided(self, boxes: DataFrame, sizing: CellSizing) -> Grid:
        """Return this grid with dense cells recursively subdivided until none remain or none can be split.

        ``boxes`` should already be materialised.
        """
        dense_cells = self._crowded_cells(boxes, sizing)
        if dense_cells.isEmpty():
            return self
        dense_cells, metrics = scratch.checkpoint_with_metrics(
            dense_cells, "cells", "count_if(divisible) AS divisible"
        )
        if not metrics["divisible"] or len(self.divisions) == MAX_SUBDIVISIONS:
            return replace(
                self, stacked=dense_cells.select("cell", *BBOX_COLUMNS, "times")
            )
        subdivision = dense_cells.where("divisible").select(
            "cell", "_finer_width", "_finer_height"
        )
        return replace(self, divisions=(*self.divisions, subdivision)).divided(
            boxes, sizing
        )

    def write(self, spark: SparkSession, path: str) -> None:
        dfs = {f"division{level}": df for level, df in enumerate(self.divisions)} | {
            "stacked": self.stacked
        }
        names = [name for name, df in dfs.items() if df]
        for name in names:
            dfs[name].write.parquet(f"{path}/{name}")
        tables.write_json(
            spark,
            f"{path}/grid.json",
            {"width": self.width, "height": self.height, "tables": names},
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Grid:
        metadata = tables.load_document(spark, f"{path}/grid.json")
        dfs = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        stacked = dfs.pop("stacked", None)
        return cls(metadata["width"], metadata["height"], tuple(dfs.values()), stacked)

    def place(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Add each point's ``cell`` ID."""
        return self._cells(points, x, y, x, y).selectExpr(
            f"* EXCEPT ({', '.join(_TEMP_COLUMNS)})", CELL_ID_EXPR
        )

    def cover(
        self, boxes: DataFrame, *exprs: str, corner: tuple[str, ...] = ()
    ) -> DataFrame:
        """Explode each box to one row per intersecting ``cell`` and select the SQL expressions ``exprs``.

        Input that already has a ``cell`` column is not exploded again. ``corner`` names the output
        columns for the x and y of the cell's south-west corner.
        """
        if "cell" in boxes.columns:
            return boxes.selectExpr(*exprs, "cell")
        corner_exprs = (
            f"{expr} AS {name}"
            for expr, name in zip(("_column * _width", "_row * _height"), corner)
        )
        return self._cells(boxes, *BBOX_COLUMNS).selectExpr(
            *exprs, *corner_exprs, CELL_ID_EXPR
        )

    def tile(self, boxes: DataFrame, *exprs: str) -> DataFrame:
        """Explode each box to one row per intersecting cell and select ``exprs`` with the cell's bounding box."""
        return self._cells(boxes, *BBOX_COLUMNS).selectExpr(*exprs, *_CELL_BOX_EXPRS)

    def pairs(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows whose bounding boxes intersect, aliasing ``left`` as ``a`` and ``right`` as ``b``.

        To avoid duplicates, each pair is emitted only by the cell containing the south-west corner of
        the intersection (Dittrich and Seeger, 2000). A left join also emits a ``left`` row once for
        each cell in which it has no match.
        """
        condition = F.expr("""
            a.cell = b.cell AND a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
            AND greatest(a.min_x, b.min_x) >= a._column * a._width AND greatest(a.min_y, b.min_y) >= a._row * a._height
        """)
        # Force a sort-merge join: size estimates ignore per-cell replication and could trigger a broadcast.
        return (
            self.cover(left, "*")
            .alias("a")
            .join(self.cover(right, "*").hint("merge").alias("b"), condition, how)
        )

    def _crowded_cells(self, boxes: DataFrame, sizing: CellSizing) -> DataFrame:
        """Return dense cells with their subcell sizes, ``divisible`` if their boxes are small enough to separate."""
        size_exprs = (
            f"least({c}, {_cell_size_expr(c, sizing, within_cell=True)}) AS _finer{c}"
            for c in _CELL_SIZE_COLUMNS
        )
        return (
            self._cells(boxes, "min_x", "min_y", "min_x", "min_y")
            .groupBy(*_TEMP_COLUMNS)
            .agg(
                *map(
                    F.expr, (f"ceil(count(*) / {sizing.crowded}) AS times", *size_exprs)
                )
            )
            .where("times > 1")
            .selectExpr(
                "*",
                CELL_ID_EXPR,
                *_CELL_BOX_EXPRS,
                "_finer_width * _finer_height < _width * _height AS divisible",
            )
        )

    def _cells(
        self, df: DataFrame, min_x: str, min_y: str, max_x: str, max_y: str
    ) -> DataFrame:
        """Explode rows to one per intersecting cell, adding the cell's width, height, column index and row index."""

        def axis_exprs(
            low: str, high: str, size_col: str, index_col: str, size: str, nested: bool
        ) -> list[str]:
            first = f"floor({low} / {size})"
            last = f"floor({high} / {size})"
            if nested:
                splits = f"bigint({size_col} / {size})"
                first = f"greatest({first}, {index_col} * {splits})"
                last = f"least({last}, ({index_col} + 1) * {splits} - 1)"
            index_expr = first if low == high else f"explode(sequence({first}, {last}))"
            return [f"{size} AS {size_col}", f"{index_expr} AS {index_col}"]

        def level_exprs(width: str, height: str, nested: bool) -> list[str]:
            x_exprs = axis_exprs(min_x, max_x, "_width", "_column", width, nested)
            return x_exprs + axis_exprs(min_y, max_y, "_height", "_row", height, nested)

        cells = df.selectExpr(
            "*", *level_exprs(f"{self.width}D", f"{self.height}D", nested=False)
        )
        for subdivision in self.divisions:
            joined = cells.selectExpr("*", CELL_ID_EXPR).join(
                subdivision, "cell", "left"
            )
            input_cols = (
                f"* EXCEPT ({', '.join([*subdivision.columns, *_TEMP_COLUMNS])})"
            )
            cells = joined.selectExpr(
                input_cols,
                *level_exprs(
                    *(f"coalesce(_finer{c}, {c})" for c in _CELL_SIZE_COLUMNS),
                    nested=True,
                ),
            )
        return cells
