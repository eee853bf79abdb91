"""Running totals and row numbers for groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.storage import scratch


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_expr: str,
) -> DataFrame:
    """Add the running total (``so_far``) and group total (``in_all``) of a SQL expression.

    Range partitioning splits a large group into blocks, at most one per partition, so no task has to
    process all of it. A row's running total is its total within the block plus the totals of the group's
    earlier blocks. The sorted data is checkpointed, so a task retry cannot move a row to another block.
    """
    # Wrap the keys in a struct to make the join null-safe.
    group_expr = f"struct({', '.join(['0 AS _all', *keys])}) AS _group"
    position_exprs = (
        "spark_partition_id() AS _block",
        "monotonically_increasing_id() AS _place",
    )
    sorted_df = scratch.checkpoint(
        df.orderBy(*keys, *order_by).selectExpr("*", *position_exprs), "sorted"
    ).selectExpr("*", group_expr)

    block_totals = sorted_df.groupBy("_group", "_block").agg(
        F.expr(f"sum({value_expr}) AS total")
    )
    block_offsets = block_totals.selectExpr(
        "_group",
        "_block",
        "sum(total) OVER (PARTITION BY _group ORDER BY _block) - total AS _earlier",
        "sum(total) OVER (PARTITION BY _group) AS in_all",
    )
    block_sum_expr = f"sum({value_expr}) OVER (PARTITION BY _group, _block ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    with_offsets = sorted_df.join(block_offsets, ["_group", "_block"])
    return with_offsets.selectExpr(
        *df.columns, f"_earlier + {block_sum_expr} AS so_far", "in_all"
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` but without shuffling a whole group to one task."""
    return with_running_totals(df, keys, order_by, "1").selectExpr(
        *df.columns, f"so_far AS {output_col}"
    )
