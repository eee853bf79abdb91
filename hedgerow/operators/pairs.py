"""The common schema for crosswalks.

A crosswalk maps the areas of a left layer to those of a right layer. Operators stack any number of
crosswalks in one DataFrame so that they can all be processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from hedgerow.functions.sql_text import quoted

Pair = tuple[str, str]

LAYER_PAIR = ("left_layer", "right_layer")
LEFT_AREA = ("left_layer", "right_layer", "left_code")
PAIR_KEY = (*LEFT_AREA, "right_code")


def pair_filter_expr(*pairs: Pair) -> str:
    """Return a SQL predicate that matches stacked rows belonging to any of the layer pairs."""
    conditions = (
        f"left_layer = {quoted(left)} AND right_layer = {quoted(right)}"
        for left, right in pairs
    )
    return f"({' OR '.join(conditions)})"


def pair_key_exprs(pair: Pair) -> list[str]:
    """Return SQL expressions that build the ``PAIR_KEY`` columns from code columns named after their layers."""
    values = *map(quoted, pair), *(f"`{layer}`" for layer in pair)
    return [f"{value} AS {name}" for value, name in zip(values, PAIR_KEY)]


def select_pair(stacked: DataFrame, pair: Pair) -> DataFrame:
    """Return the rows of one layer pair, with the two code columns renamed after their layers."""
    measures = (name for name in stacked.columns if name not in PAIR_KEY)
    return stacked.where(pair_filter_expr(pair)).selectExpr(
        f"left_code AS `{pair[0]}`", f"right_code AS `{pair[1]}`", *measures
    )


def stack(crosswalks: Mapping[Pair, DataFrame]) -> DataFrame:
    """Union per-pair crosswalks into one stacked DataFrame. This is the inverse of ``select_pair``."""
    keyed_dfs = (
        df.selectExpr(
            *pair_key_exprs(pair), *(name for name in df.columns if name not in pair)
        )
        for pair, df in crosswalks.items()
    )
    return reduce(DataFrame.unionByName, keyed_dfs)
