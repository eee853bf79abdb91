"""Combine, summarise and compose crosswalks in the long format of ``hedgerow.operators.pairs``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.functions.numbers import format_percent, round_half_even
from hedgerow.functions.sql_text import quoted
from hedgerow.operators.pairs import LEFT_AREA, PAIR_KEY, Pair, pair_filter_expr

POPULATION_MEASURES = ("percentage_overlap_pop", "overlap_pop", "original_pop")
# Stable decimal places per area measure. Further digits depend on floating-point summation order.
AREA_MEASURES = {"overlap_area": 6, "original_area": 6, "percentage_overlap_area": 10}


def combine(
    area: DataFrame,
    population: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    digits: int = 2,
) -> DataFrame:
    """Build the published crosswalk by left joining population measures to area measures and rounding both.

    The area overlap determines which pairs are included. A pair without postcodes has 0 in all three
    population columns, including ``original_pop``. The population of pairs dropped as slivers is lost.
    """
    area_exprs = {
        name: f"round({name}, {decimals})" for name, decimals in AREA_MEASURES.items()
    }
    pop_exprs = {name: f"coalesce({name}, 0D)" for name in POPULATION_MEASURES}
    rounded_cols = (
        round_half_even(expr, digits).alias(name)
        for name, expr in (area_exprs | pop_exprs).items()
    )
    return area.join(population, list(keys), "left").select(*keys, *rounded_cols)


def diff_crosswalks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` rows of two combined crosswalks, with their new measures."""
    measures = f"struct({', '.join([*AREA_MEASURES, *POPULATION_MEASURES])})"
    old_df = old.selectExpr(*PAIR_KEY, f"{measures} AS old")
    new_df = new.selectExpr(*PAIR_KEY, f"{measures} AS new")
    outcome = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS outcome"
    old_measures = (
        f"old.{name} AS old_{name}" for name in ("overlap_area", "overlap_pop")
    )
    diff_df = old_df.join(new_df, list(PAIR_KEY), "full").where("NOT old <=> new")
    return diff_df.selectExpr(*PAIR_KEY, outcome, *old_measures, "new.*")


def select_best_fit(crosswalk: DataFrame) -> DataFrame:
    """Select the best right area for each left area by population overlap, then area overlap, then lowest code."""
    sort_keys = "-overlap_pop AS by_pop, -overlap_area AS by_area, right_code"
    best_df = crosswalk.groupBy(*LEFT_AREA).agg(
        F.expr(
            f"min(struct({sort_keys}, percentage_overlap_pop, percentage_overlap_area)) AS best"
        ),
        F.expr("int(count(*)) AS candidates"),
    )
    return best_df.selectExpr(
        *LEFT_AREA,
        "best.right_code",
        "IF(best.by_pop < 0, 'population', 'area') AS basis",
        "best.percentage_overlap_pop",
        "best.percentage_overlap_area",
        "candidates",
    )


def partners(crosswalk: DataFrame, min_share: float) -> DataFrame:
    """List the right areas containing more than ``min_share`` of each left area's population, largest first.

    Shares sum to 1, so each collected list is bounded by about ``1 / min_share`` entries.
    """
    entry_expr = "struct(-overlap_pop AS by_pop, right_code, percentage_overlap_pop)"
    list_expr = f"sort_array(collect_list(IF(percentage_overlap_pop > {min_share}D, {entry_expr}, NULL))) AS found"
    partners_df = crosswalk.groupBy(*LEFT_AREA).agg(F.expr(list_expr))
    return partners_df.selectExpr(
        *LEFT_AREA,
        "size(found) AS partner_count",
        "IF(size(found) > 0, array_join(found.right_code, '|'), NULL) AS partner_codes",
        "get(found, 0).right_code AS main_partner",
        "get(found, 0).percentage_overlap_pop AS main_share",
    )


def split_distribution(
    crosswalk: DataFrame,
    labels: Mapping[str, str],
    min_share: float,
    total: int | None = None,
) -> DataFrame:
    """Build a histogram of left areas by number of ``partners``, as counts and percentages of all left areas.

    ``labels`` maps each left layer to the name of its count column. If given, ``total`` replaces the
    observed number of left areas as the denominator of the percentages.
    """
    partner_count = F.expr(
        f"int(count_if(percentage_overlap_pop > {min_share}D)) AS partners"
    )
    counts = (
        F.expr(f"count_if(left_layer = {quoted(layer)}) AS {label}")
        for layer, label in labels.items()
    )
    histogram = (
        crosswalk.groupBy(*LEFT_AREA)
        .agg(partner_count)
        .groupBy("partners")
        .agg(*counts)
    )
    # The unpartitioned window is safe because the histogram has only one row per partner count.
    denominators = {name: total or f"sum({name}) OVER ()" for name in labels.values()}
    pct_cols = {
        f"{name}_pct": format_percent(f"try_divide({name}, {denom})")
        for name, denom in denominators.items()
    }
    return histogram.withColumns(pct_cols).where("partners > 0")


def minority_share(
    crosswalk: DataFrame, layers: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Sum the population of pairs whose share of the left area is below a threshold, per threshold and left layer."""

    def build_struct(layer: str, threshold: float) -> str:
        filters = (
            f"left_layer = {quoted(layer)} AND percentage_overlap_pop {op} {threshold}D"
            for op in ("<", ">=")
        )
        below_sum, rest_sum = (
            f"coalesce(sum(overlap_pop) FILTER (WHERE {condition}), 0D)"
            for condition in filters
        )
        labels = f"{threshold}D AS threshold, {quoted(layer)} AS left_layer"
        return f"struct({labels}, {below_sum} AS below_pop, {rest_sum} AS rest_pop)"

    struct_exprs = ", ".join(
        build_struct(layer, threshold) for threshold in thresholds for layer in layers
    )
    totals_df = crosswalk.selectExpr(f"array({struct_exprs}) AS cases").selectExpr(
        "inline(cases)"
    )
    return totals_df.selectExpr(
        "*",
        "below_pop + rest_pop AS total_pop",
        "try_divide(below_pop, below_pop + rest_pop) AS below_share",
        "try_divide(rest_pop, below_pop + rest_pop) AS rest_share",
    )


def _placed(overlap: DataFrame, pair: Pair) -> DataFrame:
    return overlap.where(f"{pair_filter_expr(pair)} AND right_code IS NOT NULL")


def find_predecessors(overlap: DataFrame, new: str, old: str) -> DataFrame:
    """Match each new area to the old area with the largest population overlap and compute their Jaccard similarity.

    ``overlap`` is a materialised population overlap containing the layer pair in both directions.
    Populations are compared to two decimal places, and ties are broken by the lowest code.
    """
    best = F.expr(
        "min(struct(-rint(overlap_pop * 100), right_code AS predecessor, overlap_pop, original_pop)) AS best"
    )
    best_df = (
        _placed(overlap, (new, old))
        .groupBy("left_code")
        .agg(best, F.expr("int(count(*)) AS predecessor_count"))
    )
    old_pop_df = _placed(overlap, (old, new)).selectExpr(
        "right_code AS left_code", "left_code AS predecessor", "original_pop AS old_pop"
    )
    joined_df = best_df.selectExpr("*", "best.*").join(
        old_pop_df, ["left_code", "predecessor"]
    )
    return joined_df.selectExpr(
        "left_code",
        "predecessor",
        "predecessor_count",
        "overlap_pop / original_pop AS share_of_new",
        "overlap_pop / old_pop AS share_of_old",
        "overlap_pop / (original_pop + old_pop - overlap_pop) AS similarity",
    )


def chain(overlap: DataFrame, start: str, via: str, end: str) -> DataFrame:
    """Compose population shares from ``start`` to ``end`` through ``via`` and return them with the direct shares.

    ``overlap`` is a materialised population overlap containing all three layer pairs.
    """

    def get_shares(pair: Pair, *col_names: str) -> DataFrame:
        return (
            _placed(overlap, pair)
            .select("left_code", "right_code", "percentage_overlap_pop")
            .toDF(*col_names)
        )

    first_hop = get_shares((start, via), "left_code", "stop", "there")
    second_hop = get_shares((via, end), "stop", "right_code", "onward")
    direct_df = get_shares((start, end), "left_code", "right_code", "direct")
    combined_df = first_hop.join(second_hop, "stop").unionByName(
        direct_df, allowMissingColumns=True
    )
    return combined_df.groupBy("left_code", "right_code").agg(
        F.expr("coalesce(sum(there * onward), 0D) AS chained_share"),
        F.expr("coalesce(sum(direct), 0D) AS direct_share"),
        F.expr("int(count(stop)) AS route_count"),
    )


def audit_shares(
    area: DataFrame, population: DataFrame, areas: DataFrame, pairs: Sequence[Pair]
) -> DataFrame:
    """Report the retained area share and the retained, dropped and unmatched population per left area in ``areas``."""
    right_layers = ", ".join(
        f"IF(layer = {quoted(left)}, {quoted(right)}, NULL)" for left, right in pairs
    )
    left_areas_df = areas.selectExpr(
        "layer AS left_layer",
        f"explode(array_compact(array({right_layers}))) AS right_layer",
        "area_code AS left_code",
    )
    audit_df = area.join(population, list(PAIR_KEY), "full").unionByName(
        left_areas_df, allowMissingColumns=True
    )
    filters = {
        "kept_pop": "overlap_area IS NOT NULL",
        "cut_pop": "overlap_area IS NULL AND right_code IS NOT NULL",
        "unplaced_pop": "right_code IS NULL",
    }
    return audit_df.groupBy(*LEFT_AREA).agg(
        F.expr("int(count(overlap_area)) AS kept_pairs"),
        F.expr("coalesce(sum(percentage_overlap_area), 0D) AS area_share_sum"),
        *(
            F.expr(f"coalesce(sum(overlap_pop) FILTER (WHERE {cond}), 0D) AS {name}")
            for name, cond in filters.items()
        ),
    )
