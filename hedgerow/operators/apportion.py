"""Apportion statistics from the areas they were published for to other areas.

Statistics have the columns ``layer``, ``area_code`` and ``amount``, with one row per area and ``series``
(such as metric and year). An overlap table is a union of crosswalks that all map to the same right layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.ranking import with_running_totals
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Number of fitting passes between checkpoints.
PASSES_PER_CHECKPOINT = 3


def _join_overlap(statistics: DataFrame, overlap: DataFrame, how: str) -> DataFrame:
    sources = overlap.withColumnsRenamed(
        {"left_layer": "layer", "left_code": "area_code"}
    )
    return statistics.where("amount IS NOT NULL").join(
        sources, ["layer", "area_code"], how
    )


def counts(
    statistics: DataFrame, overlap: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Apportion additive amounts by population share. Unmatched amounts go to a null ``right_code``."""
    shares = _join_overlap(statistics, overlap, "left")
    return shares.groupBy("layer", *series, "right_code").agg(
        F.expr("sum(amount * coalesce(percentage_overlap_pop, 1D)) AS amount"),
        F.expr("count(*) AS source_areas"),
    )


def rates(
    statistics: DataFrame, overlap: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Compute population-weighted means, with the covered population and its share. Reads ``overlap`` twice."""
    matched = overlap.where("right_code IS NOT NULL")
    # Clamp only so that rounding error cannot push the mean outside the range of its inputs.
    mean = F.expr(
        "least(max(amount), greatest(min(amount), sum(amount * overlap_pop) / sum(overlap_pop))) AS amount"
    )
    weighted = _join_overlap(statistics, matched, "inner")
    means = weighted.groupBy("layer", *series, "right_code").agg(
        mean, F.expr("sum(overlap_pop) AS covered_pop")
    )
    total_pop = matched.groupBy(F.expr("left_layer AS layer"), "right_code").agg(
        F.expr("sum(overlap_pop) AS all_pop")
    )
    joined = means.join(total_pop, ["layer", "right_code"])
    return joined.selectExpr(*means.columns, "covered_pop / all_pop AS covered_share")


def decile_profile(
    statistics: DataFrame, overlap: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return the left-area count, overlap population and population share per right area and ``decile`` of amount.

    A left area's decile is 1 + floor(10 * the fraction of its series strictly below it), so ties share a decile.
    """
    value_counts = statistics.groupBy(*series, "amount").count()
    join_key = f"struct({', '.join(series)}, amount + 0D AS amount) AS value"
    deciles = with_running_totals(value_counts, series, ["amount"], "count").selectExpr(
        join_key, "int(1 + 10 * (so_far - count) DIV in_all) AS decile"
    )
    ranked = skew_join(statistics.selectExpr("*", join_key), deciles, "value", "inner")
    joined = _join_overlap(ranked, overlap.where("right_code IS NOT NULL"), "inner")
    aggs = F.count("*").alias("small_area_count"), F.sum("overlap_pop").alias(
        "population"
    )
    # Each window partition has at most ten rows.
    share = f"population / sum(population) OVER (PARTITION BY {', '.join(series)}, right_code) AS share"
    return (
        joined.groupBy(*series, "right_code", "decile")
        .agg(*aggs)
        .selectExpr("*", share)
    )


def compare_estimates(
    by_area: DataFrame,
    by_population: DataFrame,
    population: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """Return the area-weighted and postcode-based population estimates, and their ratio, for the right ``areas``."""
    area_shares = by_area.join(
        population.withColumnRenamed("area_code", "left_code"), "left_code"
    )
    estimates = (
        area_shares.selectExpr(
            "right_code", "pop * percentage_overlap_area AS land", "0D AS postcodes"
        )
        .union(
            by_population.selectExpr("right_code", "0D", "overlap_pop").where(
                "right_code IS NOT NULL"
            )
        )
        .union(areas.selectExpr("area_code", "0D", "0D"))
    )
    aggs = F.sum("land").alias("pop_by_area"), F.sum("postcodes").alias(
        "pop_by_postcode"
    )
    return (
        estimates.groupBy("right_code")
        .agg(*aggs)
        .withColumn("ratio", F.try_divide("pop_by_area", "pop_by_postcode"))
    )


def fit_to_totals(
    seed: DataFrame, left_totals: DataFrame, right_totals: DataFrame, passes: int
) -> DataFrame:
    """Run iterative proportional fitting on rows of ``left_code``, ``right_code`` and a positive ``seed``.

    Totals have the columns ``area_code`` and ``amount``; cells are dropped unless both totals are positive.
    Each pass scales every left area to its total, then every right area; the result is ``fitted``.
    A cell equals its seed times its left and right scaling factors, so only the factors change between passes.
    """
    for side, totals in (("left", left_totals), ("right", right_totals)):
        targets = totals.where("amount > 0").selectExpr(
            f"area_code AS {side}_code", f"amount AS {side}_total"
        )
        seed = seed.join(targets, f"{side}_code")
    cells = scratch.checkpoint(seed, "cells")

    def rescale(side: str, other_side: str, other_factors: DataFrame) -> DataFrame:
        factor = F.expr(
            f"max({side}_total) / sum(seed * {other_side}_factor) AS {side}_factor"
        )
        return (
            cells.join(other_factors, f"{other_side}_code")
            .groupBy(f"{side}_code")
            .agg(factor)
        )

    left, right = (
        cells.selectExpr(f"{side}_code", f"1D AS {side}_factor").distinct()
        for side in ("left", "right")
    )
    for remaining in reversed(range(passes)):
        left = rescale("left", "right", right)
        if remaining % PASSES_PER_CHECKPOINT == 0:
            left = scratch.checkpoint(left, "factors")
        right = rescale("right", "left", left)
    scaled = cells.join(left, "left_code").join(right, "right_code")
    return scaled.selectExpr(
        "left_code", "right_code", "seed", "seed * left_factor * right_factor AS fitted"
    )
