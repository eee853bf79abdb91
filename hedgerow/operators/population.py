"""Population estimates for arbitrary areas, from small-area populations distributed evenly over postcodes.

The input has one row per postcode and, for each layer, an array of the area codes that contain it,
as returned by ``containing_areas``. It represents a lookup with one row per combination of those
codes, each weighted by its small area's population per postcode. Rows without a small area, or
whose small area has no ``pop`` in the population table, have no weight and are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.functions.projection import transform_points
from hedgerow.operators.locate import explode_area_codes
from hedgerow.operators.pairs import LEFT_AREA, PAIR_KEY, Pair, pair_key_exprs
from hedgerow.operators.ranking import with_running_totals

# Extra aggregates that ``weighted_centroids`` requires from ``aggregate_lookup``.
POSITION_SUMS = ("sum(double(eastings)) AS sum_x", "sum(double(northings)) AS sum_y")


def aggregate_lookup(
    postcode_areas: DataFrame,
    small_area_col: str,
    layers: Sequence[str],
    by: Sequence[str] = (),
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute the lookup counts needed for population estimates in a single aggregation.

    ``row_count`` is the number of lookup rows with each combination of codes. Summing ``postcodes``
    over a small area gives its distinct postcode count. Counts for disjoint sets of postcodes can
    be added and subtracted; ``by`` adds grouping columns to separate such sets. ``extra_aggs``
    holds additional SQL aggregate expressions.
    """
    other_layers = [layer for layer in layers if layer != small_area_col]
    with_first_codes = postcode_areas.selectExpr(
        "*", *(f"get(`{layer}`, 0) AS `_first_{layer}`" for layer in other_layers)
    )
    exploded = explode_area_codes(
        with_first_codes, small_area_col, *other_layers
    ).where(f"`{small_area_col}` IS NOT NULL")
    is_first = (
        " AND ".join(f"`{layer}` <=> `_first_{layer}`" for layer in other_layers)
        or "true"
    )
    agg_exprs = (
        "count(*) AS row_count",
        f"count_if({is_first}) AS postcodes",
        *extra_aggs,
    )
    return exploded.groupBy(*by, small_area_col, *other_layers).agg(
        *map(F.expr, agg_exprs)
    )


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Update lookup counts with deltas grouped by a ``sign`` of 1 or -1, dropping combinations with no rows left."""
    signed_counts = counts.withColumn("sign", F.lit(1)).unionByName(deltas)
    agg_exprs = (
        F.expr(f"sum(sign * {name}) AS {name}") for name in ("row_count", "postcodes")
    )
    return signed_counts.groupBy(*layers).agg(*agg_exprs).where("row_count > 0")


def with_weights(
    counts: DataFrame, population: DataFrame, small_area_col: str
) -> DataFrame:
    """Add each small area's ``postcode_count``, ``pop`` and ``weight``, and each row's ``people``, to lookup counts.

    The weight is the population per postcode in single precision. It is 1 for unpopulated areas,
    so that population shares stay defined.
    """
    known_population = population.selectExpr(
        f"area_code AS `{small_area_col}`", "pop"
    ).where("pop IS NOT NULL")
    with_postcode_count = counts.selectExpr(
        "*", f"sum(postcodes) OVER (PARTITION BY `{small_area_col}`) AS postcode_count"
    )
    weight_expr = "float(IF(pop = 0, 1, pop / postcode_count))"
    return with_postcode_count.join(known_population, small_area_col).selectExpr(
        "*", f"{weight_expr} AS weight", f"row_count * double({weight_expr}) AS people"
    )


def population_overlap(weighted_counts: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute the share of each left area's population in each right area, for directed layer pairs.

    Population outside every right area is grouped under a null code, so a left area's shares sum to 1.
    """
    key_structs = ", ".join(
        f"struct({', '.join(pair_key_exprs(pair))})" for pair in dict.fromkeys(pairs)
    )
    stacked = weighted_counts.selectExpr(
        f"inline(array({key_structs}))", "people"
    ).where("left_code IS NOT NULL")
    overlaps = stacked.groupBy(*PAIR_KEY).agg(F.expr("sum(people) AS overlap_pop"))
    total_expr = f"sum(overlap_pop) OVER (PARTITION BY {', '.join(LEFT_AREA)})"
    return overlaps.selectExpr(
        *PAIR_KEY,
        f"overlap_pop / {total_expr} AS percentage_overlap_pop",
        "overlap_pop",
        f"{total_expr} AS original_pop",
    )


def aggregate_per_area(
    postcode_areas: DataFrame,
    population: DataFrame,
    small_area_col: str,
    layers: Sequence[str],
) -> DataFrame:
    """Compute the population and the distinct postcode and small-area counts of each area's weighted rows."""
    # Postcodes in the same areas form a class. Each aggregated row of a class counts all of its postcodes.
    classified = postcode_areas.withColumn("class", F.struct(small_area_col, *layers))
    weighted_counts = with_weights(
        aggregate_lookup(classified, small_area_col, layers, by=["class"]),
        population,
        small_area_col,
    )
    return (
        weighted_counts.unpivot(
            ["class", small_area_col, "row_count", "people"],
            list(layers),
            "layer",
            "area_code",
        )
        .where("area_code IS NOT NULL")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY layer, area_code, class ORDER BY people) AS mention",
        )
        .groupBy("layer", "area_code")
        .agg(
            F.expr("sum(people) AS population"),
            F.expr("sum(IF(mention = 1, row_count, 0)) AS postcode_count"),
            F.expr(f"count(DISTINCT `{small_area_col}`) AS small_area_count"),
        )
    )


def weighted_centroids(weighted_counts: DataFrame, layer: str) -> DataFrame:
    """Compute each area's population and population-weighted centroid, in grid coordinates and degrees."""
    mean_exprs = (
        F.expr(f"sum(double(weight) * sum_{axis}) / sum(people) AS center_{axis}")
        for axis in "xy"
    )
    centroids = (
        weighted_counts.where(F.isnotnull(layer))
        .groupBy(layer)
        .agg(F.sum("people").alias("population"), *mean_exprs)
    )
    return transform_points(
        centroids, ("center_x", "center_y"), ("center_lon", "center_lat")
    )


def weight_quantiles(
    weighted_counts: DataFrame, layer: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each area's number of weighted rows, maximum weight and weight percentiles.

    All rows of a small area have the same weight, so the aggregated counts are far smaller than
    the lookup and still give exact percentiles.
    """
    by_weight = weighted_counts.where(F.isnotnull(layer)).groupBy(
        layer, F.expr("double(weight) AS weight")
    )
    cumulative = with_running_totals(
        by_weight.agg(F.sum("row_count").alias("rows")), [layer], ["weight"], "rows"
    )
    quantiles = (
        F.expr(f"min(weight) FILTER (WHERE so_far * 100 >= in_all * {p}) AS p{p}")
        for p in percentiles
    )
    return cumulative.groupBy(layer).agg(
        F.sum("rows").alias("row_count"),
        F.max("weight").alias("max_weight"),
        *quantiles,
    )


def reconcile_population(
    weighted_counts: DataFrame,
    population: DataFrame,
    areas: DataFrame,
    small_area_col: str,
    layer: str,
) -> DataFrame:
    """Reconcile each small area's source population with the population allocated to a layer's areas.

    ``areas`` has each small area's ``area_code`` and a ``has_ground`` flag for non-empty geometry.
    ``status`` is the first reason that population was lost or added, or ``spread`` if there is none.
    """
    allocated = weighted_counts.groupBy(F.col(small_area_col).alias("area_code")).agg(
        F.expr("sum(people) AS spread"),
        F.expr(f"sum(people) FILTER (WHERE `{layer}` IS NOT NULL) AS seated"),
    )
    status_expr = """
        CASE WHEN has_ground IS NOT TRUE THEN 'no_boundary' WHEN pop IS NULL THEN 'no_population'
             WHEN spread IS NULL THEN 'no_postcodes' WHEN pop = 0 THEN 'zero_filled' ELSE 'spread' END AS status
    """
    joined = areas.join(population, "area_code", "full").join(
        allocated, "area_code", "left"
    )
    return joined.selectExpr(
        "area_code",
        status_expr,
        "pop",
        "coalesce(spread, 0D) AS spread_pop",
        "coalesce(seated, 0D) AS seated_pop",
    )
