"""Operators for generating proxy points and for merging, publishing and auditing postcode lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedgerow.functions import postcodes
from hedgerow.operators.batches import spread
from hedgerow.operators.ground import PreparedLayers, compute_centroids
from hedgerow.operators.layers import require_columns
from hedgerow.operators.locate import (
    POSITION_COLUMNS,
    containing_areas,
    locate_single_area,
)

_QUALIFIED_CODE_TEMPLATE = r"layer || '\t' || {}"
# Approximate rows per byte of a stored lookup (sorted, no coordinates) relative to a points table.
_LOOKUP_DENSITY = 4


def has_position() -> Column:
    """Return whether a postcode is geocoded. Those that are not have a null coordinate or lie at (0, 0)."""
    return F.expr(
        "eastings IS NOT NULL AND northings IS NOT NULL AND (eastings != 0 OR northings != 0)"
    )


def proxy_points(bundles: DataFrame) -> DataFrame:
    """Return one proxy point per area, for land without postcodes.

    The point is the area's centroid truncated to whole metres, with the area code as its postcode.
    """
    # Round before casting so that floating-point error cannot truncate an integer coordinate down by a metre.
    coord_exprs = (
        f"CAST(round({axis}, 8) AS BIGINT) AS {name}"
        for axis, name in (("x", "eastings"), ("y", "northings"))
    )
    return compute_centroids(bundles).selectExpr("area_code AS postcode", *coord_exprs)


def merge_lookups(
    lookups: Sequence[DataFrame] | DataFrame, key: str = "postcode"
) -> DataFrame:
    """Full outer join any number of lookups in a single shuffle.

    Duplicate keys produce every combination of their rows, and null keys never match. Chained joins
    would reshuffle the growing result for each lookup, so the lookups are instead unioned, each in
    its own struct column, and grouped once.

    ``lookups`` can also be a single DataFrame with one array of codes per lookup, as accepted by
    ``explode_area_codes``. The result is the same, but each point is read and shuffled once rather
    than once per lookup.
    """
    if isinstance(lookups, DataFrame):
        return _merge_arrays(lookups, key)
    if not lookups:
        raise ValueError("there is no lookup to merge")
    source_cols = [f"_from{index}" for index in range(len(lookups))]

    def pack_values(lookup: DataFrame, source_col: str) -> DataFrame:
        require_columns(lookup, [key], "a lookup")
        return lookup.select(
            key,
            F.struct(*(lookup[f"`{name}`"] for name in lookup.drop(key).columns)).alias(
                source_col
            ),
        )

    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(pack_values, lookups, source_cols),
    )
    return _collect_lists_by_key(unioned, key, source_cols).select(
        key, *map(F.inline_outer, source_cols)
    )


def _merge_arrays(df: DataFrame, key: str) -> DataFrame:
    require_columns(df, [key], "a lookup")
    code_cols = df.drop(key).columns
    source_cols = [f"_from{index}" for index in range(len(code_cols))]

    def pack_codes(name: str, source_col: str) -> Column:
        codes = F.expr(f"IF(size(`{name}`) > 0, `{name}`, array(NULL))")
        return F.when(F.isnotnull(key) | (F.col("_slot") == source_col), codes).alias(
            source_col
        )

    # Null keys never match, so a point with a null key gets a separate row per lookup.
    exploded = df.withColumn(
        "_slot", F.explode_outer(F.when(F.isnull(key), F.lit(source_cols)))
    )
    collected = _collect_lists_by_key(
        exploded.select(key, *map(pack_codes, code_cols, source_cols)), key, source_cols
    )
    return collected.select(
        key,
        *(
            F.explode_outer(F.flatten(source_col)).alias(name)
            for name, source_col in zip(code_cols, source_cols)
        ),
    )


def _collect_lists_by_key(
    df: DataFrame, key: str, source_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the values of each source column collected into a list."""
    # Group null-key rows by their content, which also distributes them across partitions.
    df = df.withColumn(
        "_alone", F.when(F.isnull(key), F.to_json(F.struct(*source_cols)))
    )
    key_window = Window.partitionBy(key, "_alone").orderBy(key)
    # A window collects the lists twice as fast as an aggregation, which would sort and serialise them twice.
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    list_cols = (
        F.collect_list(source_col).over(unbounded_window).alias(source_col)
        for source_col in source_cols
    )
    df = spread(df, key, "_alone", density=_LOOKUP_DENSITY)
    collected = df.select(
        key, *list_cols, F.row_number().over(key_window).alias("_place")
    )
    return collected.where("_place = 1")


def filter_publishable(points: DataFrame) -> DataFrame:
    """Keep the rows with a publishable postcode. Northern Ireland postcodes may not be published."""
    return points.where(postcodes.is_publishable("postcode"))


def published_lookup(
    points: DataFrame, ground: PreparedLayers | None, layer: str
) -> DataFrame:
    """Return one row per publishable postcode, with the ``short_code`` of its area or null.

    If ``ground`` is None, ``points`` must already be deduplicated and have an array of area codes
    in a column named after the layer.
    """
    publishable = (
        filter_publishable(points).distinct() if ground else filter_publishable(points)
    )
    return locate_single_area(
        publishable, ground, {layer: "short_code"}, like=points
    ).drop(*POSITION_COLUMNS)


def build_prefix_crosswalk(
    lookup: DataFrame, code_column: str = "short_code"
) -> DataFrame:
    """Compute each area's share of the postcodes in each outward code and sector, and flag the main area."""
    cleaned = lookup.select(postcodes.clean("postcode").alias("cleaned"), code_column)
    levels = {
        "outward": postcodes.outward_code("cleaned"),
        "sector": postcodes.sector("cleaned"),
    }
    well_formed_count = F.count_if(postcodes.is_well_formed("cleaned")).alias(
        "postcodes"
    )
    sectors = (
        cleaned.withColumns(levels)
        .groupBy(*levels, code_column)
        .agg(well_formed_count)
        .where("postcodes > 0")
    )
    prefixes = sectors.unpivot(
        [code_column, "postcodes"], list(levels), "prefix_level", "prefix"
    )
    counts = prefixes.groupBy("prefix_level", "prefix", code_column).agg(
        F.sum("postcodes").alias("postcode_count")
    )

    prefix_window = Window.partitionBy("prefix_level", "prefix")
    count = F.col("postcode_count")
    rank = F.row_number().over(
        prefix_window.orderBy(F.isnull(code_column), count.desc(), code_column)
    )
    return counts.withColumns(
        {
            "share": count / F.sum(count).over(prefix_window),
            "is_main": (rank == 1) & F.isnotnull(code_column),
        }
    )


def summarise_coverage(
    points: DataFrame, ground: PreparedLayers, layers: Sequence[str], group: str
) -> DataFrame:
    """Count the points with no position and those in zero, one or several areas, per layer and ``group``.

    ``points`` must already be deduplicated.
    """
    located = containing_areas(points, ground, {layer: layer for layer in layers})
    match_counts = located.select(
        group,
        has_position().alias("placed"),
        *(F.size(layer).alias(layer) for layer in layers),
    )
    per_layer = match_counts.unpivot([group, "placed"], list(layers), "layer", "hits")
    return per_layer.groupBy("layer", group).agg(
        F.expr("count(*) AS postcode_count"),
        F.expr("count_if(NOT placed) AS no_position"),
        F.expr("count_if(placed AND hits = 0) AS in_none"),
        F.expr("count_if(placed AND hits = 1) AS in_one"),
        F.expr("count_if(placed AND hits > 1) AS in_several"),
    )


def count_shared_postcodes(
    overlaps: DataFrame, points: DataFrame, ground: PreparedLayers
) -> DataFrame:
    """Add the ``postcode_count`` inside both areas to each stored overlap (``layer``, ``code_a``, ``code_b``)."""
    overlapping_codes = overlaps.selectExpr(
        "layer", "explode(array(code_a, code_b)) AS area_code"
    )
    overlapping_bundles = ground.bundles.join(
        overlapping_codes, ["layer", "area_code"], "left_semi"
    )
    # Join against the overlapping areas only, merged into one layer with codes prefixed by their source layer.
    merged = overlapping_bundles.withColumns(
        {
            "layer": F.lit("suspects"),
            "area_code": F.expr(_QUALIFIED_CODE_TEMPLATE.format("area_code")),
        }
    )
    code_sets = containing_areas(
        points,
        PreparedLayers(ground.layers, merged, ground.grid),
        {"suspects": "codes"},
    )
    code_sets = (
        code_sets.where("size(codes) > 1")
        .groupBy("codes")
        .agg(F.count_distinct("postcode").alias("postcodes"))
    )

    qualified_a = _QUALIFIED_CODE_TEMPLATE.format("code_a")
    qualified_b = _QUALIFIED_CODE_TEMPLATE.format("code_b")
    joined = overlaps.join(
        code_sets.withColumn("member", F.explode("codes")),
        F.expr(f"member = {qualified_a}"),
        "left",
    )
    shared_count = F.expr(
        f"sum(IF(array_contains(codes, {qualified_b}), postcodes, 0)) AS postcode_count"
    )
    return joined.groupBy(*overlaps.columns).agg(shared_count)
