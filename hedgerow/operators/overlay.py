"""Polygon overlays: find which areas intersect and measure their overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels import pieces
from hedgerow.operators import reshape
from hedgerow.operators.bundles import sum_over_pairs
from hedgerow.operators.grid import Grid
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.layers import Layers
from hedgerow.operators.mask import Mask
from hedgerow.operators.pairs import PAIR_KEY, Pair, pair_filter_expr
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Overlaps below this share of an area are treated as slivers caused by misaligned boundaries.
SLIVER_SHARE = 0.01
# Approximate bounds on the floating-point error of trapezoid sums, in square metres and as a share.
AREA_TOLERANCE = 1e-8
SHARE_TOLERANCE = 1e-11

# In an overlay, a layer's mask is an extra single-area layer, named after the layer plus this suffix.
_MASK_MARKER = "\tmask"


def _overlay_pairs(bundles: DataFrame, grid: Grid, pairs: Sequence[Pair]) -> DataFrame:
    """Compute ``overlap_area`` for all layer pairs in one join. Pairs requested both ways are computed once."""
    pairs = list(dict.fromkeys(pairs))
    bidirectional = [
        pair for index, pair in enumerate(pairs) if pair[::-1] in pairs[index + 1 :]
    ]
    overlaps = sum_over_pairs(
        bundles,
        grid,
        pieces.shared_area,
        [pair for pair in pairs if pair[::-1] not in bidirectional],
    )
    overlaps = overlaps.where(F.col("total") > AREA_TOLERANCE).withColumnRenamed(
        "total", "overlap_area"
    )
    if not bidirectional:
        return overlaps
    swapped = zip(("right_layer", "left_layer", "right_code", "left_code"), PAIR_KEY)
    forward = ", ".join(PAIR_KEY)
    backward = ", ".join(f"{source} AS {name}" for source, name in swapped)
    directions = f"slice(array(struct({forward}), struct({backward})), 1, IF({pair_filter_expr(*bidirectional)}, 2, 1))"
    return overlaps.selectExpr(f"inline({directions})", "overlap_area")


def _bundles_for_pairs(ground: PreparedLayers, pairs: Sequence[Pair]) -> DataFrame:
    ground.layers.require_metric()
    return ground.bundles_of(*sorted({layer for pair in pairs for layer in pair}))


def _with_total_area(
    overlaps: DataFrame, bundles: DataFrame, side: str, name: str
) -> DataFrame:
    join_keys = {"layer": f"{side}_layer", "area_code": f"{side}_code"}
    total_areas = (
        bundles.groupBy(*join_keys)
        .agg(F.sum("area").alias(name))
        .withColumnsRenamed(join_keys)
    )
    return overlaps.join(total_areas, list(join_keys.values()))


def compute_overlap_areas(
    ground: PreparedLayers, pairs: Sequence[Pair], min_area: float = 0.0
) -> DataFrame:
    """Return each ``overlap_area`` above ``min_area``, with the total ``left_area`` and ``right_area``."""
    bundles = _bundles_for_pairs(ground, pairs)
    overlaps = _overlay_pairs(bundles, ground.grid, pairs).where(
        F.col("overlap_area") > min_area + AREA_TOLERANCE
    )
    for side in ("left", "right"):
        overlaps = _with_total_area(overlaps, bundles, side, f"{side}_area")
    return overlaps.withColumn(
        "overlap_area", F.least("overlap_area", "left_area", "right_area")
    )


def area_overlap(
    ground: PreparedLayers,
    pairs: Sequence[Pair],
    mask: Mask | None,
    min_share: float = SLIVER_SHARE,
) -> DataFrame:
    """Compute the share of each left area that lies in each right area, for directed layer pairs.

    Given the right layers' ``mask``, the denominator is the part of the left area within that mask,
    so sea included in only one layer does not dilute the shares. If ``mask`` is None, the whole left
    area is used. Shares below ``min_share`` are dropped, and the rest are not renormalised.
    """
    bundles = _bundles_for_pairs(ground, pairs)
    if mask:
        overlaps = _overlay_pairs_with_masks(bundles, ground.grid, pairs, mask)
    else:
        overlaps = _with_total_area(
            _overlay_pairs(bundles, ground.grid, pairs),
            bundles,
            "left",
            "original_area",
        )
    capped_overlap = "least(overlap_area, original_area)"
    return overlaps.where(
        f"overlap_area / original_area >= {min_share - SHARE_TOLERANCE}D"
    ).selectExpr(
        *PAIR_KEY,
        f"{capped_overlap} AS overlap_area",
        "original_area",
        f"greatest({capped_overlap} / original_area, {min_share}D) AS percentage_overlap_area",
    )


def _overlay_pairs_with_masks(
    bundles: DataFrame, grid: Grid, pairs: Sequence[Pair], mask: Mask
) -> DataFrame:
    """Run ``_overlay_pairs``, adding each left area's ``original_area`` within the right mask from the same join."""
    mask_bundles = mask.bundles().selectExpr(
        "* EXCEPT (layer)",
        f"layer || '{_MASK_MARKER}' AS layer",
        f"'{_MASK_MARKER}' AS area_code",
    )
    mask_pairs = [(left, right + _MASK_MARKER) for left, right in pairs]
    overlaps = _overlay_pairs(
        bundles.drop("hull").unionByName(mask_bundles), grid, [*pairs, *mask_pairs]
    )
    left_area_window = (
        f"PARTITION BY left_layer, replace(right_layer, '{_MASK_MARKER}'), left_code"
    )
    masked_area = f"max(IF(right_code = '{_MASK_MARKER}', overlap_area, NULL)) OVER ({left_area_window}) AS original_area"
    return overlaps.selectExpr("*", masked_area).where(
        f"right_code != '{_MASK_MARKER}'"
    )


def share_histogram(overlaps: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Return the area pair count, distinct left area count and total overlap per layer pair and share bucket.

    ``share_from`` is the bucket's lower bound, either 0 or one of ``bounds``.
    """
    bound_exprs = (
        f"IF(percentage_overlap_area >= {bound - SHARE_TOLERANCE}D, {bound}D, 0D)"
        for bound in bounds
    )
    bucket = F.expr(f"greatest(0D, {', '.join(bound_exprs)}) AS share_from")
    return overlaps.groupBy("left_layer", "right_layer", bucket).agg(
        F.expr("count(*) AS pair_count"),
        F.expr("count(DISTINCT left_code) AS left_area_count"),
        F.expr("sum(overlap_area) AS overlap_area"),
    )


def join_intersecting(ground: PreparedLayers, left: str, right: str) -> DataFrame:
    """Left join each left area to every right area that it overlaps or touches."""
    intersecting = sum_over_pairs(
        ground.bundles_of(left, right),
        ground.grid,
        pieces.touch,
        [(left, right)],
        touching=True,
    )
    left_codes = ground.layers.only(left).areas.selectExpr("area_code AS left_code")
    return left_codes.join(
        intersecting.select("left_code", "right_code"), "left_code", "left"
    )


def find_overlaps_within_layers(ground: PreparedLayers, min_area: float) -> DataFrame:
    """Return area pairs ``code_a`` < ``code_b`` in the same ``layer`` whose ``overlap_area`` exceeds ``min_area``."""
    ground.layers.require_metric()
    overlaps = sum_over_pairs(ground.bundles, ground.grid, pieces.shared_area, None)
    return overlaps.where(F.col("total") > min_area + AREA_TOLERANCE).selectExpr(
        "left_layer AS layer",
        "left_code AS code_a",
        "right_code AS code_b",
        "total AS overlap_area",
    )


def remove_overlaps(ground: PreparedLayers) -> Layers:
    """Subtract from each area any part also covered by an area of the same layer with a smaller code.

    Areas without overlaps keep their geometry byte for byte. Fully covered areas get a null geometry.
    """
    areas = ground.layers.areas
    keys = ["layer", "area_code"]
    overlaps = scratch.checkpoint(find_overlaps_within_layers(ground, 0.0), "overlaps")
    conflicts = overlaps.selectExpr(
        "layer", "code_b AS area_code", "struct(layer, code_a AS area_code) AS winner"
    )
    priority_areas = areas.selectExpr(
        "struct(layer, area_code) AS winner", "geometry"
    ).join(conflicts, "winner", "left_semi")
    erase_shapes = scratch.checkpoint(
        skew_join(
            conflicts, reshape.make_valid(priority_areas), "winner", "inner", "merge"
        ),
        "taken",
    )
    areas_to_trim = areas.join(
        reshape.collect_shapes(erase_shapes, keys)
        .withColumnRenamed("geometry", "taken")
        .hint("merge"),
        keys,
    )
    trimmed = reshape.cut(
        scratch.checkpoint(areas_to_trim, "losers"), "taken", keep_within=False
    ).select(areas.columns)
    updated = (
        conflicts.select(keys).distinct().join(trimmed.hint("merge"), keys, "left")
    )
    return Layers(
        areas.join(conflicts, keys, "left_anti").unionByName(updated),
        ground.layers.epsg,
    )
