"""Fuzzy matching of misspelt names to lookup list entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.harmonise import get_latest_entries
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Most misspellings are within this edit distance, and a first pass at this limit compares far fewer pairs.
INITIAL_EDIT_DISTANCE = 2


def find_unmatched_names(
    names: DataFrame,
    lookups: DataFrame,
    lists: Mapping[str, Sequence[str]],
    max_distance: int,
) -> DataFrame:
    """Return each ``name`` that is missing from a list, with the closest unmatched entry of that list.

    ``lists`` maps each list to check to its fallback lists. A name on a fallback list counts as found.
    """
    seat_names = (
        names.select("name")
        .where("name IS NOT NULL")
        .distinct()
        .withColumn("is_seat", F.lit(True))
    )
    list_structs = ", ".join(
        f"struct('{name}' AS list_name, {name} AS entry, coalesce({', '.join([name, *fallbacks])}) IS NOT NULL AS found)"
        for name, fallbacks in lists.items()
    )
    all_names = seat_names.join(get_latest_entries(lookups), "name", "full")
    exploded = all_names.selectExpr("name", "is_seat", f"inline(array({list_structs}))")
    unmatched = scratch.checkpoint(
        exploded.where("IF(is_seat, NOT found, entry IS NOT NULL)"), "names"
    )
    missing = unmatched.where("is_seat").select("list_name", "name")
    candidates = unmatched.where("is_seat IS NULL").selectExpr(
        "list_name", "name AS suggestion", "entry.entry_value AS suggested_code"
    )

    matched = _find_closest_matches(
        missing, candidates, min(INITIAL_EDIT_DISTANCE, max_distance)
    )
    if max_distance > INITIAL_EDIT_DISTANCE:
        matched = scratch.checkpoint(matched, "matched")
        second_pass = _find_closest_matches(
            matched.where("best IS NULL").drop("best"), candidates, max_distance
        )
        matched = matched.where("best IS NOT NULL").unionByName(second_pass)
    return matched.select(
        "list_name", "name", "best.suggestion", "best.distance", "best.suggested_code"
    )


def _find_closest_matches(
    names: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Add each name's ``best`` candidate from the same list within ``max_edits`` edits, ignoring case.

    Each candidate is split into ``max_edits + 2`` segments. In any match, some two segments ``i`` and
    ``j`` are unchanged, with at most ``i`` edits before them, ``j - i - 1`` between and
    ``max_edits + 1 - j`` after. This extends the single-segment argument of Li, Deng, Wang and Feng
    (2011). Joining segment pairs to the substrings at those positions therefore finds every match,
    with far fewer false positives than joining on single segments.
    """
    segment_indices = (
        f"explode(sequence(0, {max_edits})) AS i",
        f"explode(sequence(1, {max_edits + 1})) AS j",
    )

    def start_expr(segment: str) -> str:
        return f"int(size * ({segment}) DIV {max_edits + 2})"

    def signature_expr(column: str, *shifts: str) -> str:
        substrings = (
            f"substring({column}, {start_expr(segment)} + {shift} + 1, {start_expr(f'{segment} + 1')} - {start_expr(segment)})"
            for segment, shift in zip("ij", shifts)
        )
        return f"xxhash64(list_name, size, i, j, {', '.join(substrings)}) AS signature"

    candidate_signatures = (
        candidates.selectExpr("*", "lower(suggestion) AS known")
        .selectExpr("*", "length(known) AS size", *segment_indices)
        .where("i < j")
        .selectExpr(
            signature_expr("known", "0", "0"), "known", "suggestion", "suggested_code"
        )
    )
    name_signatures = (
        names.selectExpr("*", "lower(name) AS text", *segment_indices)
        .where("i < j")
        .selectExpr("*", "explode(sequence(-i, i)) AS shift_i")
        .selectExpr(
            "*",
            "explode(sequence(shift_i - (j - i - 1), shift_i + (j - i - 1))) AS shift_j",
        )
        .selectExpr(
            "*",
            f"explode(sequence(shift_j - ({max_edits + 1} - j), shift_j + ({max_edits + 1} - j))) AS growth",
        )
        .selectExpr("*", "length(text) - growth AS size")
        .where(
            f"size >= 0 AND {start_expr('i')} + shift_i >= 0 AND {start_expr('j')} + shift_j >= 0"
        )
        .selectExpr(
            signature_expr("text", "shift_i", "shift_j"), "list_name", "name", "text"
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded signatures and could trigger a broadcast.
    pairs = skew_join(
        name_signatures, candidate_signatures, "signature", "inner", strategy="merge"
    )
    pairs = pairs.withColumn("distance", F.levenshtein("text", "known", max_edits))
    best_match = F.expr(
        "min(IF(distance >= 0, struct(distance, suggestion, suggested_code), NULL)) AS best"
    )
    return names.join(
        pairs.groupBy("list_name", "name").agg(best_match),
        ["list_name", "name"],
        "left",
    )
