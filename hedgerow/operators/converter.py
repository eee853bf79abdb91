"""Convert free-text postcodes to areas using a range index, and report on the results.

The reports take the output of ``Converter.with_areas``. Rows with the same ``line_id`` are duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedgerow.functions import postcodes
from hedgerow.operators import range_index
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Output types a line can request in addition to "id", and the default if it specifies none.
ATTRIBUTES = ("name", "gss_code", "three_code", "name_cy")
DEFAULT_OUTPUT = "name"


def with_postcode_keys(
    lines: DataFrame, text_col: str = "raw_text", check_shape: bool = True
) -> DataFrame:
    """Add the ``cleaned`` text, the ``well_formed`` and ``excluded`` flags, and the ``postcode_key``."""
    derived_cols = {
        "well_formed": postcodes.is_well_formed("cleaned"),
        "excluded": postcodes.is_excluded("cleaned"),
        "postcode_key": postcodes.key("cleaned", check_shape),
    }
    return lines.withColumn("cleaned", postcodes.clean(text_col)).withColumns(
        derived_cols
    )


@dataclass(frozen=True)
class Converter:
    """Postcode lookup over ranges (``folder``, ``pos``, ``range_start``, ``area_id``) and per-folder area attributes."""

    ranges: DataFrame
    attributes: DataFrame
    check_shape: bool = True

    def with_areas(self, lines: DataFrame, text_col: str = "raw_text") -> DataFrame:
        """Add the ``with_postcode_keys`` columns and ``area_id``, which is null for unmatched lines.

        A well-formed postcode that does not exist gets the area of the preceding postcode.
        """
        keyed = with_postcode_keys(lines, text_col, self.check_shape)
        return skew_join(keyed, self._answers(keyed).drop("folder"), "postcode_key")

    def convert(
        self,
        lines: DataFrame,
        text_col: str = "raw_text",
        output_type_col: str = "output_type",
    ) -> DataFrame:
        """Like ``with_areas``, but also add ``result``: the ID or attribute named in ``output_type_col``."""
        keyed = with_postcode_keys(lines, text_col, self.check_shape)
        lookup = self._answers(keyed).join(
            self.attributes, ["folder", "area_id"], "left"
        )
        choices = F.struct(F.col("area_id").alias("id"), *ATTRIBUTES).alias("_choices")
        joined = skew_join(
            keyed, lookup.select("postcode_key", "area_id", choices), "postcode_key"
        )
        output_type = F.coalesce(output_type_col, F.lit(DEFAULT_OUTPUT))
        result = F.coalesce(
            *(
                F.when(output_type == name, F.col("_choices")[name])
                for name in ("id", *ATTRIBUTES)
            )
        )
        return joined.withColumn("result", result).drop("_choices")

    def _answers(self, keyed: DataFrame) -> DataFrame:
        """Look up each distinct key once in the range index, however many lines share it."""
        ranges = self.ranges.select("folder", "pos", "range_start", "area_id")
        return range_index.find(keyed, ranges, ["folder", "pos"]).select(
            "postcode_key", "folder", "area_id"
        )


def join_as_of(
    lines: DataFrame, history: DataFrame, code_col: str, time_col: str = "pasted_at"
) -> DataFrame:
    """Add each line's ``code_col`` as of its ``time_col``, and a ``status`` that explains any missing code.

    ``history`` holds periods [``valid_from``, ``valid_to``), where null means unbounded. Only exact postcode
    matches count. If several stored postcodes normalise to the same key, the smallest code valid at that time is used.
    """
    keyed = with_postcode_keys(lines).selectExpr(
        "*", f"struct(postcode_key, {time_col} AS at) AS question"
    )
    lookup_keys = scratch.checkpoint(
        keyed.select("question.*").dropna().distinct(), "asked"
    )
    periods = with_postcode_keys(history, "postcode").join(
        lookup_keys.select("postcode_key").distinct(), "postcode_key"
    )
    periods = periods.selectExpr(
        "postcode_key", "postcode", "valid_from", "valid_to", f"{code_col} AS code"
    )
    states = _states_at(lookup_keys, scratch.checkpoint(periods, "periods"))
    matches = states.groupBy(F.struct("postcode_key", "at").alias("question")).agg(
        F.expr("any(state.live IS TRUE) AS live"),
        F.expr("min(IF(state.live, state.code, NULL)) AS code"),
    )
    status = """
        CASE WHEN NOT well_formed THEN 'malformed' WHEN excluded THEN 'excluded' WHEN live IS NULL THEN 'unknown'
             WHEN NOT live THEN 'not_live' WHEN code IS NULL THEN 'no_seat' ELSE 'converted' END AS status
    """
    return skew_join(keyed, matches, "question").selectExpr(
        *lines.columns, status, f"code AS {code_col}"
    )


def _states_at(lookup_keys: DataFrame, periods: DataFrame) -> DataFrame:
    """For each ``postcode_key`` and timestamp ``at``, return the ``state`` of every stored postcode with that key.

    Instead of joining each timestamp to all periods of its postcode, sort it with the period starts and ends and
    forward-fill the state day by day. A postcode with very many lookups and changes then cannot overload a task.
    """
    key_cols = ["postcode_key", "postcode"]
    # At equal timestamps, period ends sort first, then period starts, then lookups.
    ends = periods.dropna(subset="valid_to").selectExpr(
        *key_cols, "valid_to", "0", "struct(false AS live, code)"
    )
    starts = periods.selectExpr(
        *key_cols, "valid_from", "1", "struct(true AS live, code)"
    )
    lookups = skew_join(
        lookup_keys, periods.select(key_cols).distinct(), "postcode_key", "inner"
    )
    events = (
        ends.union(starts)
        .union(lookups.selectExpr(*key_cols, "at", "2", "NULL"))
        .toDF(*key_cols, "at", "turn", "state")
    )
    events = events.withColumn("day", F.to_date("at"))

    end_of_day = events.groupBy("postcode", "day").agg(
        F.expr("max_by(state, IF(turn < 2, (at, turn), NULL)) AS evening")
    )
    prior_days_window = "PARTITION BY postcode ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    start_of_day = end_of_day.selectExpr(
        "postcode", "day", f"last(evening, true) OVER ({prior_days_window}) AS morning"
    )
    intraday_state = "last(state, true) OVER (PARTITION BY postcode, day ORDER BY at, turn ROWS UNBOUNDED PRECEDING) AS today"
    filled = (
        events.selectExpr("*", intraday_state)
        .where("turn = 2")
        .join(start_of_day, ["postcode", "day"])
    )
    return filled.selectExpr("postcode_key", "at", "coalesce(today, morning) AS state")


def quality(results: DataFrame) -> DataFrame:
    """Count the converted lines per ``list_id``, and the remaining lines by their first failure reason."""
    outcomes = {
        "blank": "coalesce(cleaned, '') = ''",
        "malformed": "cleaned != '' AND NOT well_formed",
        "excluded": "well_formed AND excluded",
        "no_area": "postcode_key IS NOT NULL AND area_id IS NULL",
        "converted": "area_id IS NOT NULL",
    }
    flagged = results.selectExpr(
        "line_id",
        "list_id",
        *(f"{condition} AS {name}" for name, condition in outcomes.items()),
    )
    counts = (F.count_if(name).alias(name) for name in outcomes)
    per_list = (
        flagged.distinct()
        .groupBy("list_id")
        .agg(F.count("*").alias("line_count"), *counts)
    )
    return per_list.selectExpr("*", "converted / line_count AS converted_share")


def _distinct_converted_lines(results: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated lines that matched an area, with their IDs and the given columns."""
    return (
        results.where("area_id IS NOT NULL")
        .select("line_id", "list_id", "area_id", *columns)
        .distinct()
    )


def count_by_area(results: DataFrame) -> DataFrame:
    """Count lines and distinct postcodes per ``list_id`` and area, with the area's share and rank within the list."""
    converted = _distinct_converted_lines(results, "postcode_key")
    counts = converted.groupBy("list_id", "area_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("postcode_key").alias("postcode_count"),
    )
    # Each window partition has at most one row per area in the index, regardless of list size.
    list_window = Window.partitionBy("list_id")
    share = F.col("line_count") / F.sum("line_count").over(list_window)
    rank = F.row_number().over(list_window.orderBy(F.desc("line_count"), "area_id"))
    return counts.withColumns({"share": share, "area_rank": rank})


def find_inferred_postcodes(results: DataFrame, points: DataFrame) -> DataFrame:
    """Return postcodes that matched an area but are missing from ``points``, with usage statistics."""
    converted = _distinct_converted_lines(results, "cleaned", "pasted_at")
    usage = converted.groupBy("cleaned", "area_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("list_id").alias("list_count"),
        F.min("pasted_at").cast("date").alias("first_day"),
    )
    # Use a sort-merge join: the point table is far larger in memory than on disk, so it must not be auto-broadcast.
    known_postcodes = (
        points.select(postcodes.clean("postcode").alias("cleaned"))
        .distinct()
        .hint("merge")
    )
    return usage.join(known_postcodes, "cleaned", "left_anti")


def estimate_distinct_postcodes(results: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct postcode counts per ``area_id``, with a grand total under null.

    HyperLogLog sketches with 2^14 registers have a standard error below 1% and stay small for
    areas with few postcodes.
    """
    converted = results.where("area_id IS NOT NULL")
    return converted.rollup("area_id").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("postcode_key", 14)).alias(
            "postcode_estimate"
        ),
    )
