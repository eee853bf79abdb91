"""The range index: a postcode lookup compressed to the keys at which the area changes.

Ranges are rows of ``pos``, ``range_start`` and ``area_id``. Operations that depend on key order are
partitioned by outward code, then combined using one summary row per outward code. The postcode
format bounds both steps: an outward code spans 36^3 keys, and there are at most 36^4 outward codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.functions import postcodes
from hedgerow.operators.ranking import with_row_numbers
from hedgerow.operators.skew import skew_join
from hedgerow.session import create_local_dataframe
from hedgerow.storage import scratch
from hedgerow.storage.blocks import HashPartitionedTable

# Positions per block. Each block is encoded by one task and written as one line of a JSON array.
POSITIONS_PER_BLOCK = 10_000
# The lines that delimit the JSON document's three arrays.
_JSON_DELIMITERS = ('{"postcode_keys":[', '],"value_key":[', '],"value_values":[', "]}")
_ENTRY_COLUMNS = ("key_delta", "value_key")
_HAS_EXPLICIT_VALUE = "(value_key != 0 OR pos < 2)"


def _outward_code_expr(key: str) -> str:
    """Return SQL for a key's numeric outward code. Out-of-range keys are clamped to a bucket at either end."""
    return f"floor(least(greatest({key}, -1), {postcodes.KEY_LIMIT}) / {postcodes.KEYS_PER_OUTWARD_CODE}D) AS outward"


def build_ranges(lookup: DataFrame, code: str) -> DataFrame:
    """Build ranges of consecutive well-formed postcodes with the same ``code``, including null.

    Postcodes are deduplicated by key, keeping the smallest code, so each key counts once in ``postcode_count``.
    """
    runs = scratch.checkpoint(_runs(lookup, code), "runs")
    summaries = runs.groupBy("outward").agg(
        F.expr("max(size) AS size"),
        F.expr("count(*) AS runs"),
        F.expr("min(next_place) AS second_place"),
        F.expr("min_by(struct(area_id), run) AS first_area"),
        F.expr("max_by(struct(area_id), run) AS last_area"),
    )
    # An outward code's first run continues the previous range if both have the same area.
    cumulative = summaries.selectExpr(
        "*",
        "int(first_area <=> lag(last_area) OVER (ORDER BY outward)) AS continued",
        "sum(size) OVER (ORDER BY outward) - size AS places_before",
        "sum(size) OVER () AS all_places",
    )
    following_window = (
        "OVER (ORDER BY outward DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    next_start_expr = f"coalesce(min(places_before + IF(continued = 1, second_place, 0)) {following_window}, all_places)"
    offsets = cumulative.selectExpr(
        "outward",
        "continued",
        "sum(runs - continued) OVER (ORDER BY outward) - runs AS pos_offset",
        f"{next_start_expr} - places_before AS closing_place",
    )
    range_starts = runs.join(offsets, "outward").where("run >= continued")
    return range_starts.selectExpr(
        "pos_offset + run AS pos",
        "key AS range_start",
        "area_id",
        "coalesce(next_place, closing_place) - place AS postcode_count",
    )


def _runs(lookup: DataFrame, code: str) -> DataFrame:
    """Find runs of the same area per outward code. ``place`` and ``run`` are zero-based key and run indices."""
    cleaned = lookup.select(
        postcodes.clean("postcode").alias("cleaned"), F.col(code).alias("area_id")
    )
    # Deduplicate first, since many copies of one postcode could skew a window partition.
    entries = cleaned.select(
        postcodes.key("cleaned").alias("key"), "area_id"
    ).distinct()
    window = "OVER (PARTITION BY outward ORDER BY key, area_id NULLS LAST)"
    unique_keys = (
        entries.selectExpr("*", _outward_code_expr("key"))
        .selectExpr("*", f"key != lag(key, 1, -1) {window} AS is_first")
        .where("is_first")
    )
    flagged = unique_keys.selectExpr(
        "outward",
        "key",
        "area_id",
        f"NOT struct(area_id) <=> lag(struct(area_id)) {window} AS opens",
        f"row_number() {window} - 1 AS place",
        "count(*) OVER (PARTITION BY outward) AS size",
    )
    run_exprs = (
        f"row_number() {window} - 1 AS run",
        f"lead(place) {window} AS next_place",
    )
    return flagged.where("opens").selectExpr("* EXCEPT (opens)", *run_exprs)


def find(
    keys: DataFrame, ranges: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """As-of join each distinct ``postcode_key`` to the range with the greatest start at or below it.

    Ties between equal starts go to the greatest ``tie_breakers``. Keys below every start are dropped.
    """
    range_struct = (
        f"struct({', '.join(dict.fromkeys([*tie_breakers, *ranges.columns]))}) AS found"
    )
    starts = ranges.selectExpr(
        "range_start AS postcode_key", "false AS asked", range_struct
    )
    events = starts.union(
        keys.select("postcode_key")
        .distinct()
        .selectExpr("postcode_key", "true", "NULL")
    )
    window_spec = "PARTITION BY outward ORDER BY postcode_key, asked, found"
    forward_filled = events.selectExpr(
        "*", _outward_code_expr("postcode_key")
    ).selectExpr(
        "outward",
        "postcode_key",
        "asked AND postcode_key IS NOT NULL AS wanted",
        f"last(IF(postcode_key IS NULL, NULL, found), true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS latest",
        f"lead(asked) OVER ({window_spec}) IS NULL AS is_last",
    )
    forward_filled = scratch.checkpoint(
        forward_filled.where("wanted OR is_last"), "swept"
    )

    # Keys before the first start in their outward code fall back to the last range of an earlier one.
    preceding_window = (
        "OVER (ORDER BY outward ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    fallbacks = forward_filled.where("is_last").selectExpr(
        "outward", f"last(latest, true) {preceding_window} AS carried"
    )
    matches = (
        forward_filled.where("wanted")
        .join(fallbacks, "outward")
        .selectExpr("*", "coalesce(latest, carried) AS answer")
    )
    return matches.where("answer IS NOT NULL").select("postcode_key", "answer.*")


def last_ranges_per_outward_code(ranges: DataFrame) -> DataFrame:
    """Return the ranges with the greatest start per outward code. Only these can match keys in other outward codes."""
    with_outward = ranges.selectExpr("*", _outward_code_expr("range_start"))
    ranked = with_outward.selectExpr(
        "*", "rank() OVER (PARTITION BY outward ORDER BY range_start DESC) AS _rank"
    )
    return ranked.where("_rank = 1").select(ranges.columns)


def to_block_table(ranges: DataFrame) -> HashPartitionedTable:
    """Checkpoint ranges, hash-partitioned by outward code."""
    return HashPartitionedTable.checkpoint(
        ranges.selectExpr("*", _outward_code_expr("range_start")), "outward", "ranges"
    )


def get_candidate_ranges(
    keys: DataFrame, ranges: HashPartitionedTable, last_ranges: DataFrame
) -> DataFrame:
    """Return the ranges needed to ``find`` a small set of keys.

    These are the ranges in the keys' outward codes, plus ``last_ranges`` from ``last_ranges_per_outward_code``.
    """
    outward_codes = scratch.checkpoint(
        keys.selectExpr(_outward_code_expr("postcode_key")).distinct(), "outward"
    )
    candidates = ranges.near(outward_codes, "outward").join(
        outward_codes, "outward", "left_semi"
    )
    return candidates.drop("outward").unionByName(last_ranges)


def unpack(payloads: DataFrame) -> DataFrame:
    """Decode each ``folder``'s three arrays into ranges, keeping the encoded ``key_delta`` and ``value_key``.

    ``postcode_keys`` holds delta-encoded range starts. ``value_key`` is a one-based index into
    ``value_values``, except that from the third position on, 0 repeats the index from two positions
    earlier. Windows are partitioned by folder, so none holds more data than a single input row.
    """
    zipped = payloads.selectExpr(
        "folder",
        "posexplode_outer(arrays_zip(postcode_keys, value_key)) AS (pos, entry)",
    )
    entries = zipped.selectExpr(
        "folder", "pos", "entry.postcode_keys AS key_delta", "entry.value_key"
    )
    decoded = _decode_within_group(entries.where("key_delta IS NOT NULL"), "folder")
    exploded_values = payloads.selectExpr(
        "folder", "posexplode_outer(value_values) AS (place, area_id)"
    )
    area_ids = exploded_values.selectExpr("folder", "place + 1 AS number", "area_id")
    return decoded.join(area_ids, ["folder", "number"], "left").drop("number")


def _decode_within_group(entries: DataFrame, group_col: str) -> DataFrame:
    """Add ``range_start`` and the area index ``number``, using only each group's entries up to the current row."""
    running_window = (
        f"OVER (PARTITION BY {group_col} ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    )
    last_even, last_odd = (
        f"last(IF(pos % 2 = {parity} AND {_HAS_EXPLICIT_VALUE}, value_key, NULL), true) {running_window}"
        for parity in (0, 1)
    )
    start_expr = f"try_sum(key_delta) {running_window} AS range_start"
    number_expr = f"IF(pos % 2 = 0, {last_even}, {last_odd}) AS number"
    return entries.selectExpr("*", start_expr, number_expr)


def unpack_lines(lines: DataFrame) -> DataFrame:
    """Like ``unpack``, but decode one document written by ``pack``, given as lines of ``text`` ordered by ``place``.

    Blocks are parsed and decoded in parallel. Only a block's sum of deltas and its last explicit index
    of each parity propagate to later blocks, so global windows hold one small row per line or block.
    """
    lines = scratch.checkpoint(
        lines.withColumn("is_frame", F.col("text").isin(*_JSON_DELIMITERS)), "lines"
    )
    parts = lines.selectExpr(
        "place", "is_frame", "count_if(is_frame) OVER (ORDER BY place) - 1 AS part"
    )
    block_numbers = parts.where("NOT is_frame").selectExpr(
        "*", "row_number() OVER (PARTITION BY part ORDER BY place) - 1L n"
    )
    items = lines.join(block_numbers, "place").selectExpr(
        "part",
        "n AS block",
        "posexplode(from_json('[' || trim(LEADING ',' FROM text) || ']', 'array<string>'))",
    )
    items = scratch.checkpoint(
        items.withColumn("pos", F.expr(f"block * {POSITIONS_PER_BLOCK} + pos")), "items"
    )

    pivot_exprs = (
        F.expr(f"bigint(max(IF(part = {part}, col, NULL))) AS {name}")
        for part, name in enumerate(_ENTRY_COLUMNS)
    )
    entries = (
        items.where("part < 2")
        .repartition("block")
        .groupBy("block", "pos")
        .agg(*pivot_exprs)
    )
    last_value_exprs = (
        f"max_by(value_key, IF(pos % 2 = {parity} AND {_HAS_EXPLICIT_VALUE}, pos, NULL)) AS last{parity}"
        for parity in (0, 1)
    )
    preceding_window = (
        "OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    carry_over = (
        entries.groupBy("block")
        .agg(*map(F.expr, ["sum(key_delta) AS total", *last_value_exprs]))
        .selectExpr(
            "block",
            f"coalesce(sum(total) {preceding_window}, 0) AS start_before",
            f"array(last(last0, true) {preceding_window}, last(last1, true) {preceding_window}) AS numbers_before",
        )
    )
    decoded = (
        _decode_within_group(entries, "block")
        .join(carry_over, "block")
        .selectExpr(
            "pos",
            *_ENTRY_COLUMNS,
            "start_before + range_start AS range_start",
            "coalesce(number, numbers_before[int(pos % 2)]) AS number",
        )
    )
    area_ids = items.where("part = 2").selectExpr("pos + 1 AS number", "col AS area_id")
    return skew_join(scratch.checkpoint(decoded, "resolved"), area_ids, "number").drop(
        "number"
    )


def pack(ranges: DataFrame) -> DataFrame:
    """Encode ranges as the JSON document that ``unpack`` reads, in lines of ``text`` to be sorted by ``part`` and ``block``.

    The ranges must be materialised, and numbered consecutively from 0.
    """
    # Null sorts last, so its index is one past the end of the array.
    area_ids = with_row_numbers(
        ranges.select("area_id").distinct(), [], [F.asc_nulls_last("area_id")], "number"
    )
    area_ids = scratch.checkpoint(area_ids, "ids")
    join_inputs = (
        df.selectExpr("* EXCEPT (area_id)", "struct(area_id) AS area")
        for df in (ranges, area_ids)
    )
    numbered = skew_join(*join_inputs, "area", "inner")

    # Copy each block's last two positions into the next block, whose first two rows need them for lag().
    block_size = POSITIONS_PER_BLOCK
    block_window = "OVER (PARTITION BY block ORDER BY pos)"
    with_overlap = numbered.selectExpr(
        "*",
        f"explode(sequence(pos DIV {block_size}, (pos + 2) DIV {block_size})) AS block",
    )
    entries = with_overlap.selectExpr(
        "block",
        "pos",
        f"string(range_start - lag(range_start, 1, 0) {block_window}) AS key_delta",
        f"string(IF(number = lag(number, 2) {block_window}, 0, number)) AS value_key",
    ).where(f"block = pos DIV {block_size}")

    json_ids = area_ids.where("area_id IS NOT NULL").selectExpr(
        "number", "to_json(array(area_id)) AS json"
    )
    items = entries.selectExpr(
        "pos", "stack(2, 0, key_delta, 1, value_key) AS (part, item)"
    ).union(
        json_ids.selectExpr("number - 1", "2", "substring(json, 2, length(json) - 2)")
    )
    text_expr = "IF(min(pos) > 0, ',', '') || array_join(sort_array(collect_list(struct(pos, item))).item, ',') AS text"
    lines = items.groupBy("part", F.expr(f"pos DIV {block_size} AS block")).agg(
        F.expr(text_expr)
    )
    delimiter_rows = [(part, -1, text) for part, text in enumerate(_JSON_DELIMITERS)]
    return lines.union(
        create_local_dataframe(
            ranges.sparkSession, delimiter_rows, "part int, block bigint, text string"
        )
    )
