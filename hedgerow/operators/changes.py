"""Apply a change feed of added, moved and terminated postcodes.

Changes may be late, duplicated or out of order. They are applied in ``effective_at`` order,
and the highest ``change_id`` breaks ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.locate import POSITION_COLUMNS, locate_single_area


def _changes_to_states(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "postcode",
        "effective_at",
        "change_id",
        "change_type = 'end' AS deleted",
        *POSITION_COLUMNS,
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest position, ``last_change_id`` and ``deleted`` flag for each changed postcode.

    This is a plain aggregation, so a streaming query keeps one state row per postcode.
    """
    latest_struct = F.max(
        F.struct("effective_at", "change_id", "deleted", *POSITION_COLUMNS)
    ).alias("latest")
    latest = (
        _changes_to_states(changes)
        .groupBy("postcode")
        .agg(latest_struct)
        .select("postcode", "latest.*")
    )
    return latest.selectExpr(
        "postcode", *POSITION_COLUMNS, "change_id AS last_change_id", "deleted"
    )


def upsert(
    target: DataFrame, updates: DataFrame, key: str | list[str] = "postcode"
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``, removing rows flagged as ``deleted``."""
    unchanged = target.join(updates, key, "left_anti").select(target.columns)
    return unchanged.unionByName(updates.where("NOT deleted").select(target.columns))


def diff_lookup(
    lookup: DataFrame, updates: DataFrame, code_col: str = "short_code"
) -> DataFrame:
    """Return the postcodes that would be ``added``, ``removed`` or ``reassigned`` by upserting into a lookup."""
    old = lookup.selectExpr("postcode", f"{code_col} AS old_code", "true AS known")
    new = updates.selectExpr(
        "postcode", f"IF(deleted, NULL, {code_col}) AS new_code", "deleted"
    )
    outcome = """
        CASE WHEN deleted THEN IF(known, 'removed', NULL) WHEN known IS NULL THEN 'added'
             WHEN NOT old_code <=> new_code THEN 'reassigned' END AS outcome
    """
    diff = new.join(old, "postcode", "left").selectExpr(
        "postcode", outcome, "old_code", "new_code"
    )
    return diff.where("outcome IS NOT NULL")


def build_area_history(
    points: DataFrame, changes: DataFrame, prepared_layers: PreparedLayers, layer: str
) -> DataFrame:
    """Build an SCD Type 2 history: the maximal periods in which a postcode was live with one (nullable) ``area_code``.

    ``valid_from`` is inclusive and null for the initial ``points``; ``valid_to`` is exclusive and
    null while a period is open.

    Periods are first computed per day. Only each day's first and last periods share the postcode-wide
    window partition, so a postcode with very many changes cannot overload a task.
    """
    initial = points.selectExpr(
        "postcode", "0L AS change_id", "false AS deleted", *POSITION_COLUMNS
    )
    latest_aggs = (
        F.expr(f"max_by({name}, change_id) AS {name}")
        for name in ("deleted", *POSITION_COLUMNS)
    )
    events = _changes_to_states(changes).unionByName(initial, allowMissingColumns=True)
    deduplicated = events.groupBy("postcode", "effective_at").agg(*latest_aggs)
    located = locate_single_area(
        deduplicated, prepared_layers, {layer: "area_code"}, like=events
    )
    state = "struct(deleted, IF(deleted, NULL, area_code) AS area_code) AS state"

    day_window = "OVER (PARTITION BY postcode, date(valid_from) ORDER BY valid_from)"
    daily_periods = (
        located.selectExpr("postcode", "effective_at AS valid_from", state)
        .selectExpr("*", f"lag(state) {day_window} AS before")
        .where("NOT state <=> before")
        .selectExpr("*", f"lead(valid_from) {day_window} AS until")
    )

    # A period that is neither first nor last in its day is already complete, so it gets its own window partition.
    cross_day_partition = "PARTITION BY postcode, IF(before IS NOT NULL AND until IS NOT NULL, valid_from, NULL)"
    previous_state = (
        f"coalesce(before, lag(state) OVER ({cross_day_partition} ORDER BY valid_from))"
    )
    next_start = f"lead(IF(is_new, valid_from, until)) IGNORE NULLS OVER ({cross_day_partition} ORDER BY valid_from)"
    return (
        daily_periods.selectExpr("*", f"NOT state <=> {previous_state} AS is_new")
        .selectExpr("*", f"coalesce(until, {next_start}) AS valid_to")
        .where("is_new AND NOT state.deleted")
        .select("postcode", "valid_from", "valid_to", "state.area_code")
    )
