"""Validate, profile and compare tables before release."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType

from hedgerow.functions.sql_text import is_in_sql, quoted
from hedgerow.operators.ranking import with_row_numbers
from hedgerow.session import create_local_dataframe

# A string column with at most this many distinct values is inferred to be an enum.
MAX_ENUM_VALUES = 12
# A declared enum column with more than this many distinct values is rejected.
MAX_DECLARED_VALUES = 100_000
CHANGE_COUNTS = ("old_rows", "new_rows", "rows_added", "rows_removed", "rows_changed")


@dataclass(frozen=True)
class ValidationRule:
    """A SQL count expression over a table and its expected value."""

    name: str
    observed: str
    expected: int = 0

    @classmethod
    def row_count(cls, name: str, expected: int, **filters: str) -> ValidationRule:
        """Check the row count, optionally counting only rows whose columns equal the given values."""
        predicate = " AND ".join(
            f"{column} = {quoted(value)}" for column, value in filters.items()
        )
        return cls(name, f"count_if({predicate})" if filters else "count(*)", expected)

    @classmethod
    def filled(cls, name: str, column: str) -> ValidationRule:
        return cls(name, f"count_if({column} IS NULL)")

    @classmethod
    def unique(cls, column: str) -> ValidationRule:
        """Check that a column is unique. Each duplicate and each null counts as a violation."""
        return cls(f"unique_{column}", f"count(*) - count(DISTINCT {column})")

    @classmethod
    def one_of(cls, column: str, allowed: Iterable[str]) -> ValidationRule:
        return cls(f"enum_{column}", f"count_if(NOT {is_in_sql(column, allowed)})")


def validate(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Evaluate all rules in one pass and return one row per rule. Failures are reported, not raised."""
    rule_structs = ", ".join(
        f"struct({quoted(r.name)} AS a, {r.observed} AS b, bigint({r.expected}) AS c)"
        for r in rules
    )
    results = df.selectExpr(f"array({rule_structs}) AS results").selectExpr(
        "inline(results)"
    )
    return results.toDF("rule", "observed", "expected").selectExpr(
        "*", "observed = expected AS passed"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per column, ranked by descending frequency."""
    counts = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value_text")
        .where("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"))
    )
    return with_row_numbers(
        counts, ["column_name"], [F.desc("row_count"), "value_text"], "value_rank"
    )


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    null_count: int
    distinct_count: int
    is_unique: bool
    example: str | None
    enum: list[str] | None


@dataclass(frozen=True)
class TableProfile:
    """Data package metadata for a table of string and numeric columns."""

    row_count: int
    content_hash: str
    """Hash of the table's contents, independent of row order and file layout."""
    fields: list[Field]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        enum_columns: Sequence[str] | None = None,
        evaluate_agg: Callable[[Column], Row] | None = None,
    ) -> TableProfile:
        """Profile a table in two passes; the first finds the columns with low enough cardinality to enumerate.

        Each pass collects one small entry per column. If ``enum_columns`` is given, only those columns
        are enumerated. Binary columns are treated as strings with an empty example. A caller that already
        scans the rows can use that scan as the second pass by supplying ``evaluate_agg``, which returns
        the value of an aggregate over them.
        """
        is_numeric = [isinstance(field.dataType, NumericType) for field in df.schema]
        columns = [f"`{name.replace('`', '``')}`" for name in df.columns]
        values = df.selectExpr(
            f"posexplode(array({', '.join(f'string({c})' for c in columns)}))"
        )
        # Hash long values, such as geometries, so that only the digest is shuffled.
        values = values.selectExpr(
            "pos", "IF(octet_length(col) < 64, col, sha2(col, 256)) AS col"
        )
        distinct_counts = dict(
            values.where("col IS NOT NULL").distinct().groupBy("pos").count().collect()
        )

        def build_stats_expr(index: int, column: str) -> str:
            field = df.schema[index]
            count = distinct_counts.get(index, 0)
            is_enum = (
                not is_numeric[index] and count <= MAX_ENUM_VALUES
                if enum_columns is None
                else field.name in enum_columns
            )
            if is_enum and count > MAX_DECLARED_VALUES:
                raise ValueError(
                    f"{field.name} has {count} different values, too many for a descriptor to list"
                )
            enum_expr = (
                f"sort_array(collect_set(string({column})))"
                if is_enum and count
                else "NULL"
            )
            min_expr = (
                "''" if isinstance(field.dataType, BinaryType) else f"min({column})"
            )
            return f"struct(count_if({column} IS NULL) AS nulls, {min_expr} AS least, {enum_expr} AS enum)"

        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = f"xxhash64({', '.join(f'{c} IS NULL, {c}' for c in columns)})"
        total_exprs = "count(*)", f"sum(CAST({row_hash} AS DECIMAL(38, 0)))"
        summary = F.struct(
            *map(
                F.expr,
                [
                    *total_exprs,
                    *(build_stats_expr(*entry) for entry in enumerate(columns)),
                ],
            )
        )
        row_count, hash_sum, *column_stats = (
            evaluate_agg(summary) if evaluate_agg else df.select(summary).first()[0]
        )
        fields = []
        for index, (name, (null_count, min_value, enum)) in enumerate(
            zip(df.columns, column_stats)
        ):
            field_type, count = (
                "number" if is_numeric[index] else "string"
            ), distinct_counts.get(index, 0)
            fields.append(
                Field(
                    name,
                    field_type,
                    null_count,
                    count,
                    count == row_count,
                    _as_text(min_value),
                    enum,
                )
            )
        return cls(
            row_count,
            hashlib.sha256(f"{df.dtypes} {row_count} {hash_sum}".encode()).hexdigest()[
                :32
            ],
            fields,
        )

    def descriptor(self, file_name: str) -> dict:
        """Build a resource descriptor in the style of the Frictionless Data Package standard."""
        fields = [
            {
                "name": field.name,
                "type": field.type,
                "constraints": {"unique": field.is_unique}
                | ({"enum": field.enum} if field.enum else {}),
                "example": field.example,
            }
            for field in self.fields
        ]
        name, _, suffix = file_name.rpartition(".")
        resource = {"name": name.lower(), "path": file_name, "format": suffix}
        return resource | {
            "row_count": self.row_count,
            "hash": self.content_hash,
            "schema": {"fields": fields},
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the profile as a DataFrame with one row per profiled column."""

        def to_row(field: Field) -> tuple:
            stats = (
                self.row_count,
                field.null_count,
                field.distinct_count,
                field.is_unique,
            )
            enum = "|".join(field.enum) if field.enum else None
            return (
                field.name,
                field.type,
                *stats,
                field.example,
                enum,
                self.content_hash,
            )

        schema = """column_name string, field_type string, row_count bigint, null_count bigint, distinct_count bigint,
                    is_unique boolean, example string, enum_values string, content_hash string"""
        return create_local_dataframe(spark, map(to_row, self.fields), schema)


def _as_text(value: object) -> str | None:
    if isinstance(value, float):
        return np.format_float_positional(value, trim="-")
    return None if value is None else str(value)


def diff_versions(
    old: DataFrame, new: DataFrame, key: str, unchanged_row_count: int = 0
) -> DataFrame:
    """Classify each field of either version as ``added``, ``removed``, ``changed`` or ``unchanged``.

    Rows are joined on a unique ``key``. For the key field, ``values_changed`` counts keys present in
    only one version; for other fields, it counts matched rows that differ. ``unchanged_row_count`` is
    the number of additional rows already known to be identical in both versions.
    """
    before = old.selectExpr("*", "true AS _in_old").alias("old")
    after = new.selectExpr("*", "true AS _in_new").alias("new")

    def build_diff_expr(name: str) -> str:
        changed_count = "bigint(NULL)"
        status = "'removed'" if name in old.columns else "'added'"
        if name in old.columns and name in new.columns:
            differs = f"_in_old AND _in_new AND NOT old.`{name}` <=> new.`{name}`"
            changed_count = (
                "count_if(_in_old IS NULL OR _in_new IS NULL)"
                if name == key
                else f"count_if({differs})"
            )
            status = f"IF({changed_count} > 0, 'changed', 'unchanged')"
        return f"struct({quoted(name)} AS field_name, {status} AS status, {changed_count} AS values_changed)"

    totals = before.join(
        after, F.expr(f"old.`{key}` = new.`{key}`"), "full"
    ).selectExpr(
        f"array({', '.join(map(build_diff_expr, dict.fromkeys(old.columns + new.columns)))}) AS fields",
        f"count(_in_old) + {unchanged_row_count} AS old_rows",
        f"count(_in_new) + {unchanged_row_count} AS new_rows",
    )
    return totals.selectExpr("inline(fields)", "old_rows", "new_rows")


def count_changes(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row of ``CHANGE_COUNTS``, joining rows on a unique key and comparing their common columns."""
    common_columns = [f"`{name}`" for name in old.columns if name in new.columns]
    key_expr = f"struct({', '.join(f'`{name}`' for name in key_columns)}) AS key"
    before, after = (
        df.selectExpr(key_expr, f"struct({', '.join(common_columns)})")
        for df in (old, new)
    )
    count_exprs = (
        "count(old)",
        "count(new)",
        "count_if(old IS NULL)",
        "count_if(new IS NULL)",
        "count_if(old != new)",
    )
    return (
        before.join(after, "key", "full")
        .toDF("key", "old", "new")
        .selectExpr(*count_exprs)
        .toDF(*CHANGE_COUNTS)
    )


def build_change_log_entry(field_diffs: DataFrame) -> dict:
    """Summarise the result of ``diff_versions``, which has one row per field."""
    fields = field_diffs.collect()
    entry = {"old_rows": fields[0].old_rows, "new_rows": fields[0].new_rows}
    for status in ("added", "removed", "changed"):
        entry[f"{status}_fields"] = [
            field.field_name for field in fields if field.status == status
        ]
    return entry | {"data_changed": bool(entry["changed_fields"])}
