"""Key-range digests for comparing two versions of a table without scanning unchanged data.

A range contains the rows whose first key column differs only in its last two characters, such as a
postcode sector. It is derived from the row alone, so independently written versions have the same ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.storage import scratch, tables
from hedgerow.storage.stages import StageCache

_RANGE_SUFFIX_LENGTH = 2
# Table readers ignore directories whose names start with an underscore.
_DIGESTS_SUBDIR = "_digests/ranges"


class TableVersion(NamedTuple):
    """A Parquet table, ideally sorted by its key, and its persisted digests from ``compute_range_digests``."""

    path: str
    rows: DataFrame
    digests: DataFrame

    @classmethod
    def kept(
        cls,
        stages: StageCache,
        name: str,
        key_cols: Sequence[str],
        build: Callable[[], DataFrame],
    ) -> TableVersion:
        """Load a stage's table and digests, rebuilding and publishing both atomically if its inputs have changed."""
        spark = stages.spark

        def write_version(output_dir: str) -> None:
            # Checkpoint first: the sort samples its input, which would otherwise be computed twice.
            df = scratch.checkpoint(build(), "version")
            tables.sort_for_write(df, key_cols).write.parquet(output_dir)
            compute_range_digests(
                spark.read.schema(df.schema).parquet(output_dir), key_cols
            ).write.parquet(f"{output_dir}/{_DIGESTS_SUBDIR}")

        path = stages.run(name, write_version)
        return cls(
            path,
            tables.load(spark, path),
            spark.read.parquet(f"{path}/{_DIGESTS_SUBDIR}"),
        )


class RangeDiff(NamedTuple):
    """The ``old`` and ``new`` rows of the changed ranges, and each version's row count in the unchanged ranges."""

    old: DataFrame
    new: DataFrame
    equal_rows: int


def compute_range_digests(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the row count (``rows``) and per-column ``digests`` for each ``key_range`` and ``file_name``.

    The table must be read from files and have a unique key. Digests are independent of row order,
    and XORing a range's per-file digests gives the digest of the whole range.
    """

    def hash_column(name: str) -> Column:
        # xxhash64 skips nulls, so hash a null flag for each value as well.
        cols = [df[f"`{column}`"] for column in (*key_cols, name)]
        return F.bit_xor(F.xxhash64(*cols, *map(F.isnull, cols))).alias(name)

    digests = F.struct(*map(hash_column, df.columns)).alias("digests")
    return df.groupBy(_key_range(key_cols), "_metadata.file_name").agg(
        F.count("*").alias("rows"), digests
    )


def differences(
    old: TableVersion, new: TableVersion, key_cols: Sequence[str]
) -> RangeDiff:
    """Filter two versions to the ranges that differ in a common column, reading only those ranges' files."""
    common_digests = [
        F.col("digests")[name] for name in old.rows.columns if name in new.rows.columns
    ]

    def aggregate_by_range(version: TableVersion, side: str) -> DataFrame:
        summary = F.struct(
            F.sum("rows").alias("rows"),
            F.array(*map(F.bit_xor, common_digests)).alias("digests"),
        )
        file_names = F.sort_array(F.collect_list("file_name"))
        return version.digests.groupBy("key_range").agg(
            summary.alias(side), file_names.alias(f"{side}_files")
        )

    def changed_files_expr(side: str) -> str:
        # Adjacent ranges of a sorted table share files, so the set holds roughly one list per file.
        return f"array_distinct(flatten(collect_set(IF(_equal_rows = 0, {side}_files, NULL)))) AS {side}"

    ranges = aggregate_by_range(old, "old").join(
        aggregate_by_range(new, "new"), "key_range", "full"
    )
    ranges = ranges.selectExpr(
        "* EXCEPT (old, new)", "IF(old = new, old.rows, 0) AS _equal_rows"
    )
    equal_rows_expr = "coalesce(sum(_equal_rows), 0) AS rows"
    ranges, metrics = scratch.checkpoint_with_metrics(
        ranges,
        "ranges",
        equal_rows_expr,
        changed_files_expr("old"),
        changed_files_expr("new"),
    )
    changed_ranges = ranges.where("_equal_rows = 0").selectExpr(
        "key_range AS _differing"
    )

    def read_changed_ranges(version: TableVersion, side: str) -> DataFrame:
        paths = [f"{version.path}/{name}" for name in metrics[side]]
        df = version.rows.sparkSession.read.schema(version.rows.schema).parquet(*paths)
        return df.join(
            changed_ranges, _key_range(key_cols) == F.col("_differing"), "left_semi"
        )

    return RangeDiff(
        read_changed_ranges(old, "old"),
        read_changed_ranges(new, "new"),
        metrics["rows"],
    )


def _key_range(key_cols: Sequence[str]) -> Column:
    key_expr = f"coalesce(string(`{key_cols[0]}`), '')"
    return F.expr(
        f"left({key_expr}, length({key_expr}) - {_RANGE_SUFFIX_LENGTH})"
    ).alias("key_range")
