"""Published tables that are range-partitioned into files by key, so that an upsert rewrites only the affected files.

Each table is still a plain folder of Parquet files. Only one entry per file is ever collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.storage import files, scratch, tables

# Limits write amplification: one changed row causes at most this many rows to be rewritten.
ROWS_PER_FILE = 2_000_000
_KEY_RANGES_FILE = "_KEY_RANGES"


class KeyRange(NamedTuple):
    least: str | int
    greatest: str | int
    file_name: str


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot of the table at ``path``. Its ``key`` must be a unique, non-null string or integer column."""

    rows: DataFrame
    path: str
    key: str
    ranges: Sequence[KeyRange]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, key: str, start: Callable[[], DataFrame]
    ) -> KeyedTable:
        """Open the table, initializing it from ``start`` on the first run. A table not in key order is sorted once."""
        tables.recover_pending_commits(spark, path)
        if not tables.exists(spark, path):
            # Sorting samples its input first, so checkpoint to avoid computing the input twice.
            return cls._create(scratch.checkpoint(start(), "start"), path, key)
        rows = tables.load(spark, path)
        ranges_path = f"{path}/{_KEY_RANGES_FILE}"
        if files.exists(spark, ranges_path):
            return cls(
                rows,
                path,
                key,
                [
                    KeyRange(*entry)
                    for entry in tables.load_document(spark, ranges_path)[key]
                ],
            )
        ranges = _compute_key_ranges(rows, key)
        is_sorted = all(prev.greatest < curr.least for prev, curr in pairwise(ranges))
        return (
            cls(rows, path, key, ranges) if is_sorted else cls._create(rows, path, key)
        )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the files that could contain a key from the materialized ``keys_df``."""
        return self._read(self._ranges_of(keys_df))

    def upsert(self, updates_df: DataFrame) -> KeyedTable:
        """Upsert the materialized ``updates_df`` by key, removing the rows that are flagged ``deleted``.

        No-op updates do not rewrite any files. The affected files are replaced atomically, and the
        old ones are retained in the hidden folder, as with any replaced table.
        """
        key, columns = self.key, self.rows.columns
        existing_df = self.near(updates_df).select(
            key, F.struct(*columns).alias("_present")
        )
        is_changed = ~F.col("_present").eqNullSafe(
            F.when(~F.col("deleted"), F.struct(*columns))
        )
        changes_df, count = scratch.checkpoint_and_count(
            updates_df.join(existing_df, key, "left").where(is_changed), "news"
        )
        if not count:
            return self

        affected = self._ranges_of(changes_df)
        unchanged_df = (
            self._read(affected).join(changes_df, key, "left_anti").select(columns)
        )
        merged_df = unchanged_df.unionByName(
            changes_df.where("NOT deleted").select(columns)
        )
        # Rewrite adjacent files as one contiguous run, so no new file overlaps the key range of a retained file.
        run_starts = affected - {index + 1 for index in affected}
        run_id = self._place(
            [entry for index, entry in enumerate(self.ranges) if index in run_starts]
        )
        kept = [
            entry for index, entry in enumerate(self.ranges) if index not in affected
        ]
        with tables.amendment(
            updates_df.sparkSession, self.path, {entry.file_name for entry in kept}
        ) as folder:
            ranges = _write(merged_df.withColumn("_run", run_id), key, folder, kept)
        return KeyedTable(
            tables.load(updates_df.sparkSession, self.path, self.rows.schema),
            self.path,
            key,
            ranges,
        )

    @classmethod
    def _create(cls, rows: DataFrame, path: str, key: str) -> KeyedTable:
        with tables.new_version(rows.sparkSession, path) as folder:
            ranges = _write(rows.withColumn("_run", F.lit(0)), key, folder)
        return cls(tables.load(rows.sparkSession, path, rows.schema), path, key, ranges)

    def _place(self, ranges: Sequence[KeyRange]) -> Column:
        """Return the index of the last range that starts at or before each row's key, or 0 if there is none."""
        lower_bounds = [entry.least for entry in ranges[1:]]

        def find_range_index(keys: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(lower_bounds, key) for key in keys.to_pylist()],
                pa.int32(),
            )

        return (
            F.arrow_udf(find_range_index, "int")(self.key) if lower_bounds else F.lit(0)
        )

    def _ranges_of(self, keys_df: DataFrame) -> set[int]:
        return {
            index
            for (index,) in keys_df.select(self._place(self.ranges))
            .distinct()
            .collect()
        }

    def _read(self, numbers: set[int]) -> DataFrame:
        paths = (
            f"{self.path}/{entry.file_name}"
            for index, entry in enumerate(self.ranges)
            if index in numbers
        )
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(*paths)


def _write(
    rows: DataFrame, key: str, folder: str, kept: Iterable[KeyRange] = ()
) -> list[KeyRange]:
    """Write rows sorted by key, one ``_run`` per file at most, and record the new and ``kept`` key ranges."""
    spark = rows.sparkSession
    data_df = rows.drop("_run")
    temp_folder = files.TemporaryFolder(spark, folder, "_runs")
    staging_path = f"{temp_folder.path}/rows"
    rows.orderBy("_run", key).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
        staging_path, partitionBy="_run"
    )
    for run_dir in (
        name
        for name in files.list_names(spark, staging_path)
        if name.startswith("_run=")
    ):
        for name in files.list_names(spark, f"{staging_path}/{run_dir}"):
            files.move(
                spark,
                f"{staging_path}/{run_dir}/{name}",
                f"{folder}/{name.replace('.', f'-{run_dir[5:]}.', 1)}",
            )
    temp_folder.remove()

    ranges = sorted(
        [
            *kept,
            *_compute_key_ranges(
                spark.read.schema(data_df.schema).parquet(folder), key
            ),
        ]
    )
    if not ranges:
        # Write an empty file so that readers can still infer the schema.
        data_df.limit(0).write.parquet(folder, mode="append")
    tables.write_json(spark, f"{folder}/{_KEY_RANGES_FILE}", {key: ranges})
    return ranges


def _compute_key_ranges(rows: DataFrame, key: str) -> list[KeyRange]:
    bounds_df = rows.groupBy("_metadata.file_name").agg(F.min(key), F.max(key))
    return sorted(
        KeyRange(min_key, max_key, name)
        for name, min_key, max_key in bounds_df.collect()
    )
