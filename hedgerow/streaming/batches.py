"""File-based streaming sources, and tables that are written incrementally by micro-batch."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hedgerow.operators.batches import deduplicate_within_batches
from hedgerow.operators.changes import upsert
from hedgerow.session import setting, min_partition_count
from hedgerow.storage import files, scratch, tables
from hedgerow.storage.blocks import HashPartitionedTable

# Number of batches a table accumulates between compactions.
BATCHES_PER_SNAPSHOT = 20
# Batch ID of a table's initial snapshot, which precedes batch 0.
INITIAL_BATCH_ID = -1

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # With changelog checkpointing, each batch uploads only its own state changes.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, path: str, folder: str, num_batches: int
) -> DataFrame:
    """Stream the columns of ``df``, which is stored at ``path``, in about ``num_batches`` micro-batches.

    A table with too few files is repartitioned first. The new files are kept in ``folder`` so that a
    restart reads the same ones.
    """
    spark = df.sparkSession
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        path = folder
        if not tables.exists(spark, folder):
            tables.save(df.repartition(num_batches), folder)
    return read_parquet_stream(
        spark, path, df.schema, max(1, math.ceil(file_count / num_batches))
    )


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, or on all columns if none are given.

    Spark's stateful deduplication shuffles every row. Dropping duplicates map-side first
    keeps a row that is repeated millions of times from skewing a single task.
    """
    return deduplicate_within_batches(stream).dropDuplicates(
        list(key_columns or stream.columns)
    )


def process_available(
    stream: DataFrame,
    folder: str,
    output_mode: str,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler`` on every available micro-batch, resuming from the checkpoint in ``folder``.

    State is kept in RocksDB, so it can exceed memory. Intermediate results are cleaned up after each batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(spark):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    with ExitStack() as overrides:
        # The number of state partitions is fixed when a query first starts, and each costs a commit per batch.
        for name, value in (
            _STATE_STORE_CONFIG
            | {"spark.sql.shuffle.partitions": min_partition_count(spark)}
        ).items():
            overrides.enter_context(setting(spark, name, value))
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """A stored table to which each micro-batch writes only its own rows.

    Without a ``key`` the table is append-only, and its batches are periodically compacted into fewer
    files. With a ``key``, a batch's rows are upserts, or deletes where they are marked ``deleted``,
    and are merged into the latest snapshot on read. Obsolete files written by this run are removed.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...] = ()
    looked_up: bool = False
    """Whether batches look up rows by key. If so, snapshots are hash-partitioned so lookups read only a few blocks."""

    @cached_property
    def _tables(self) -> tables.RollingTables:
        return tables.RollingTables(self.spark)

    def start_with(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot unless a snapshot already exists."""
        if not self._finished("snapshot", -math.inf, math.inf):
            self.replace(build_snapshot(), INITIAL_BATCH_ID)

    def add(self, df: DataFrame, batch_id: int) -> None:
        self._tables.save(df, self._path("batch", batch_id))
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT:
            return
        if self.key:
            self.replace(self.read(before=batch_id + 1), batch_id)
        else:
            self._fold(batch_id)

    def _fold(self, batch_id: int) -> None:
        """Compact only the batches since the last compaction, so that each row is rewritten once."""
        last_compacted_id = max(
            self._finished("fold", INITIAL_BATCH_ID, batch_id), default=INITIAL_BATCH_ID
        )
        for path in self._finished(
            "batch", INITIAL_BATCH_ID, last_compacted_id + 1
        ).values():
            self._tables.discard(path)
        recent_paths = self._finished("batch", last_compacted_id, batch_id + 1).values()
        self._tables.save(
            self.spark.read.schema(self.schema).parquet(*recent_paths),
            self._path("fold", batch_id),
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the table as of the end of a batch.

        The previous snapshot is retained in case the batch is retried. Anything older is discarded.
        """
        snapshots = self._finished("snapshot", -math.inf, batch_id)
        previous_id = max(snapshots, default=INITIAL_BATCH_ID)
        for path in [
            *self._finished("batch", INITIAL_BATCH_ID, previous_id + 1).values(),
            *(snapshots[n] for n in snapshots if n < previous_id),
        ]:
            self._tables.discard(path)
        write = (
            partial(HashPartitionedTable.write, df, ", ".join(self.key))
            if self.looked_up
            else df.write.parquet
        )
        self._tables.publish(self._path("snapshot", batch_id), write)

    def read(
        self, before: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as it was before a batch, or its latest state. If given, filter to the keys in ``only``."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df.join(only, list(self.key), "left_semi").select(df.columns)
                if only
                else df
            )

        def scan(schema: str, *folders: str | None) -> DataFrame:
            return filter_by_keys(
                self.spark.read.schema(schema).parquet(*filter(None, folders))
            )

        snapshot_id, snapshot_path = max(
            self._finished("snapshot", -math.inf, before).items(),
            default=(INITIAL_BATCH_ID, None),
        )
        compacted_paths = self._finished("fold", snapshot_id, before)
        batch_paths = self._finished(
            "batch", max([snapshot_id, *compacted_paths]), before
        )
        if not self.key:
            return scan(
                self.schema,
                snapshot_path,
                *compacted_paths.values(),
                *batch_paths.values(),
            )
        if snapshot_path and self.looked_up:
            blocks = HashPartitionedTable.read(self.spark, snapshot_path)
            snapshot_df = (
                filter_by_keys(blocks.near(only, ", ".join(self.key)))
                if only
                else blocks.whole()
            )
        else:
            snapshot_df = scan(self.schema, snapshot_path)
        if not batch_paths:
            return snapshot_df

        change_schema = f"{self.schema}, deleted boolean"
        change_dfs = (
            scan(change_schema, path).withColumn("batch", F.lit(batch_id))
            for batch_id, path in batch_paths.items()
        )
        payload = F.struct(
            *(name for name in snapshot_df.columns if name not in self.key),
            F.expr("deleted IS TRUE AS deleted"),
        )
        latest_df = (
            reduce(DataFrame.union, change_dfs)
            .groupBy(*self.key)
            .agg(F.max_by(payload, "batch").alias("row"))
        )
        return upsert(snapshot_df, latest_df.select(*self.key, "row.*"), list(self.key))

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.folder}/{kind}_{batch_id:010d}"

    def _finished(self, kind: str, after: float, before: float) -> dict[int, str]:
        """Return the committed folders of one kind by batch ID, for IDs strictly between ``after`` and ``before``."""
        name_parts = (
            name.partition("_") for name in files.list_names(self.spark, self.folder)
        )
        batch_ids = (
            int(suffix)
            for prefix, _, suffix in name_parts
            if prefix == kind and after < int(suffix) < before
        )
        return {
            n: path
            for n in batch_ids
            if tables.exists(self.spark, path := self._path(kind, n))
        }
