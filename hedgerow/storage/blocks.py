"""Tables hash-partitioned by key, so that a join with a small DataFrame reads only a few partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.session import estimate_input_bytes
from hedgerow.storage import scratch, tables

BLOCK_BYTES = 16 << 20
# Minimum and maximum partition count. The maximum also bounds the size of this module's only broadcast.
MIN_BLOCKS, MAX_BLOCKS = 16, 1 << 16
_LAYOUT_FILE = "_BLOCKS"


@dataclass(frozen=True)
class HashPartitionedTable:
    """Materialized ``rows``, partitioned by a ``block`` column derived from the hash of a SQL key expression."""

    rows: DataFrame
    blocks: int

    @staticmethod
    def write(df: DataFrame, key: str, folder: str) -> None:
        num_blocks = min(
            max(estimate_input_bytes(df) // BLOCK_BYTES, MIN_BLOCKS), MAX_BLOCKS
        )
        # Unlike repartition, the rebalance hint splits a skewed partition across tasks.
        partitioned_df = df.selectExpr("*", _block(key, num_blocks)).hint(
            "rebalance", "block"
        )
        scratch.compressed(partitioned_df).options(
            **scratch.plain_encoding_options(df)
        ).parquet(folder, partitionBy="block")
        layout = {
            "blocks": num_blocks,
            "schema": partitioned_df.schema.toNullable().toDDL(),
        }
        tables.write_json(df.sparkSession, f"{folder}/{_LAYOUT_FILE}", layout)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> HashPartitionedTable:
        layout = tables.load_document(spark, f"{folder}/{_LAYOUT_FILE}")
        return cls(
            spark.read.schema(layout["schema"]).parquet(folder), layout["blocks"]
        )

    @classmethod
    def checkpoint(cls, df: DataFrame, key: str, label: str) -> HashPartitionedTable:
        """Write a DataFrame to scratch storage as a hash-partitioned table and read it back."""
        cls.write(df, key, folder := scratch.new_temp_path(df.sparkSession, label))
        return cls.read(df.sparkSession, folder)

    def whole(self) -> DataFrame:
        return self.rows.drop("block")

    def near(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the rows of the partitions that could contain any ``key`` in the materialized ``keys_df``.

        Dynamic partition pruning skips the other partitions.
        """
        # Spark only applies dynamic partition pruning if the other side of the join has a filter.
        blocks_df = (
            keys_df.selectExpr(_block(key, self.blocks)).where("block >= 0").distinct()
        )
        return self.rows.join(F.broadcast(blocks_df), "block", "left_semi").drop(
            "block"
        )


def _block(key: str, num_blocks: int) -> str:
    return f"int(pmod(xxhash64({key}), {num_blocks})) AS block"
