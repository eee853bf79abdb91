"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written tables rather than cached blocks, so losing an executor loses none of them.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from hedgerow.storage import files

# Types for which attempting Parquet dictionary encoding is wasted work.
_HIGH_CARDINALITY_TYPES = ("double", "binary")
# About as fast as Spark's default codec, with output just over half the size.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], files.TemporaryFolder] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local sessions fall back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_scratch_folder(spark: SparkSession) -> str:
    key = spark.sparkContext.applicationId, get_shared_folder(spark)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = files.TemporaryFolder(spark, key[1], "hedgerow")
        return _scope_folder.get() or _application_folders[key].path


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scope`` exits, or otherwise on application exit."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written within this context when it exits."""
    folder = files.TemporaryFolder(spark, _get_scratch_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def clear(spark: SparkSession) -> None:
    """Delete this application's intermediate results now. DataFrames that depend on them become unreadable."""
    with _lock:
        if folder := _application_folders.pop(
            (spark.sparkContext.applicationId, get_shared_folder(spark)), None
        ):
            folder.remove()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the job's output folder: ``chosen`` if set, otherwise a new persistent one under the shared folder."""
    if chosen:
        return chosen.rstrip("/")
    folder = f"{get_shared_folder(spark)}/hedgerow-output-{uuid.uuid4().hex[:12]}"
    logging.getLogger("hedgerow").info("writing to %s", folder)
    return folder


def checkpoint(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back.

    Unlike ``DataFrame.checkpoint``, this writes Parquet, so downstream steps benefit from column
    pruning, predicate pushdown and size statistics.
    """
    return _store(frame, new_temp_path(frame.sparkSession, label))


def checkpoint_partitioned(frame: DataFrame, label: str, *by: str) -> DataFrame:
    """Checkpoint a DataFrame partitioned by the given columns, enabling partition pruning downstream."""
    path = new_temp_path(frame.sparkSession, label)
    compressed(frame).options(**plain_encoding_options(frame)).partitionBy(*by).parquet(
        path
    )
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def checkpoint_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the DataFrame returned by ``build`` and delete the intermediate results used to compute it."""
    path = new_temp_path(spark, label)
    with scope(spark):
        return _store(build(), path)


def plain_encoding_options(frame: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for double and binary (geometry) columns."""
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in frame.dtypes
        if dtype in _HIGH_CARDINALITY_TYPES
    }


def compressed(frame: DataFrame) -> DataFrameWriter:
    """Return a writer configured for zstd-compressed Parquet."""
    return frame.write.options(**_COMPRESSION_OPTIONS)


def _store(frame: DataFrame, path: str) -> DataFrame:
    compressed(frame).options(**plain_encoding_options(frame)).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_with_metrics(
    frame: DataFrame, label: str, *agg_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute named SQL aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(observation, *map(F.expr, agg_exprs)), label
    )
    return checkpointed_df, observation.get


def checkpoint_and_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, label, "count(*) AS rows")
    return checkpointed_df, metrics["rows"]
