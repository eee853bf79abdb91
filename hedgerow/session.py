"""Helpers for creating a Spark session, shipping this package to executors and running jobs concurrently."""

from __future__ import annotations

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.storage import files, scratch

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Builds and streaming micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each Column costs more than creating the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum size in bytes of an Arrow batch sent to a Python worker within ``small_batches``.
BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_setting_lock = threading.RLock()
_batch_lock = threading.Lock()
# Acts as a reference count: a session appears once per active ``small_batches`` context.
_batch_limited_sessions: list[SparkSession] = []
_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings.

    ``memory`` sets the driver memory of the JVM that this call starts, which does all the work in local mode.
    """
    optional_settings = {"spark.master": master, "spark.driver.memory": memory}
    overrides = {name: value for name, value in optional_settings.items() if value}
    return (
        SparkSession.builder.appName("hedgerow")
        .config(map={**RECOMMENDED_SETTINGS, **overrides, **(settings or {})})
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        app_id = spark.sparkContext.applicationId
        # If the package is not a directory, it came from a --py-files archive that the executors already have.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            files.TemporaryFolder(
                spark, scratch.get_shared_folder(spark), "hedgerow-code"
            ).path
            + "/hedgerow-package.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent functions in a thread pool, so that small Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], T], items: Iterable
) -> list[T]:
    """Apply a function concurrently to each item of a small collection."""
    return run_concurrently(spark, *(functools.partial(func, item) for item in items))


def memoize(func: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock = threading.Lock()
    cached_func = functools.cache(func)

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper


def min_partition_count(spark: SparkSession) -> int:
    """Return the minimum partition count for a stage that Spark cannot resize at runtime: one per core.

    A cluster may still be scaling up, so outside local mode this is at least ``spark.sql.shuffle.partitions``.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, holding a lock so that only one thread does so at a time."""
    with _setting_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this context ends, instead of leaving them until JVM garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``BATCH_BYTES`` within this context, unless the session already sets its own limit.

    By default Spark sends Python workers 10,000 rows per batch. For geometries or file contents that is tens
    of megabytes, of which a worker holds several copies. Concurrent callers may enter and exit in any order.
    """
    with _batch_lock:
        if (
            limit_applied := spark in _batch_limited_sessions
            or spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None
        ):
            spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
            _batch_limited_sessions.append(spark)
    try:
        yield
    finally:
        if limit_applied:
            with _batch_lock:
                _batch_limited_sessions.remove(spark)
                if spark not in _batch_limited_sessions:
                    spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size from plan statistics without running a job, skipping sources of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, which keeps the rows in the JVM so reading them needs no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
