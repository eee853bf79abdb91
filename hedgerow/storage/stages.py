"""Stage caching for resumable multi-table builds."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hedgerow.storage import files, scratch, tables


@dataclass(frozen=True)
class StageCache:
    """Cached tables in one folder. Each is marked with a fingerprint of its inputs and reused until they change."""

    spark: SparkSession
    folder: str
    state: Callable[[], object]
    """Returns the input state to fingerprint. Not called until an existing table is found or a new one is written."""

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        folder: str,
        inputs: Iterable[str],
        settings: object = None,
    ) -> StageCache:
        """Create a cache keyed on the ``inputs`` files or folders and any ``settings`` that affect the results."""
        state = [settings, *((path, files.signature(spark, path)) for path in inputs)]
        return cls(spark, folder, lambda: state)

    @property
    def _stamp(self) -> str:
        return "_INPUTS_" + hashlib.sha256(repr(self.state()).encode()).hexdigest()[:24]

    def finished(self, name: str) -> str | None:
        """Return the stage's path if it was completed with the current inputs, otherwise ``None``."""
        path = f"{self.folder}/{name}"
        return (
            path
            if tables.exists(self.spark, path)
            and files.exists(self.spark, f"{path}/{self._stamp}")
            else None
        )

    def run(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return the stage's path, calling ``write_fn`` to populate it on a cache miss."""
        return self.finished(name) or self._write(name, write_fn)

    def table(
        self, name: str, build_fn: Callable[[], DataFrame], order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Load the stage's Parquet table, building it first on a cache miss."""
        if path := self.finished(name):
            return tables.load(self.spark, path)
        df = tables.sort_for_write(build_fn(), order_by)
        return tables.load(
            self.spark, self._write(name, scratch.compressed(df).parquet), df.schema
        )

    def stamp(self, version_path: str) -> None:
        """Write the input fingerprint marker to an in-progress version folder, which may also hold other markers."""
        files.write_bytes(self.spark, f"{version_path}/{self._stamp}", b"")

    def _write(self, name: str, write_fn: Callable[[str], object]) -> str:
        with tables.new_version(
            self.spark, path := f"{self.folder}/{name}"
        ) as version_path:
            write_fn(version_path)
            self.stamp(version_path)
        return path
