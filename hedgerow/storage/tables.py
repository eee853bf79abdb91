"""Atomic table publishing: readers see either the old or the new version at a path, never a mixture.

A table is a plain folder of files. It is staged in a hidden ``_versions`` folder next to its path
and committed with two renames once it is complete. The previous version is kept as a backup in
that hidden folder. Files added to a table's folder by other writers stay in place.

A patch (see ``amendment``) replaces only some files. The table is moved aside while they are swapped.
"""

from __future__ import annotations

import itertools
import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hedgerow.storage import files

# Lists the files that a write added to a table's folder.
_MANIFEST = "_PUBLISHED"
# Within a patch: the folder of new files, and the list of files they replace.
_ADDED, _OUTDATED = "added", "_OUTDATED"
PART_FILE_GLOB = "part-*.parquet"
_PART_NUMBER_PATTERN = r"^part-(\d+)"


def _get_hidden_folder_and_name(path: str) -> tuple[str, str]:
    """Return the hidden ``_versions`` folder next to a path, and the path's base name."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_versions", name


def _finished(path: str) -> str:
    """Return the staging path of a fully written table that is waiting to be committed."""
    return "{}/{}.next".format(*_get_hidden_folder_and_name(path))


def _next_backup_path(spark: SparkSession, path: str) -> str:
    candidates = (
        "{}/{}.v{:08d}".format(*_get_hidden_folder_and_name(path), version)
        for version in itertools.count(1)
    )
    return next(
        candidate for candidate in candidates if not files.exists(spark, candidate)
    )


def _commit_staged_table(
    spark: SparkSession, path: str, replaced_to: str | None = None
) -> None:
    """Move the staged table to its final path. Safe to retry if interrupted."""
    if files.exists(spark, path):
        has_manifest = files.exists(spark, f"{path}/{_MANIFEST}")
        managed_files = (
            {_MANIFEST, *json.loads(files.read_bytes(spark, f"{path}/{_MANIFEST}"))}
            if has_manifest
            else set()
        )
        for name in (
            set(files.list_names(spark, path))
            - managed_files
            - set(files.list_names(spark, _finished(path)))
        ):
            files.move(spark, f"{path}/{name}", f"{_finished(path)}/{name}")
        files.move(spark, path, replaced_to or _next_backup_path(spark, path))
    files.move(spark, _finished(path), path)


def _get_patch_paths(path: str) -> tuple[str, str]:
    """Return the staging path of a fully written patch, and the table's temporary path while it is applied."""
    return tuple(
        "{}/{}.{}".format(*_get_hidden_folder_and_name(path), suffix)
        for suffix in ("amendment", "amending")
    )


def _apply_patch(spark: SparkSession, path: str) -> None:
    """Swap the files listed in the staged patch. Safe to retry if interrupted."""
    patch_path, working_path = _get_patch_paths(path)
    if files.exists(spark, patch_path):
        if not files.exists(spark, working_path):
            files.move(spark, path, working_path)
        for name in set(load_document(spark, f"{patch_path}/{_OUTDATED}")) - set(
            files.list_names(spark, patch_path)
        ):
            files.move(spark, f"{working_path}/{name}", f"{patch_path}/{name}")
        for name in files.list_names(spark, f"{patch_path}/{_ADDED}"):
            files.move(spark, f"{patch_path}/{_ADDED}/{name}", f"{working_path}/{name}")
        files.move(spark, patch_path, _next_backup_path(spark, path))
    files.move(spark, working_path, path)


def recover_pending_commits(spark: SparkSession, path: str) -> None:
    """Commit any version or patch that an interrupted run had finished staging."""
    if any(
        files.exists(spark, pending_path) for pending_path in _get_patch_paths(path)
    ):
        _apply_patch(spark, path)
    if files.exists(spark, _finished(path)):
        _commit_staged_table(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table has been published, first completing any commit interrupted between renames."""
    if not files.exists(spark, path):
        recover_pending_commits(spark, path)
    return files.exists(spark, f"{path}/{_MANIFEST}")


@contextmanager
def _staging_folder(spark: SparkSession, path: str, destination: str) -> Iterator[str]:
    """Yield a staging folder next to a table, and move it to ``destination`` on success."""
    hidden_folder, name = _get_hidden_folder_and_name(path)
    staging = files.TemporaryFolder(spark, hidden_folder, f"{name}.writing")
    try:
        yield (folder := f"{staging.path}/{name}")
        files.move(spark, folder, destination)
    finally:
        staging.remove()


@contextmanager
def new_version(
    spark: SparkSession, path: str, replaced_to: str | None = None
) -> Iterator[str]:
    """Yield a staging folder to write to, and commit it as the table at ``path`` on success.

    The previous version is moved to ``replaced_to`` if given, otherwise to the hidden folder.
    """
    recover_pending_commits(spark, path)
    if files.exists(spark, path) and not exists(spark, path):
        if not files.is_folder(spark, path) or any(
            name.startswith("part-") for name in files.list_names(spark, path)
        ):
            raise FileExistsError(f"{path} holds data that this library did not write")
    with _staging_folder(spark, path, _finished(path)) as folder:
        yield folder
        write_json(spark, f"{folder}/{_MANIFEST}", files.list_names(spark, folder))
    _commit_staged_table(spark, path, replaced_to)


@contextmanager
def amendment(spark: SparkSession, path: str, kept: Collection[str]) -> Iterator[str]:
    """Yield a staging folder for a patch. On success, its files replace all table files except those in ``kept``."""
    with _staging_folder(spark, path, _get_patch_paths(path)[0]) as folder:
        yield (added_folder := f"{folder}/{_ADDED}")
        write_json(
            spark,
            f"{added_folder}/{_MANIFEST}",
            sorted([*kept, *files.list_names(spark, added_folder)]),
        )
        managed_files = {
            _MANIFEST,
            *load_document(spark, f"{path}/{_MANIFEST}"),
        }.intersection(files.list_names(spark, path))
        write_json(
            spark, f"{folder}/{_OUTDATED}", sorted(managed_files.difference(kept))
        )
    _apply_patch(spark, path)


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Call ``write`` on a staging folder, commit it as a new table version, and return the table's path."""
    with new_version(spark, path) as folder:
        write(folder)
    return path


def sort_for_write(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort for writing, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)) if order_by else df


def restore_sort_order(written_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Restore the order of a table that was written with ``sort_for_write``.

    Its part files are already range partitions, so reusing them avoids the sampling pass of a global sort.
    """
    file_names = (path.rpartition("/")[2] for path in written_df.inputFiles())
    max_part = max(
        (
            int(number)
            for name in file_names
            for number in re.findall(_PART_NUMBER_PATTERN, name)
        ),
        default=0,
    )
    part_number = F.regexp_extract("_metadata.file_name", _PART_NUMBER_PATTERN, 1).cast(
        "int"
    )
    partitioned_df = (
        written_df.withColumn("_part", part_number)
        .repartitionById(max_part + 1, "_part")
        .drop("_part")
    )
    return partitioned_df.sortWithinPartitions(*map(F.asc_nulls_last, order_by))


def require_parquet_path(path: str) -> None:
    if not path.rstrip("/").endswith(".parquet"):
        raise ValueError(f"the output path must end in .parquet: {path}")


def save(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Publish a DataFrame as Parquet and return it as read back from storage."""
    spark = df.sparkSession
    return load(
        spark,
        publish(spark, path, sort_for_write(df, order_by).write.parquet),
        df.schema,
    )


def report(rejected_df: DataFrame, path: str) -> None:
    """Publish a job's rejected rows, and log a warning if there are any."""
    observation = Observation()
    save(rejected_df.observe(observation, F.count("*").alias("rows")), path)
    if row_count := observation.get["rows"]:
        logging.getLogger("hedgerow").warning(
            "%d problems are listed in %s", row_count, path
        )


def write_csv(df: DataFrame, folder: str, header: bool = True) -> None:
    """Write standard CSV: quotes are doubled, text is not trimmed, and only null is an empty field."""
    df.write.csv(
        folder,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def save_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Publish a DataFrame as sorted CSV with a header."""
    publish(
        df.sparkSession,
        path,
        lambda folder: write_csv(sort_for_write(df, order_by), folder),
    )


def write_json(spark: SparkSession, path: str, document: dict | list) -> None:
    files.write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def save_document(spark: SparkSession, path: str, document: dict) -> None:
    """Publish a small JSON file, such as a descriptor. Any previous version is backed up in the hidden folder."""
    write_json(spark, _finished(path), document)
    if files.exists(spark, path):
        files.move(spark, path, _next_backup_path(spark, path))
    files.move(spark, _finished(path), path)


def load(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a published Parquet table."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no finished table at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        path, pathGlobFilter=PART_FILE_GLOB
    )


def load_document(spark: SparkSession, path: str) -> dict | list:
    return json.loads(files.read_bytes(spark, path))


class RollingTables:
    """Tables that one run overwrites repeatedly. Old versions are deleted only if this instance wrote them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: dict[str, list[str]] = {}

    def publish(self, path: str, write: Callable[[str], object]) -> None:
        with self._bin_for(path) as trash_path, new_version(
            self._spark, path, trash_path
        ) as folder:
            write(folder)
        self._written[path] = sorted(
            [_MANIFEST, *load_document(self._spark, f"{path}/{_MANIFEST}")]
        )

    def save(self, df: DataFrame, path: str) -> DataFrame:
        self.publish(path, df.write.parquet)
        return load(self._spark, path, df.schema)

    def discard(self, path: str) -> None:
        with self._bin_for(path) as trash_path:
            if trash_path:
                files.move(self._spark, path, trash_path)

    @contextmanager
    def _bin_for(self, path: str) -> Iterator[str | None]:
        """Yield a trash path that is deleted afterwards, or None unless ``path`` holds exactly what this instance wrote."""
        if self._written.pop(path, None) != files.list_names(self._spark, path):
            yield None
            return
        trash_folder = files.TemporaryFolder(
            self._spark, _get_hidden_folder_and_name(path)[0], "outdated"
        )
        yield f"{trash_folder.path}/table"
        trash_folder.remove()
