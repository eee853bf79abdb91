"""Split large binary vector files into smaller ones that the regular parsers can read in parallel.

Shapefiles are split by record range using the ``.shx`` index, GeoPackages by row id range,
and GeoParquet at row group boundaries. A file's parts are passed as a mapping from suffix to
either the part's bytes or its location.
"""

from __future__ import annotations

import io
import sqlite3
import struct
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hedgerow.kernels.arrays import split_by_weight, sizes_to_offsets
from hedgerow.sources import downloads, formats

Parts = Mapping[str, bytes | str]

# Sizes in bytes of the shapefile header and of one index entry.
_HEADER, _ENTRY = 100, 8
_ENTRIES_PER_READ = 1 << 20


class _ShapefileSplitter:
    def __init__(self, parts: Parts, stack: ExitStack):
        formats.require_companions(parts)
        self._files = {
            suffix: stack.enter_context(downloads.open_part(part))
            for suffix, part in parts.items()
        }
        for suffix in ("shp", "shx"):
            formats.require_whole(
                suffix, self._read(suffix, 0, _HEADER), self._files[suffix].size()
            )
        self._count, self._table_start, self._width = struct.unpack(
            "<4xIHH", self._read("dbf", 0, 12)
        )
        if self._files["shx"].size() != _HEADER + _ENTRY * self._count:
            raise ValueError("the .shx and the .dbf differ in their number of records")

    def ranges(self, split_bytes: int) -> Iterator[tuple[int, int]]:
        for base in range(0, self._count, _ENTRIES_PER_READ):
            _, lengths = self._entries(base, min(base + _ENTRIES_PER_READ, self._count))
            yield from (
                (base + start, base + end)
                for start, end in split_by_weight(lengths + self._width, split_bytes)
            )

    def extract(self, start: int, end: int) -> dict[str, bytes]:
        offsets, lengths = self._entries(start, end)
        # Records may not be stored in index order, so read each contiguous run separately.
        run_starts = np.flatnonzero(offsets != np.append(-1, offsets + lengths)[:-1])
        records = b"".join(
            self._read("shp", *run)
            for run in zip(offsets[run_starts], np.add.reduceat(lengths, run_starts))
        )
        index = (
            (
                np.column_stack(
                    [_HEADER + sizes_to_offsets(lengths)[:-1], lengths - _ENTRY]
                )
                // 2
            )
            .astype(">i4")
            .tobytes()
        )
        dbf = bytearray(self._read("dbf", 0, self._table_start))
        struct.pack_into("<I", dbf, 4, end - start)
        dbf += self._read(
            "dbf", self._table_start + start * self._width, (end - start) * self._width
        )
        parts = {
            "shp": self._headed(records),
            "shx": self._headed(index),
            "dbf": bytes(dbf),
        }
        return parts | {"prj": self._read("prj", 0, self._files["prj"].size())}

    def _entries(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets and lengths of a range of records, including their record headers."""
        index_bytes = self._read(
            "shx", _HEADER + _ENTRY * start, _ENTRY * (end - start)
        )
        offsets, lengths = (
            2 * np.frombuffer(index_bytes, ">u4").astype(np.int64).reshape(-1, 2).T
        )
        return offsets, lengths + _ENTRY

    def _headed(self, body: bytes) -> bytes:
        header = self._read("shp", 0, _HEADER)
        return (
            header[:24]
            + struct.pack(">i", (_HEADER + len(body)) // 2)
            + header[28:]
            + body
        )

    def _read(self, suffix: str, offset: int, length: int) -> bytes:
        if offset + length > self._files[suffix].size():
            raise ValueError(f"the .{suffix} is cut short")
        return self._files[suffix].read_at(length, offset)


class _GeoPackageSplitter:
    def __init__(self, parts: Parts, stack: ExitStack):
        if isinstance(part := parts["gpkg"], bytes):
            self._database = stack.enter_context(closing(formats.open_database(part)))
        else:
            uri = f"file:{quote(part.removeprefix('file:'))}?immutable=1"
            self._database = stack.enter_context(
                closing(sqlite3.connect(uri, uri=True))
            )
        self._database.isolation_level = None
        self._table = self._database.execute(
            "SELECT table_name FROM gpkg_geometry_columns"
        ).fetchall()[0][0]

    def ranges(self, split_bytes: int) -> Iterator[tuple[int, int]]:
        table = formats.sql_name(self._table)
        (page_count,), (page_size,) = (
            self._first(f"PRAGMA {name}") for name in ("page_count", "page_size")
        )
        count, start, max_rowid = self._first(
            f"SELECT count(*), min(rowid), max(rowid) FROM {table}"
        )
        # Row ids can have arbitrarily large gaps, so find the split boundaries by row count.
        boundary_sql = f"SELECT rowid FROM {table} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
        while count and start <= max_rowid:
            (end,) = self._first(
                boundary_sql,
                start,
                max(count * split_bytes // (page_count * page_size), 1),
            ) or (max_rowid + 1,)
            yield start, end
            start = end

    def extract(self, start: int, end: int) -> dict[str, bytes]:
        execute = self._database.execute
        filters = {self._table: f"rowid >= {start} AND rowid < {end}"}
        execute("ATTACH ':memory:' AS split")
        for table in ("gpkg_geometry_columns", "gpkg_spatial_ref_sys", self._table):
            name, table_info = formats.sql_name(table), execute(
                "SELECT name, pk FROM pragma_table_info(?)", [table]
            )
            columns = ", ".join(
                formats.sql_name(c) + " PRIMARY KEY" * (pk and table in filters)
                for c, pk in table_info
            )
            execute(f"CREATE TABLE split.{name} ({columns})")
            execute(
                f"INSERT INTO split.{name} SELECT * FROM main.{name} WHERE {filters.get(table, 'true')}"
            )
        db_bytes = self._database.serialize(name="split")
        execute("DETACH split")
        return {"gpkg": db_bytes}

    def _first(self, statement: str, *params: int) -> tuple | None:
        return next(iter(self._database.execute(statement, params).fetchall()), None)


class _ArrowFileSource(io.BufferedReader):
    """Reader that raises ``RuntimeError`` on I/O failures, since Arrow also uses ``OSError`` for corrupt Parquet."""

    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise RuntimeError("the file system failed") from error


class _GeoParquetSplitter:
    def __init__(self, parts: Parts, stack: ExitStack):
        source = stack.enter_context(
            _ArrowFileSource(downloads.open_part(parts["parquet"]))
        )
        with formats.reading():
            self._file = pq.ParquetFile(source)
        row_groups = list(
            map(self._file.metadata.row_group, range(self._file.num_row_groups))
        )
        self._sizes = np.array(
            [group.total_byte_size for group in row_groups], dtype=np.int64
        )
        self._starts = sizes_to_offsets(
            np.array([group.num_rows for group in row_groups], dtype=np.int64)
        )

    def ranges(self, split_bytes: int) -> Iterator[tuple[int, int]]:
        return (
            (int(self._starts[start]), int(self._starts[end]))
            for start, end in split_by_weight(self._sizes, split_bytes)
        )

    def extract(self, start: int, end: int) -> dict[str, bytes]:
        with formats.reading():
            table = self._file.read_row_groups(
                range(*np.searchsorted(self._starts, [start, end])), use_threads=False
            )
        geo_metadata = {
            key: value
            for key, value in (self._file.metadata.metadata or {}).items()
            if key == b"geo"
        }
        buffer = io.BytesIO()
        pq.write_table(
            table.replace_schema_metadata(geo_metadata),
            buffer,
            compression="none",
            use_dictionary=False,
        )
        return {"parquet": buffer.getvalue()}


_SPLITTERS = {
    "shp": _ShapefileSplitter,
    "gpkg": _GeoPackageSplitter,
    "parquet": _GeoParquetSplitter,
}


@contextmanager
def _open_splitter(
    suffix: str, parts: Parts
) -> Iterator[_ShapefileSplitter | _GeoPackageSplitter | _GeoParquetSplitter]:
    with formats.reading(
        in_memory=isinstance(parts[suffix], bytes)
    ), ExitStack() as stack:
        yield _SPLITTERS[suffix](parts, stack)


def should_split(suffix: str, parts: Parts, split_bytes: int) -> bool:
    return suffix in _SPLITTERS and any(
        isinstance(part, str) or len(part or b"") > split_bytes
        for part in parts.values()
    )


def plan_splits(
    suffix: str, parts: Parts, split_bytes: int
) -> Iterator[tuple[int, int, Parts]]:
    """Yield ``(start, end, parts)`` for each split of roughly ``split_bytes``. Always yields at least one split.

    For a file passed by location, each split reads its own range later. An in-memory file is split immediately.
    """
    with _open_splitter(suffix, parts) as splitter:
        for start, end in list(splitter.ranges(split_bytes)) or [(0, 0)]:
            yield start, end, (
                parts
                if isinstance(parts[suffix], str)
                else splitter.extract(start, end)
            )


def parse(suffix: str, parts: Parts, start: int, end: int) -> formats.VectorFile:
    """Parse one split, preserving the feature numbers of the original file."""
    if isinstance(parts[suffix], str):
        with _open_splitter(suffix, parts) as splitter:
            parts = splitter.extract(start, end)
    parsed = formats.parse(suffix, parts)
    return (
        parsed if suffix == "gpkg" else parsed._replace(numbers=parsed.numbers + start)
    )
