"""Read large CSV files in parallel as splits aligned to record boundaries.

Whether a line starts a record depends on every preceding quote. Each byte range is therefore scanned
for both possible initial states: outside and inside a quoted field. A window over these small
summaries then propagates the actual quote state from range to range.
"""

from __future__ import annotations

import io
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.sources import downloads
from hedgerow.sources.byte_ranges import (
    OVER_PRECEDING_RANGES,
    FILE_SCHEMA,
    FILE_WINDOW_SPEC,
    split_into_ranges,
    read_in_parallel,
)

# A quote is special only at the start of a field; elsewhere it is a literal character.
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_RECORD_RE = re.compile(_FIELD_PATTERN + rb"(?:," + _FIELD_PATTERN + rb")*+\n")
_RECORDS_RE = re.compile(rb"(?:" + _RECORD_RE.pattern + rb")*+")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_splits(files_df: DataFrame, with_header: bool) -> DataFrame:
    """Return ``file_path`` and ``file_bytes`` for each file, with one row per split for files too large to load.

    If ``with_header`` is true, quoted fields may span lines and every split starts with the header.
    Otherwise each line is a record, and its line number in the file is ``lines_before`` plus its line number in the split.
    """
    whole_files_df = files_df.selectExpr(
        "file_path", "file_bytes", "true AS is_first", "0L AS lines_before"
    )
    if "location" not in files_df.columns:
        return whole_files_df
    range_size = downloads.SPLIT_BYTES

    def summarise_range(file: io.BufferedReader, row: dict) -> dict:
        start, lines = _read_lines_in_range(
            file, row["start"], row["start"] + range_size
        )
        as_unquoted = lines.removeprefix(b"" if start else _BYTE_ORDER_MARK)
        as_quoted = b'"' + lines
        continuation_match = _RECORD_RE.match(as_quoted)
        return {
            "lines": lines.count(b"\n"),
            "ends_inside": [
                with_header and not _RECORDS_RE.fullmatch(text)
                for text in (as_unquoted, as_quoted)
            ],
            "first_record": [
                start if lines else None,
                continuation_match and start + continuation_match.end() - 1,
            ],
        }

    def read_split(file: io.BufferedReader, row: dict) -> dict:
        # A byte order mark is valid only at the start of the file, so prefix later splits with the header or a blank line.
        prefix = (
            b""
            if not row["start"]
            else _read_first_record(file) if with_header else b"\n"
        )
        file.seek(row["start"])
        content = prefix + file.read(row["end"] - row["start"])
        return {
            "file_bytes": content,
            "is_first": not prefix,
            "lines_before": row["before"] - bool(prefix),
        }

    summary_schema = "start bigint, lines bigint, ends_inside array<boolean>, first_record array<bigint>"
    splits_df = _align_to_record_boundaries(
        read_in_parallel(
            split_into_ranges(files_df, range_size),
            summarise_range,
            f"{FILE_SCHEMA}, {summary_schema}",
        )
    )
    return whole_files_df.where("file_bytes IS NOT NULL").union(
        read_in_parallel(
            splits_df, read_split, whole_files_df.schema.toNullable().toDDL()
        )
    )


def _align_to_record_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``end`` offsets of the records beginning in each range, and the line count ``before`` it.

    A range either preserves the quote state, toggles it, or resets it to a fixed value regardless of the
    initial state. The state is therefore the parity of the toggles since the last reset.
    """
    cumulative_df = summaries_df.selectExpr(
        "*",
        f"coalesce(sum(int(ends_inside[0])) {OVER_PRECEDING_RANGES}, 0) AS turns",
        f"coalesce(sum(lines) {OVER_PRECEDING_RANGES}, 0) AS before",
    )
    toggles_at_last_reset = f"coalesce(max(IF(ends_inside[0] = ends_inside[1], turns, 0)) {OVER_PRECEDING_RANGES}, 0)"
    starts_df = cumulative_df.withColumn(
        "start", F.expr(f"first_record[int((turns - {toggles_at_last_reset}) % 2)]")
    )
    end_expr = f"coalesce(lead(start) OVER ({FILE_WINDOW_SPEC}), file_size) AS end"
    return starts_df.where("start < file_size").selectExpr("*", end_expr)


def _read_lines_in_range(
    file: io.BufferedReader, start: int, end: int
) -> tuple[int, bytes]:
    """Return the offset of the first line starting in a byte range, and all lines starting in it, including line breaks."""
    if start:
        file.seek(start - 1)
        start += len(file.readline(end - start + 1)) - 1
    lines = file.read(end - start)
    if lines and not lines.endswith(b"\n"):
        lines += file.readline().removesuffix(b"\n") + b"\n"
    return start, lines


def _read_first_record(file: io.BufferedReader) -> bytes:
    record = b""
    while not _RECORD_RE.fullmatch(record.removeprefix(_BYTE_ORDER_MARK)) and (
        line := file.readline()
    ):
        record += line
    return record
