"""Split a large JSON object into smaller objects, each holding a slice of one of its arrays.

An array can be split at any comma between its elements, but identifying those commas depends on all
preceding quotes and brackets. Each byte range is therefore summarised independently, and running sums over
the summaries give its initial nesting depth and whether it starts inside a string. Line breaks are irrelevant.
"""

from __future__ import annotations

import io
import json
import re

import numpy as np
from pyspark.sql import DataFrame

from hedgerow.sources import downloads
from hedgerow.sources.byte_ranges import (
    OVER_PRECEDING_RANGES,
    FILE_SCHEMA,
    FILE_WINDOW_SPEC,
    split_into_ranges,
    read_in_parallel,
)

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_WHITESPACE = re.compile(rb"[ \t\r\n]+")
# Nesting depth between the elements of an array that is a member of the top-level object.
_MEMBER_DEPTH = 2


def split_large_files(files_df: DataFrame, array_key: str) -> DataFrame:
    """Split the files that were too large to load into rows of ``file_path``, ``start`` and ``file_bytes``.

    Each split is an object whose ``array_key`` array holds the next slice of elements. Members before that
    array go in the first split, and members after it in the last. A file is valid JSON if and only if all
    its splits are valid and, when there are several, none has an empty array.
    """
    range_size = downloads.SPLIT_BYTES
    quoted_key = json.dumps(array_key).encode()

    def summarise_range(file: io.BufferedReader, row: dict) -> dict:
        _, chars = _find_structural_chars(file, row["start"], range_size)
        quote_count = int(np.count_nonzero(chars == ord('"')))
        return {
            "quotes": quote_count,
            "rise": [
                int(_steps(chars[_outside_string_mask(chars, in_string)]).sum())
                for in_string in (0, 1)
            ],
        }

    def find_split_point(file: io.BufferedReader, row: dict) -> dict:
        offsets, chars = _find_structural_chars(file, row["start"], range_size)
        outside_string = _outside_string_mask(chars, row["in_string"])
        offsets, chars, depth_deltas = (
            offsets[outside_string],
            chars[outside_string],
            _steps(chars[outside_string]),
        )
        depth = row["depth"] + np.cumsum(depth_deltas)
        in_first_member = np.minimum.accumulate(depth - depth_deltas) >= _MEMBER_DEPTH
        comma_offsets = offsets[
            (chars == ord(",")) & (depth == _MEMBER_DEPTH) & in_first_member
        ]
        open_bracket_offsets = offsets[(depth_deltas > 0) & (depth == _MEMBER_DEPTH)]
        return {
            "comma": int(comma_offsets[0]) if len(comma_offsets) else None,
            "opens_list": (
                _is_member_array_start(file, int(open_bracket_offsets[-1]), quoted_key)
                if len(open_bracket_offsets)
                else None
            ),
        }

    def read_split(file: io.BufferedReader, row: dict) -> dict:
        file.seek(row["start"])
        content = file.read(row["end"] - row["start"])
        prefixed_content = (
            b"{" + quoted_key + b":[" + content[1:] if row["start"] else content
        )
        return {
            "file_bytes": prefixed_content + b"]}" * (row["end"] < row["file_size"])
        }

    summaries_df = read_in_parallel(
        split_into_ranges(files_df, range_size),
        summarise_range,
        f"{FILE_SCHEMA}, start long, quotes long, rise array<long>",
    )
    states_df = summaries_df.selectExpr(
        "*", f"int(coalesce(sum(quotes) {OVER_PRECEDING_RANGES}, 0) % 2) AS in_string"
    )
    states_df = states_df.selectExpr(
        "*", f"coalesce(sum(rise[in_string]) {OVER_PRECEDING_RANGES}, 0) AS depth"
    )
    candidates_df = read_in_parallel(
        states_df,
        find_split_point,
        f"{FILE_SCHEMA}, start long, comma long, opens_list boolean",
    )
    start_expr = f"CASE WHEN start = 0 THEN 0 WHEN last(opens_list, true) {OVER_PRECEDING_RANGES} THEN comma END AS start"
    starts_df = candidates_df.selectExpr(
        "file_path", "location", "file_size", start_expr
    ).where("start IS NOT NULL")
    splits_df = starts_df.selectExpr(
        "*", f"coalesce(lead(start) OVER ({FILE_WINDOW_SPEC}), file_size) AS end"
    )
    return read_in_parallel(
        splits_df, read_split, "file_path string, start long, file_bytes binary"
    )


def _find_structural_chars(
    file: io.BufferedReader, start: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of the unescaped quotes, brackets and commas in a range."""
    lookbehind = _count_backslashes_before(file, start) % 2
    file.seek(start - lookbehind)
    content = np.frombuffer(_ESCAPE.sub(b"__", file.read(size + lookbehind)), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[content])
    return offsets + (start - lookbehind), content[offsets]


def _outside_string_mask(chars: np.ndarray, in_string: int) -> np.ndarray:
    """Return a mask of the characters after which no string is open, given the initial ``in_string`` state."""
    return np.cumsum(chars == ord('"')) % 2 == in_string


def _steps(chars: np.ndarray) -> np.ndarray:
    return np.isin(chars, list(b"[{")).astype(np.int8) - np.isin(chars, list(b"]}"))


def _read_block_before(file: io.BufferedReader, end: int) -> bytes:
    return file.read(end - file.seek(max(end - io.DEFAULT_BUFFER_SIZE, 0)))


def _count_backslashes_before(file: io.BufferedReader, end: int) -> int:
    start = end
    while (block := _read_block_before(file, start)).endswith(b"\\"):
        start -= len(block) - len(block.rstrip(b"\\"))
    return end - start


def _is_member_array_start(
    file: io.BufferedReader, offset: int, quoted_key: bytes
) -> bool:
    """Return whether the bracket at ``offset`` opens an array that is the value of ``quoted_key``."""
    text, end = b"", offset + 1
    while end and len(text) < len(b", " + quoted_key + b" : ["):
        block = _read_block_before(file, end)
        text = _WHITESPACE.sub(b" ", block + text)
        end = end - len(block)
    return bool(re.search(rb"[{,] ?" + re.escape(quoted_key) + rb" ?: ?\[\Z", text))
