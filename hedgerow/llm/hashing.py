"""Vectorised tokenisation and hashing of text batches into flat NumPy arrays of words, characters and shingles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hedgerow.kernels.arrays import expand_runs, sizes_to_offsets

# SplitMix64 constants. Each can also be used as the base of a polynomial hash.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)
# Finaliser shifts and multipliers for 8-byte (SplitMix64) and 4-byte (MurmurHash3) integers.
_MIX_CONSTANTS = {
    8: (30, MIX_A, 27, MIX_B, 31),
    4: (16, 0x85EBCA6B, 13, 0xC2B2AE35, 16),
}
# Uppercase letters whose lowercase form is longer or context-dependent.
_SPECIAL_CASING_CHARS = "İΣ"
# Only the first two Unicode planes contain cased letters.
_CASE_TABLE_SIZE = 0x20000
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class RaggedArray(NamedTuple):
    """One variable-length run of values per text. The run for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list column, treating nulls as empty lists."""
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text. The array must be aligned with ``self.values``."""
        return np.diff(np.cumulative_sum(values, include_initial=True)[self.bounds])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit or 32-bit integers bijectively, so that each output bit depends on every input bit."""
    shift_a, multiplier_a, shift_b, multiplier_b, shift_c = _MIX_CONSTANTS[
        values.itemsize
    ]
    values = values ^ (values >> shift_a)
    values *= multiplier_a
    values ^= values >> shift_b
    values *= multiplier_b
    values ^= values >> shift_c
    return values


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly onto ``range(num_buckets)`` by their high bits, preserving order."""
    if hashes.itemsize == 4:
        return (
            hashes // np.uint32(-(-(2**32) // num_buckets))
            if num_buckets > 1
            else np.zeros_like(hashes)
        )
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(text_bytes: RaggedArray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes. This is the inverse of ``to_utf8_bytes``."""
    buffers = map(pa.py_buffer, (text_bytes.bounds.astype(np.int32), text_bytes.values))
    return pa.StringArray.from_buffers(len(text_bytes.bounds) - 1, *buffers)


def lower_code_points(texts: pa.Array) -> RaggedArray:
    """Return the 32-bit code points of each text, lowercased as by ``str.lower``. Nulls are treated as empty."""
    texts = pc.ascii_lower(texts).fill_null("")
    concatenated = str(to_utf8_bytes(texts).values, "utf-8")
    if any(char in concatenated for char in _SPECIAL_CASING_CHARS):
        return lower_code_points(
            pa.array([text.lower() for text in texts.to_pylist()], texts.type)
        )
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4").copy()
    non_ascii_indices = np.flatnonzero(
        code_points - np.uint32(0x80) < _CASE_TABLE_SIZE - 0x80
    )
    code_points[non_ascii_indices] = _lower_case_table()[code_points[non_ascii_indices]]
    return RaggedArray(code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy()))


@cache
def _lower_case_table() -> np.ndarray:
    return np.array(
        [ord(chr(code_point).lower()[0]) for code_point in range(_CASE_TABLE_SIZE)],
        dtype=np.uint32,
    )


class WordOffsets(NamedTuple):
    """Start and end byte offsets of the words in a batch of texts. ``bounds`` delimits the words of each text."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordOffsets:
        """Split texts on ASCII whitespace."""
        text_bytes = to_utf8_bytes(texts)
        return cls.where(
            text_bytes,
            (text_bytes.values != 0x20) & (text_bytes.values - np.uint8(0x09) > 4),
        )

    @classmethod
    def where(cls, text_bytes: RaggedArray, word_mask: np.ndarray) -> WordOffsets:
        """Treat each contiguous run of bytes selected by ``word_mask`` as a word."""
        continues_word = np.zeros(len(word_mask) + 1, dtype=bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[text_bytes.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return cls(
            text_bytes,
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, text_bytes.bounds),
        )

    def hashes(self) -> RaggedArray:
        """Hash all bytes of each word, reading them in 8-byte chunks."""
        padded = np.concatenate([self.text.values, np.zeros(8, dtype=np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix_bits(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )

        word_index, chunk_index = expand_runs((lengths - 1) >> 3)
        chunk_starts = self.starts[word_index] + 8 * (chunk_index + 1)
        tail_chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_index] - chunk_starts, 8)]
        )
        np.add.at(
            hashes,
            word_index,
            mix_bits(mix_bits(tail_chunks) + (chunk_index + 1).view(np.uint64)),
        )
        return RaggedArray(mix_bits(hashes), self.bounds)


def spaced_hashes(
    values: np.ndarray, offsets: Sequence[int], base: np.uint64 = GOLDEN
) -> np.ndarray:
    """Hash the values at the given ascending ``offsets`` from each start position where all offsets are in range."""
    count = max(len(values) - offsets[-1], 0)
    base = base.astype(values.dtype)
    hashes = values[offsets[0] : offsets[0] + count] * base
    for offset in offsets[1:]:
        hashes += values[offset : offset + count]
        hashes *= base
    return hashes


def hash_shingles(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash every window of ``width`` consecutive tokens. The hashes have the same dtype as the tokens.

    A text shorter than ``width`` produces one shingle, and an empty text produces none.
    """
    padding = np.where(tokens.sizes > 0, np.maximum(width - tokens.sizes, 0), 0)
    values = tokens.values
    if padding.any():
        values = np.insert(
            values, np.repeat(tokens.bounds[1:], padding), MIX_A.astype(values.dtype)
        )
    sizes = tokens.sizes + padding
    is_valid_start = np.ones(len(values), dtype=bool)
    is_valid_start[np.cumsum(sizes)[sizes > 0, None] - np.arange(1, width)] = False
    hashes = spaced_hashes(values, range(width))
    return RaggedArray(
        mix_bits(hashes[is_valid_start[: len(hashes)]]),
        sizes_to_offsets(np.maximum(sizes - width + 1, 0)),
    )


def distinct(runs: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values within each run."""
    sorted_runs = RaggedArray(runs.values.copy(), runs.bounds)
    for run in sorted_runs.each():
        run.sort()
    is_first = np.ones(len(sorted_runs.values) + 1, dtype=bool)
    is_first[1:-1] = sorted_runs.values[1:] != sorted_runs.values[:-1]
    is_first[runs.bounds] = True
    duplicate_indices = np.flatnonzero(~is_first)
    return RaggedArray(
        sorted_runs.values[is_first[:-1]],
        runs.bounds - np.searchsorted(duplicate_indices, runs.bounds),
    )
