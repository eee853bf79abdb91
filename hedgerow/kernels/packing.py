"""Lossless, compact binary encoding for bundles of pieces.

Adjacent trapezoids share edges, so most coordinates are stored as a back-reference to an equal
value. The rest are literals, stored as a delta-encoded integer part plus any fractional bits.
Everything is compressed with DEFLATE except the low fractional bits, which are incompressible.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from hedgerow.kernels.arrays import sizes_to_offsets
from hedgerow.kernels.pieces import CORNER_FIELDS, PIECE_DTYPE, pieces_from_columns

# Format version. Bump it whenever a change makes previously stored pieces unreadable.
FORMAT = 2
# Codes for literal coordinates. The values in between are back-reference distances.
_WHOLE, _FRACTIONAL = 0, 255
_COORDS_PER_PIECE = len(CORNER_FIELDS)
_RAW_DEFLATE_WBITS = -zlib.MAX_WBITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(pieces: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Encode consecutive bundles of pieces as one byte string each. Bundle ``sizes`` must be from 1 to 255."""
    coords = np.column_stack([pieces[name] for name in CORNER_FIELDS]).ravel()
    bundle_ids = np.repeat(np.arange(len(sizes)), _COORDS_PER_PIECE * sizes)
    bits = coords.view(np.uint64)
    int_parts = np.where(np.abs(coords) < 2**31, coords, 0).astype(np.int32)
    frac_bits = bits ^ int_parts.astype(float).view(np.uint64)
    codes = np.where(frac_bits, _FRACTIONAL, _WHOLE).astype(np.uint8)
    # Sorting packed (hash, index) keys is much faster than a stable sort, and a collision only misses a duplicate.
    order = (
        np.sort(
            (bits * _HASH_MULTIPLIER).view(np.int64) >> 32 << 32 | np.arange(len(bits))
        )
        & 0xFFFFFFFF
    )
    prev, curr = order[:-1], order[1:]
    is_duplicate = (
        (bits[prev] == bits[curr])
        & (bundle_ids[prev] == bundle_ids[curr])
        & (curr - prev < _FRACTIONAL)
    )
    codes[curr[is_duplicate]] = (curr - prev)[is_duplicate]

    literal_idx, offsets = _literal_coordinates(codes, sizes)
    deltas = np.diff(int_parts[literal_idx], prepend=np.int32(0))
    deltas[offsets[:-1]] = int_parts[literal_idx[offsets[:-1]]]
    deltas, frac_idx = _to_byte_planes((deltas << 1) ^ (deltas >> 31)), np.flatnonzero(
        codes == _FRACTIONAL
    )
    high_bits = _to_byte_planes(frac_bits[frac_idx] >> np.uint64(32))
    low_bits = frac_bits[frac_idx].astype("<u4")
    edge_flags, codes = (pieces["owns0"] + 2 * pieces["owns1"]).astype(
        np.uint8
    ), codes.reshape(-1, _COORDS_PER_PIECE)

    packed = []
    section_offsets = (
        sizes_to_offsets(sizes),
        offsets,
        np.searchsorted(frac_idx, _COORDS_PER_PIECE * sizes_to_offsets(sizes)),
    )
    for (start, end), (delta_start, delta_end), (frac_start, frac_end) in zip(
        *(pairwise(bounds.tolist()) for bounds in section_offsets)
    ):
        payload = b"".join(
            part.tobytes()
            for part in (
                codes[start:end],
                edge_flags[start:end],
                high_bits[:, frac_start:frac_end],
                deltas[:, delta_start:delta_end],
            )
        )
        packed.append(
            bytes([end - start])
            + zlib.compress(payload, wbits=_RAW_DEFLATE_WBITS)
            + low_bits[frac_start:frac_end].tobytes()
        )
    return packed


def unpack(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode bundles, returning their concatenated pieces and the size of each bundle."""
    if not packed:
        return np.zeros(0, PIECE_DTYPE), np.zeros(0, dtype=np.int64)
    codes, edge_flags, high_bits, deltas, low_bits = (
        np.concatenate(parts, axis=-1) for parts in zip(*map(_split_sections, packed))
    )
    sizes = np.array([data[0] for data in packed], dtype=np.int64)
    (literal_idx, offsets), deltas = _literal_coordinates(
        codes, sizes
    ), _from_byte_planes(deltas)
    prefix_sums = sizes_to_offsets((deltas >> 1) ^ -(deltas & 1))
    coords = np.empty(len(codes))
    coords[literal_idx] = (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    ).astype(np.int32)
    coords.view(np.int64)[codes == _FRACTIONAL] ^= _from_byte_planes(
        high_bits
    ) << 32 | low_bits.view("<u4")

    source_idx = np.arange(len(codes)) - codes % _FRACTIONAL
    while not np.array_equal(next_source_idx := source_idx[source_idx], source_idx):
        source_idx = next_source_idx
    return (
        pieces_from_columns(
            *coords[source_idx].reshape(-1, _COORDS_PER_PIECE).T,
            edge_flags & 1,
            edge_flags >> 1,
        ),
        sizes,
    )


def _split_sections(data: bytes) -> tuple[np.ndarray, ...]:
    decompressor = zlib.decompressobj(_RAW_DEFLATE_WBITS)
    payload = np.frombuffer(decompressor.decompress(data[1:]), np.uint8)
    low_bits = np.frombuffer(decompressor.unused_data, np.uint8)
    flags_start = _COORDS_PER_PIECE * data[0]
    high_start = (_COORDS_PER_PIECE + 1) * data[0]
    deltas_start = high_start + len(low_bits)
    return (
        payload[:flags_start],
        payload[flags_start:high_start],
        payload[high_start:deltas_start].reshape(4, -1),
        payload[deltas_start:].reshape(4, -1),
        low_bits,
    )


def _literal_coordinates(
    codes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of literal coordinates, ordered x, floor, roof within each bundle, and the bundle offsets."""
    literal_idx = np.flatnonzero(codes % _FRACTIONAL == _WHOLE)
    offsets = np.searchsorted(literal_idx, _COORDS_PER_PIECE * sizes_to_offsets(sizes))
    sort_key = (
        np.repeat(_COORDS_PER_PIECE * np.arange(len(sizes)), np.diff(offsets))
        + literal_idx % _COORDS_PER_PIECE // 2
    )
    return literal_idx[np.argsort(sort_key, kind="stable")], offsets


def _to_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Byte-shuffle 32-bit integers into one row per byte position, grouping zero bytes for better compression."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes.T.copy().view("<u4").ravel().astype(np.int64)
