"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) of a block of ids, in interleaved lanes.

Id ``i`` of a block belongs to lane ``i % num_lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words (Giesen, 2014), so advancing every lane takes only a few NumPy operations. A block
contains, in little-endian order:

- a header: ``rANS``, the frequency table checksum, the id count, the lane count and the steps per segment;
- one checkpoint per segment: its stream offset, the CRC-32 of its ids, and the lane states;
- the stream.

Given the frequency table, any segment of any block can be decoded and verified independently.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQII")
_PRECISION = np.uint64(PRECISION_BITS)
_WORD_BITS = np.uint64(32)
_SLOT_MASK = np.uint64(2**PRECISION_BITS - 1)
# States stay in the range [2**31, 2**63).
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_OVERFLOW_SHIFT = np.uint64(63 - PRECISION_BITS)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))


@dataclass(frozen=True, eq=False)
class FrequencyTable:
    """Quantized frequency of each id, out of ``2**PRECISION_BITS`` slots. An id with no slots cannot be encoded."""

    slots: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Give each observed id one slot, and allocate the rest by the largest remainder method."""
        free_slots = 2**PRECISION_BITS - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"at most {2**PRECISION_BITS} different ids can be encoded"
            )
        remainders, quotas = np.modf(counts / max(counts.sum(), 1) * free_slots)
        quotas[
            np.argsort(-remainders, kind="stable")[: free_slots - int(quotas.sum())]
        ] += 1
        return cls(np.where(counts > 0, quotas + 1, 0).astype(np.uint64))

    @cached_property
    def _first_slot(self) -> np.ndarray:
        return np.cumsum(self.slots) - self.slots

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.slots), dtype=np.min_scalar_type(len(self.slots)))
        return np.repeat(ids, self.slots.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode the ids as one block. Encoding runs in reverse so that decoding can run forwards."""
        if not self.slots[ids].all():
            raise ValueError("an id has no slot in the frequency table")
        num_lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
        num_steps = -(-len(ids) // num_lanes)
        checkpoints = np.zeros(
            -(-num_steps // SEGMENT_STEPS), _checkpoint_dtype(num_lanes)
        )
        states = np.full(num_lanes, _STATE_LOWER_BOUND)
        words = []
        words_written = 0
        for step in reversed(range(num_steps)):
            symbols = ids[step * num_lanes : (step + 1) * num_lanes].astype(np.int64)
            state = states[: len(symbols)]
            frequencies = self.slots[symbols]
            overflow_lanes = np.flatnonzero(state >> _OVERFLOW_SHIFT >= frequencies)
            words.append(state[overflow_lanes].astype("<u4").tobytes())
            words_written += len(overflow_lanes)
            state[overflow_lanes] >>= _WORD_BITS
            quotients = state // frequencies
            state += (
                (quotients << _PRECISION)
                - quotients * frequencies
                + self._first_slot[symbols]
            )
            if step % SEGMENT_STEPS == 0:
                segment = ids[step * num_lanes : (step + SEGMENT_STEPS) * num_lanes]
                checkpoints[step // SEGMENT_STEPS] = (
                    words_written,
                    checksum(segment),
                    states,
                )
        checkpoints["place"] = words_written - checkpoints["place"]
        header = _HEADER.pack(
            _MAGIC, checksum(self.slots), len(ids), num_lanes, SEGMENT_STEPS
        )
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return a block's ids in the range ``[start, end)``, decoding only the segments that contain them."""
        try:
            magic, table_checksum, num_ids, num_lanes, segment_steps = (
                _HEADER.unpack_from(block)
            )
            if (magic, table_checksum) != (_MAGIC, checksum(self.slots)):
                raise ValueError("it was not written with this frequency table")
            segment_size, end = num_lanes * segment_steps, (
                num_ids if end is None else min(end, num_ids)
            )
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(num_lanes),
                -(-num_ids // segment_size),
                _HEADER.size,
            )
            stream = np.frombuffer(
                block, "<u4", offset=_HEADER.size + checkpoints.nbytes
            )
            segment_indices = range(start // segment_size, -(-end // segment_size))
            segments = [
                self._segment(
                    checkpoints[i],
                    stream,
                    min(segment_size, num_ids - i * segment_size),
                )
                for i in segment_indices
            ]
        except (ValueError, IndexError, ZeroDivisionError, struct.error) as error:
            raise CorruptBlockError(f"cannot decode a block: {error}") from error
        return np.concatenate([np.zeros(0, np.int32), *segments])[
            start % segment_size :
        ][: end - start]

    def _segment(
        self, checkpoint: np.void, stream: np.ndarray, num_ids: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        stream_offset = int(checkpoint["place"])
        ids = np.empty(num_ids, dtype=np.int32)
        for start in range(0, num_ids, len(states)):
            state = states[: num_ids - start]
            slot = state & _SLOT_MASK
            ids[start : start + len(state)] = symbols = self._id_of_slot[
                slot.view(np.int64)
            ].astype(np.int64)
            state[:] = (
                self.slots[symbols] * (state >> _PRECISION)
                + slot
                - self._first_slot[symbols]
            )
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS
                | stream[stream_offset : stream_offset + len(underflow_lanes)]
            )
            stream_offset += len(underflow_lanes)
        if checksum(ids) != checkpoint["crc32"]:
            raise ValueError("a segment's checksum is wrong")
        return ids


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("crc32", "<u4"), ("states", "<u8", (num_lanes,))]
    )
