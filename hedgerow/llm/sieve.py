"""Find records with duplicate keys among a very large number of small records.

Band keys and anchors outnumber documents 100 to 1, and nearly all are unique. Shuffling them as rows
would cost more than shuffling the corpus itself, so they are packed into binary blocks, one per key
range. Spark groups the blocks by range, and the number of ranges scales with the record count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.kernels.arrays import run_start_mask
from hedgerow.llm.corpus import map_batches
from hedgerow.llm.hashing import RaggedArray, mix_bits, hash_to_bucket
from hedgerow.session import min_partition_count

# Records per map-side sort, records per key range, and key ranges per reduce task.
RECORDS_PER_SORT = 1 << 19
RECORDS_PER_RANGE = 1 << 18
RANGES_PER_TASK = 4
# Maximum blocks per sender. More ranges than this take multiple shuffles, to avoid nearly empty blocks.
FAN_OUT = 4096
_RESOLVED_BLOCKS = 64
_BLOCK_SCHEMA = "address long, settled boolean, width int, records binary"

RecordProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def find_duplicate_key_records(
    df: DataFrame,
    produce_records: RecordProducer,
    format_output: Callable[[np.ndarray], Iterable],
    columns: str,
    estimated_records: int,
    key_width: int = 1,
) -> DataFrame:
    """Return the records whose key also occurs in a different record.

    ``produce_records`` converts a partition's batches into uint64 matrices with one record per row.
    The first ``key_width`` columns are the key, which must be a well-mixed hash. ``format_output`` converts
    a matrix of matching records into the output ``columns``; a record produced twice may appear twice.
    ``estimated_records`` is the approximate record count and affects only partitioning.

    Hot keys do not cause skew. Once a sender has seen a key in two records, its remaining records are known
    duplicates, so they are marked ``settled`` and spread across other ranges. A retried task must route them
    identically, so the rows of ``df`` must be in a deterministic order, such as from a scan or a sort.
    """
    router = _ShuffleRouter(estimated_records)

    def route_records(records: np.ndarray, settled: np.ndarray, span: int) -> list:
        records, first = _sort_and_deduplicate(records, key_width)
        is_surplus = ~(first | np.roll(first, 1))
        pending = records.compress(~is_surplus, 0)
        settled = np.concatenate([settled, records.compress(is_surplus, 0)])
        blocks = router.pack(pending, pending[:, 0], span), router.pack(
            settled, _load_balancing_hashes(settled), 1, settled=True
        )
        return [a + b for a, b in zip(*blocks)]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            route_records(records, records[:0], router.spans[0])
            for records in _coalesce_matrices(produce_records(batches))
        )

    def repack_blocks(span: int, blocks: pa.Table) -> list:
        return route_records(
            _unpack_records(blocks), _unpack_records(blocks, settled=True), span
        )

    def emit_duplicates(blocks: pa.Table) -> Iterable:
        records, first = _sort_and_deduplicate(_unpack_records(blocks), key_width)
        return format_output(
            np.concatenate(
                [
                    records.compress(_duplicate_mask(first), 0),
                    _unpack_records(blocks, settled=True),
                ]
            )
        )

    return router.deliver(
        map_batches(df, pack_partition, _BLOCK_SCHEMA),
        repack_blocks,
        emit_duplicates,
        columns,
    )


def find_duplicate_key_positions(
    df: DataFrame,
    produce_records: RecordProducer,
    estimated_records: int,
    key_width: int = 1,
) -> DataFrame:
    """Run ``find_duplicate_key_records`` on (key, document, position) records and collect ``starts`` per matching ``doc``."""
    router = _ShuffleRouter(estimated_records)

    def pack_by_document(records: np.ndarray) -> list:
        return router.pack(
            records[:, key_width:], mix_bits(records[:, key_width]), router.spans[0]
        )

    def repack_blocks(span: int, blocks: pa.Table) -> list:
        doc_positions = _unpack_records(blocks)
        return router.pack(doc_positions, mix_bits(doc_positions[:, 0]), span)

    def collect_positions(blocks: pa.Table) -> tuple:
        documents, positions = _unpack_records(blocks).view(np.int64).T
        order = np.argsort(documents)
        run_starts = np.flatnonzero(run_start_mask(documents[order]))
        return (
            documents[order[run_starts]],
            RaggedArray(
                positions[order].astype(np.int32), np.append(run_starts, len(order))
            ).to_lists(),
        )

    duplicates_df = find_duplicate_key_records(
        df,
        produce_records,
        pack_by_document,
        _BLOCK_SCHEMA,
        estimated_records,
        key_width,
    )
    return router.deliver(
        duplicates_df, repack_blocks, collect_positions, "doc long, starts array<int>"
    )


def to_record_matrix(*columns: np.ndarray) -> np.ndarray:
    """Stack integer columns into a uint64 matrix, preserving the bit pattern of signed values."""
    return np.column_stack([column.astype(np.uint64, copy=False) for column in columns])


class _ShuffleRouter:
    """Routes records to their key ranges. Each shuffle narrows a record's destination to a smaller span of ranges."""

    def __init__(self, num_records: int):
        self.ranges = max(1, math.ceil(num_records / RECORDS_PER_RANGE))
        self.spans = [1]
        while self.spans[0] * FAN_OUT < self.ranges:
            self.spans.insert(0, self.spans[0] * FAN_OUT)

    def pack(
        self, records: np.ndarray, hashes: np.ndarray, span: int, settled: bool = False
    ) -> list[list]:
        """Pack records into one block per span of ranges that the hashes fall into, addressed to any range in that span.

        Records are byte-transposed so that their many zero bytes compress well.
        """
        span_ids = hash_to_bucket(hashes, self.ranges) // span
        order = np.argsort(span_ids.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(run_start_mask(span_ids[order]))
        addresses = span_ids[order[starts]] * span + hash_to_bucket(
            mix_bits(np.add.reduceat(hashes[order], starts)), span
        )
        payloads = [
            chunk.T.copy().tobytes()
            for chunk in np.split(records.take(order, 0).view(np.uint8), starts)[1:]
        ]
        return [
            addresses.tolist(),
            [settled] * len(starts),
            [records.shape[1]] * len(starts),
            payloads,
        ]

    def deliver(
        self,
        blocks_df: DataFrame,
        repack_fn: Callable[[int, pa.Table], list],
        reduce_fn: Callable[[pa.Table], Iterable],
        columns: str,
    ) -> DataFrame:
        """Shuffle blocks through each remaining span with ``repack_fn``, then reduce each range to ``columns`` with ``reduce_fn``."""
        for span in self.spans[1:]:
            blocks_df = self._by_address(
                blocks_df, partial(repack_fn, span), _BLOCK_SCHEMA
            )
        return self._by_address(blocks_df, reduce_fn, columns)

    def _by_address(
        self,
        blocks_df: DataFrame,
        group_fn: Callable[[pa.Table], Iterable],
        columns: str,
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(columns))

        def process_group(blocks: pa.Table) -> pa.Table:
            return pa.table(list(group_fn(blocks)), schema=schema)

        num_partitions = max(
            math.ceil(self.ranges / RANGES_PER_TASK),
            min(self.ranges, min_partition_count(blocks_df.sparkSession)),
        )
        return (
            blocks_df.repartition(num_partitions, "address")
            .groupBy("address")
            .applyInArrow(process_group, columns)
        )


def _unpack_records(blocks: pa.Table, settled: bool = False) -> np.ndarray:
    payloads = (
        blocks["records"].filter(blocks["settled"].to_numpy() == settled).to_pylist()
    )
    record_bytes = 8 * blocks["width"][0].as_py()
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(record_bytes, -1).T.copy()
        for payload in (b"", *payloads)
    ]
    return np.concatenate(chunks).view(np.uint64)


def _load_balancing_hashes(records: np.ndarray) -> np.ndarray:
    """Return hashes that spread records over a few ranges, which vary with the batch's contents but not its order."""
    hashes = mix_bits(records.sum(axis=1))
    return mix_bits(
        hash_to_bucket(hashes, _RESOLVED_BLOCKS).view(np.uint64) + hashes.sum()
    )


def _coalesce_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_records += len(matrix)
        if num_records >= RECORDS_PER_SORT:
            yield np.concatenate(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield np.concatenate(buffer)


def _duplicate_mask(first: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of two or more, given the mask of run starts."""
    return ~(first & np.roll(first, -1))


def _sort_and_deduplicate(
    records: np.ndarray, key_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct records and a mask of the first record for each key."""
    records = records.take(np.argsort(records[:, 0]), 0)
    tied_indices = np.flatnonzero(_duplicate_mask(run_start_mask(records[:, 0])))
    tied_records = records.take(tied_indices, 0)
    records[tied_indices] = tied_records.take(np.lexsort(tied_records.T[::-1]), 0)
    records = records.compress(run_start_mask(*records.T), 0)
    return records, run_start_mask(*records.T[:key_width])
