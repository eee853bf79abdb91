"""Write a corpus as compressed token ids and read it back in parallel.

A store is a directory of two Parquet tables, so it uses Spark's commit protocol and works on any file system:

- ``blocks``: one row per rANS block of whole documents, with the ``start`` offset of its tokens in the
  corpus and the ``doc_ids`` and ``sizes`` of its documents. Sorted by name, the ``part=...`` partition
  directories hold the blocks in ascending ``doc_id`` order.
- ``frequencies``: the ``slots`` of each token ``id`` in the frequency table shared by all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hedgerow.kernels.arrays import split_by_weight, sizes_to_offsets
from hedgerow.llm.corpus import map_batches, materialize_steps, slice_batches
from hedgerow.llm.hashing import RaggedArray
from hedgerow.llm.rans import CorruptBlockError, FrequencyTable, checksum
from hedgerow.llm.tokenizing import text_encoder
from hedgerow.llm.word_cache import LOOKUP_BYTES
from hedgerow.storage import scratch, tables

BLOCK_IDS = 1 << 20
BLOCKS_PER_FILE = 32
_BLOCKS = (
    "part string, start long, doc_ids array<long>, sizes array<long>, block binary"
)
_FREQUENCIES = "id long, slots long"


def write_tokens(
    documents: DataFrame, path: str, tokenizer: bytes, end_id: int
) -> None:
    """Tokenize every ``text``, append ``end_id`` to each, and write the ids to a store in ``doc_id`` order.

    ``tokenizer`` is the content of a ``tokenizers`` file. A null or empty text produces only the end id,
    and a very long text produces a larger block. Rows with a duplicate or null ``doc_id`` are all
    written, ordered by id (nulls last) and then by a hash of the text. Other columns are ignored.
    Empty input produces an empty store. A non-integer ``doc_id`` column raises ``ValueError``.

    The write is atomic and replaces any existing store.
    """
    if not isinstance(documents.schema["doc_id"].dataType, IntegralType):
        raise ValueError("a token store needs an integer doc_id")
    with tables.new_version(documents.sparkSession, path) as version_path:
        _write_store(documents, version_path, tokenizer, end_id)


def _write_store(
    documents: DataFrame, path: str, tokenizer: bytes, end_id: int
) -> None:
    spark = documents.sparkSession
    with scratch.scope(spark):
        raw_blocks = materialize_steps(
            spark, lambda: _encode_blocks(documents, tokenizer, end_id), "ids"
        )
        freq_table = FrequencyTable.from_counts(
            _to_dense_array(
                raw_blocks.selectExpr("inline(counts)").groupBy("id").sum("count")
            )
        )

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for row in _iter_single_row_batches(batches):
                ids = RaggedArray.from_lists(row["used"]).values[
                    _unpack_indices(row["packed"][0].as_py(), row["n_ids"][0].as_py())
                ]
                yield [*row.columns[:4], [freq_table.encode(ids)]]

        # There is one row per sort partition, so the unpartitioned window stays small.
        partition_totals = raw_blocks.groupBy("run").agg(F.sum("n_ids").alias("ids"))
        partition_offsets = partition_totals.select(
            "run",
            (F.sum("ids").over(Window.orderBy("run")) - F.col("ids")).alias("earlier"),
        )
        with_offsets = raw_blocks.join(
            F.broadcast(partition_offsets), "run"
        ).selectExpr(
            f"format_string('%08d-%06d', run, number DIV {BLOCKS_PER_FILE}) AS part",
            "earlier + start AS start",
            *("doc_ids", "sizes", "n_ids", "counts.id AS used", "packed"),
        )
        blocks = map_batches(with_offsets, compress, _BLOCKS).sortWithinPartitions(
            "part", "start"
        )
        writer = blocks.write.partitionBy("part").option(
            "parquet.enable.dictionary", False
        )
        writer.parquet(f"{path}/blocks", compression="none")
    used_ids = np.flatnonzero(freq_table.slots)
    frequencies = pa.table(
        {"id": used_ids, "slots": freq_table.slots[used_ids].astype(np.int64)}
    )
    spark.createDataFrame(frequencies, _FREQUENCIES).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``.

    A checksum mismatch in any block fails the job.
    """
    return _read(spark, path, lambda ids: [ids.to_lists()], "ids array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_tokens``, but return the token count (``n_tokens``) and checksum (``ids_crc32``) instead of the ids."""
    return _read(
        spark,
        path,
        lambda ids: [ids.sizes, list(map(checksum, ids.each()))],
        "n_tokens long, ids_crc32 long",
    )


def _read(
    spark: SparkSession, path: str, present: Callable[[RaggedArray], list], columns: str
) -> DataFrame:
    freq_table = FrequencyTable(
        _to_dense_array(
            spark.read.schema(_FREQUENCIES).parquet(f"{path}/frequencies")
        ).astype(np.uint64)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _iter_single_row_batches(batches):
            ids = RaggedArray(
                freq_table.decode(row["block"][0].as_py()),
                sizes_to_offsets(row["sizes"].flatten().to_numpy()),
            )
            if len(ids.values) != ids.bounds[-1]:
                raise CorruptBlockError(
                    "a block does not hold as many ids as its documents"
                )
            yield row["doc_ids"].flatten(), row["start"][0].as_py() + ids.bounds[
                :-1
            ], *present(ids)

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return map_batches(blocks, decode, f"doc_id long, start long, {columns}")


def _encode_blocks(documents: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Tokenize the sorted corpus into blocks of ids with their ``counts``, numbered within each partition (``run``)."""
    ids_per_block = BLOCK_IDS

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block_number = offset = 0
        for batch in slice_batches(batches, "text", LOOKUP_BYTES):
            tokens = text_encoder(tokenizer).encode(batch["text"])
            terminated = RaggedArray(
                np.insert(tokens.values, tokens.bounds[1:], end_id),
                sizes_to_offsets(tokens.sizes + 1),
            )
            target_size = (
                len(terminated.values) // (len(terminated.values) // ids_per_block + 1)
                + 1
            )
            for start, end in split_by_weight(terminated.sizes, target_size):
                ids = terminated.values[
                    terminated.bounds[start] : terminated.bounds[end]
                ]
                doc_metadata = (
                    batch["doc_id"][start:end].to_pylist(),
                    terminated.sizes[start:end].tolist(),
                )
                yield [
                    [value]
                    for value in (
                        batch["run"][0].as_py(),
                        block_number,
                        offset,
                        len(ids),
                        *doc_metadata,
                        *_dictionary_encode(ids),
                    )
                ]
                block_number, offset = block_number + 1, offset + len(ids)

    schema = "run int, number int, start long, n_ids long, doc_ids array<long>, sizes array<long>"
    schema += ", counts array<struct<id: int, count: long>>, packed binary"
    return map_batches(_range_partition_documents(documents), tokenize, schema)


def _range_partition_documents(documents: DataFrame) -> DataFrame:
    """Sort the texts and add the partition id as ``run``. The last sort key spreads duplicate rows across partitions."""
    texts = documents.select("doc_id", "text", F.spark_partition_id().alias("run"))
    ordered = texts.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "run")
    return ordered.withColumn("run", F.spark_partition_id())


def _dictionary_encode(ids: np.ndarray) -> tuple[list, bytes]:
    """Return (id, count) pairs for the distinct ids, and each id's index in that list, packed in the smallest dtype."""
    counts = np.bincount(ids)
    used_ids = np.flatnonzero(counts)
    dictionary_indices = (np.cumsum(counts > 0) - 1).astype(
        np.min_scalar_type(len(used_ids))
    )
    return (
        list(zip(used_ids.tolist(), counts[used_ids].tolist())),
        dictionary_indices[ids].tobytes(),
    )


def _unpack_indices(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // count}")


def _iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _to_dense_array(pairs: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by id. There is at most one row per vocabulary id."""
    ids, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, dtype=np.int64)
    dense[ids] = values
    return dense
