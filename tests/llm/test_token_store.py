import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ParseException
from tokenizers import Tokenizer

from hedgerow.llm import jobs, rans, token_store, word_cache
from hedgerow.llm.rans import CorruptBlockError, FrequencyTable
from hedgerow.llm.tokenizing import TextEncoder
from hedgerow.session import setting
from tests.llm import samples
from tests.support import to_tuples

TOKENIZER_DEFINITION = samples.read_tokenizer_file(jobs.BYTE_LEVEL_FILE)
TOKENIZER = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
ENCODER = TextEncoder(TOKENIZER_DEFINITION)
FRAGMENTS = st.sampled_from(
    [*"ab1'é😀. \n\t\0\x1c\x85\xa0 　▁", " ", " the", "'s", "<|endoftext|>"]
)


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENTS, max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == list(
        map(ids_of, texts)
    )


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 2000)
    for seed in (0, 1, 0, 2, 1):
        text = samples.random_text(seed, 300)
        assert ENCODER.encode(pa.array([text])).values.tolist() == ids_of(text)


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    definition = json.loads(TOKENIZER_DEFINITION)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    modified_definition = json.dumps(definition).encode()
    assert TextEncoder(modified_definition).encode(
        pa.array(["a b d"])
    ).values.tolist() == ids_of("c d")


def make_skewed_ids(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 50_000
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=1))


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000, 1_200_001])
def test_block_round_trips(count):
    ids, table = make_skewed_ids(count)
    assert np.array_equal(table.decode(table.encode(ids)), ids)


def test_single_distinct_id_and_very_rare_ids_round_trip():
    for counts in ([0, 9], [1, 10**15, 0, 1]):
        table = FrequencyTable.from_counts(np.array(counts))
        ids = np.tile(np.flatnonzero(counts), 700)
        assert table.slots.sum() == 2**rans.PRECISION_BITS
        assert np.array_equal(table.decode(table.encode(ids)), ids)


def test_block_size_is_close_to_entropy():
    ids, table = make_skewed_ids(1_000_000)
    assert (
        8 * len(table.encode(ids))
        < 1.03 * -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    )


def test_corruption_is_detected_and_other_segments_stay_readable():
    ids, table = make_skewed_ids(1_200_000)
    corrupted = bytearray(table.encode(ids))
    # Corrupt the first segment by flipping one bit.
    corrupted[100_000] ^= 1
    assert np.array_equal(
        table.decode(corrupted, 600_000, 1_100_000), ids[600_000:1_100_000]
    )
    for block in (
        corrupted,
        table.encode(ids)[:-40],
        b"",
        make_skewed_ids(9)[1].encode(make_skewed_ids(9)[0]),
    ):
        with pytest.raises(CorruptBlockError):
            table.decode(block)


def test_output_files_contain_all_documents_in_order(spark, data, out, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 20_000)
    monkeypatch.setattr(token_store, "BLOCKS_PER_FILE", 3)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = sorted(to_tuples(jobs.store_token_ids(spark, data.folder, out)))

    expected, start = [], 0
    for row in sorted(data.rows("documents"), key=lambda row: row["doc_id"]):
        ids = [*ids_of(row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)),
            )
        )
        start += len(ids)
    assert actual == expected

    files = sorted(Path(out).glob("tokens/blocks/*/*.parquet"))
    stored_doc_ids = [
        i
        for file in files
        for ids in pq.ParquetFile(file).read()["doc_ids"].to_pylist()
        for i in ids
    ]
    assert len(files) > 8 and stored_doc_ids == [row[0] for row in expected]


def test_handles_edge_case_rows(spark, out):
    token_store.write_tokens(
        samples.edge_case_documents(spark), out, TOKENIZER_DEFINITION, end_id=70_000
    )
    rows = sorted(
        token_store.read_tokens(spark, out).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [i for i, _ in samples.EDGE_CASE_ROWS]
    assert sorted(row.ids for row in rows) == sorted(
        [*ids_of(text), 70_000] for _, text in samples.EDGE_CASE_ROWS
    )
    assert [row.start for row in rows[1:]] == [
        row.start + len(row.ids) for row in rows[:-1]
    ]


def test_rerun_overwrites_store_and_failed_run_leaves_it_intact(
    spark, out, monkeypatch
):
    for texts in (["one"], ["two", "three"]):
        token_store.write_tokens(
            samples.documents(spark, texts), out, TOKENIZER_DEFINITION, end_id=2
        )
    with monkeypatch.context() as patch, pytest.raises(ParseException):
        patch.setattr(token_store, "_FREQUENCIES", "no schema")
        token_store.write_tokens(
            samples.documents(spark, ["four"]), out, TOKENIZER_DEFINITION, end_id=2
        )
    with pytest.raises(ValueError, match="integer doc_id"):
        token_store.write_tokens(
            spark.sql("SELECT 'a' AS doc_id, '' AS text"),
            out,
            TOKENIZER_DEFINITION,
            end_id=2,
        )
    assert token_store.read_tokens(spark, out).count() == 2


def test_duplicate_rows_are_spread_across_partitions(spark, out):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            max(
                n_rows
                for _, n_rows in to_tuples(
                    token_store._range_partition_documents(duplicates_df)
                    .checkpoint()
                    .groupBy("run")
                    .count()
                )
            )
            <= 1500
        )
        token_store.write_tokens(duplicates_df, out, TOKENIZER_DEFINITION, 2)
    n_tokens = len(ids_of("the same")) + 1
    result_df = token_store.read_checksums(spark, out).select(
        "doc_id", "start", "n_tokens"
    )
    assert sorted(to_tuples(result_df)) == [
        (7, i * n_tokens, n_tokens) for i in range(4000)
    ]
