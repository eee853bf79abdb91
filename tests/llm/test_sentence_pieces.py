import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hedgerow.llm import jobs, sentence_pieces
from hedgerow.llm.hashing import RaggedArray
from hedgerow.llm.sentence_pieces import (
    ParityError,
    SentencePieceTokenizer,
    build_tokenizer,
)
from tests.llm import samples

MODEL = samples.read_tokenizer_file(jobs.SENTENCE_PIECE_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
FRAGMENTS = st.sampled_from(
    [*"ab1é😀𒀀. \n\t\xa0▁ﬁ", " ", " " * 7, " the", "ing", "<s>", "<unk>", "<0x41>"]
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4)


def make_unigram_model(tidy):
    """Build a unigram model from the BPE pieces with random scores; ``tidy`` adds NFKC and extra-space removal."""
    proto = ModelProto.FromString(MODEL)
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    # Avoid ties: a run of one character could have several segmentations with exactly the same score.
    unambiguous_pieces = [
        piece
        for piece in proto.pieces
        if len(piece.piece) == 1 or len(set(piece.piece)) > 2
    ]
    proto.ClearField("pieces")
    for piece in unambiguous_pieces:
        proto.pieces.add(
            piece=piece.piece, type=piece.type, score=-5 - 9 * rng.random()
        )
    if tidy:
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        proto.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
        for option in (
            "add_dummy_prefix",
            "remove_extra_whitespaces",
            "escape_whitespaces",
        ):
            setattr(proto.normalizer_spec, option, True)
    return proto.SerializeToString()


@pytest.fixture(scope="module", params=["bpe", "unigram", "normalising unigram"])
def both(request):
    model = (
        MODEL
        if request.param == "bpe"
        else make_unigram_model(tidy=request.param != "unigram")
    )
    return sentence_pieces._Backend(
        SentencePieceTokenizer(model, verify=False)
    ), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    backend, reference = both
    ids = backend.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference.encode(texts)
    assert backend.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_space_runs_of_any_length_match_sentencepiece():
    tokenizer = build_tokenizer(ModelProto.FromString(MODEL))
    for text in (
        f"{prefix}{' ' * count}{suffix}"
        for count in range(140)
        for prefix in ("", "a")
        for suffix in ("", "b", "1")
    ):
        ids = tokenizer.encode(text).ids
        assert ids == REFERENCE_PROCESSOR.encode(text) and tokenizer.decode(ids) == text


def test_decoding_control_ids_and_invalid_utf8_matches_sentencepiece():
    ids = [
        1,
        *REFERENCE_PROCESSOR.encode("a b"),
        3 + 0xE2,
        3 + 0x96,
        *REFERENCE_PROCESSOR.encode("c"),
        0,
        2,
    ]
    backend = sentence_pieces._Backend(SentencePieceTokenizer(MODEL))
    assert backend.decode(
        RaggedArray(np.array(ids), np.array([0, len(ids)]))
    ).to_pylist() == [REFERENCE_PROCESSOR.decode(ids)]


def test_mismatch_with_sentencepiece_raises_parity_error(monkeypatch):
    mismatched_tokenizer = build_tokenizer(
        ModelProto.FromString(make_unigram_model(tidy=False))
    )
    monkeypatch.setattr(
        sentence_pieces, "build_tokenizer", lambda proto: mismatched_tokenizer
    )
    with pytest.raises(ParityError):
        sentence_pieces._Backend(SentencePieceTokenizer(MODEL)).encode(
            pa.array([samples.COPIED])
        )


def test_rejects_unsupported_model_type_on_construction():
    proto = ModelProto.FromString(MODEL)
    proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        SentencePieceTokenizer(proto.SerializeToString())


def test_job_token_ids_match_sentencepiece(spark, data):
    actual = {
        row.doc_id: tuple(row)[1:]
        for row in jobs.encode_sentence_pieces(spark, data.folder).collect()
    }
    expected = {
        row["doc_id"]: REFERENCE_PROCESSOR.encode(row["text"] or "")
        for row in data.rows("documents")
    }
    assert actual == {i: (ids, len(ids), True) for i, ids in expected.items()}


def test_edge_case_rows_round_trip(spark):
    tokenizer = SentencePieceTokenizer(MODEL)
    rows = tokenizer.decode(
        tokenizer.encode(samples.edge_case_documents(spark)).drop("text")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (i, text or "") for i, text in samples.EDGE_CASE_ROWS
    )
    assert all(row.round_trip for row in rows) and samples.preserves_extra_columns(rows)
