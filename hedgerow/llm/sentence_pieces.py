"""SentencePiece models, rebuilt from their protobuf and run with the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from hedgerow.llm.corpus import with_batch_columns
from hedgerow.llm.hashing import RaggedArray, to_utf8_bytes
from hedgerow.llm.word_cache import LOOKUP_BYTES, WordCache, lists_to_runs, split_words

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
_Piece = ModelProto.SentencePiece


class ParityError(RuntimeError):
    """Raised when the rebuilt tokenizer and the SentencePiece library produce different ids."""


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Encodes and decodes text using the bytes of a unigram or BPE ``.model`` file, with ``threads`` threads per task.

    With ``verify``, every input to the rebuilt tokenizer is also encoded by the SentencePiece
    library, and a mismatch fails the job with a ``ParityError``. Where the model allows it, both
    encode each distinct word once per worker instead of encoding every text.

    Texts are never truncated. Rows are processed independently, so null ids and duplicate rows
    are allowed. Other columns are passed through unless their name collides with an output column.
    Empty input produces empty output.
    """

    model: bytes
    threads: int = 2
    verify: bool = True

    def __post_init__(self):
        _require_supported(ModelProto.FromString(self.model))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add token ``ids``, their count ``n_tokens``, and ``round_trip``, which is true if they decode to the text.

        Null text is treated as empty and produces no ids. The round trip fails if the model's normaliser
        changes the text, or if the text contains a literal ``▁``, which decodes to a space.
        """

        def encode_batch(batch: pa.RecordBatch) -> tuple:
            backend = _get_backend(self)
            texts = batch["text"].fill_null("").cast(pa.string())
            ids = backend.encode(texts)
            return ids.to_lists(), ids.sizes, pc.equal(backend.decode(ids), texts)

        return with_batch_columns(
            documents,
            "text",
            encode_batch,
            "ids array<int>, n_tokens long, round_trip boolean",
            LOOKUP_BYTES,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column. Null is treated as an empty array, and control ids produce no text."""
        return with_batch_columns(
            encoded_df,
            "ids",
            lambda batch: [
                _get_backend(self).decode(RaggedArray.from_lists(batch["ids"]))
            ],
            "text string",
        )


def build_tokenizer(proto: ModelProto) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, space marker, scores and byte fallback."""
    tokenizer = Tokenizer(
        _build_unigram_model(proto)
        if proto.trainer_spec.model_type == TrainerSpec.UNIGRAM
        else _build_bpe_model(proto)
    )
    spec, normalizer_steps = proto.normalizer_spec, []
    if spec.precompiled_charsmap:
        normalizer_steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        normalizer_steps.append(
            normalizers.Replace(
                Regex(rf"\A +|(?<= ) +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"), ""
            )
        )
    if spec.add_dummy_prefix:
        normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*normalizer_steps, normalizers.Replace(" ", SPACE_MARKER)]
    )

    strip_prefix_steps = [decoders.Strip(" ", left=1)] if spec.add_dummy_prefix else []
    decoder_steps = [
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Replace(SPACE_MARKER, " "),
    ]
    tokenizer.decoder = decoders.Sequence([*decoder_steps, *strip_prefix_steps])
    return tokenizer


def _require_supported(proto: ModelProto) -> None:
    if (
        proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not proto.pieces
    ):
        raise ValueError("only unigram and BPE models are supported")
    if (
        proto.trainer_spec.treat_whitespace_as_suffix
        or not proto.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "only models that mark a space at the start of a piece are supported"
        )
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in proto.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")


def _build_unigram_model(proto: ModelProto) -> models.Unigram:
    # Literal text must not match a control or byte piece, so score those below any other segmentation.
    penalty_score = (
        min(piece.score for piece in proto.pieces if piece.type == _Piece.NORMAL) - 1
    )
    scores = [
        (p.piece, p.score if p.type == _Piece.NORMAL else penalty_score * len(p.piece))
        for p in proto.pieces
    ]
    return models.Unigram(
        scores, proto.trainer_spec.unk_id, proto.trainer_spec.byte_fallback
    )


def _build_bpe_model(proto: ModelProto) -> models.BPE:
    """Build a BPE model that, like SentencePiece, merges any adjacent pair forming a piece, highest score first."""
    scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == _Piece.NORMAL
    }
    splits = [(piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))]
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    # Break score ties (e.g. runs of spaces) by the longest left side, so the leftmost piece keeps growing.
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    return models.BPE(
        {piece.piece: token_id for token_id, piece in enumerate(proto.pieces)},
        merges,
        cache_capacity=0,
        unk_token=proto.pieces[proto.trainer_spec.unk_id].piece,
        fuse_unk=True,
        byte_fallback=proto.trainer_spec.byte_fallback,
    )


def build_decode_table(proto: ModelProto) -> pa.Array:
    """Build a lookup table from token id to decoded bytes."""
    return pa.array(
        [_piece_to_bytes(piece, proto) for piece in proto.pieces], pa.binary()
    )


def _piece_to_bytes(piece: _Piece, proto: ModelProto) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special_surfaces = {
        _Piece.CONTROL: "",
        _Piece.UNKNOWN: proto.trainer_spec.unk_surface,
    }
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARKER, " ")
    ).encode()


def _decode_utf8_lossy(text: bytes) -> str:
    """Decode UTF-8 as SentencePiece does, with a replacement character for each invalid byte."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", text.decode(errors="surrogateescape")
        )


@functools.lru_cache(maxsize=1)
def _get_backend(options: SentencePieceTokenizer) -> _Backend:
    """Return this worker's tokenizer backend, whose word cache is reused across tasks."""
    os.environ.update(
        TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(options.threads)
    )
    return _Backend(options)


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """Return this worker's cached encoder, which calls the SentencePiece library directly."""
    processor = SentencePieceProcessor(model_proto=model)
    return PieceEncoder(
        ModelProto.FromString(model), functools.partial(processor.encode, num_threads=1)
    )


class PieceEncoder:
    """Encodes texts with ``encode_fn``. Where the model allows it, the function is called only for uncached words."""

    def __init__(
        self, proto: ModelProto, encode_fn: Callable[[list[str]], list[list[int]]]
    ):
        self._ids_of = encode_fn
        pieces = {piece.piece for piece in proto.pieces}
        spans_words = SPACE_MARKER not in pieces or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        can_cache_words = proto.normalizer_spec.add_dummy_prefix and not spans_words
        self._cache = (
            WordCache(self._encode_words, len(proto.pieces))
            if can_cache_words
            else None
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._cache:
            return lists_to_runs(self._ids_of(texts.to_pylist()))
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        return self._cache.ids_of(split_words(to_utf8_bytes(prefixed_texts)))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each word without its leading space, since the dummy prefix supplies the space marker."""
        return lists_to_runs(
            self._ids_of(pc.utf8_slice_codeunits(words, 1).to_pylist())
        )


class _Backend(PieceEncoder):
    def __init__(self, options: SentencePieceTokenizer):
        proto = ModelProto.FromString(options.model)
        super().__init__(proto, self._verified_ids)
        self._tokenizer = build_tokenizer(proto)
        self._original = (
            SentencePieceProcessor(model_proto=options.model)
            if options.verify
            else None
        )
        self._spellings = build_decode_table(proto)
        self._prefix = b" " if proto.normalizer_spec.add_dummy_prefix else b""

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode ids with a lookup table, which is 40x faster than the library's decoder."""
        piece_bytes = to_utf8_bytes(self._spellings.take(ids.values).view(pa.string()))
        texts = RaggedArray(piece_bytes.values, piece_bytes.bounds[ids.bounds]).each()
        return pa.array(
            [
                _decode_utf8_lossy(text.tobytes().removeprefix(self._prefix))
                for text in texts
            ],
            pa.string(),
        )

    def _verified_ids(self, texts: list[str]) -> list[list[int]]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        if self._original is not None and ids != (
            expected_ids := self._original.encode(texts, num_threads=1)
        ):
            text = next(
                text
                for text, actual, expected in zip(texts, ids, expected_ids)
                if actual != expected
            )
            raise ParityError(
                f"the SentencePiece library gives other ids for {text[:200]!r}"
            )
        return ids
