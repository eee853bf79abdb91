"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hedgerow.kernels.arrays import sizes_to_offsets
from hedgerow.llm.hashing import RaggedArray, from_utf8_bytes, to_utf8_bytes
from hedgerow.llm.word_cache import WordCache, lists_to_runs, split_words
from hedgerow.storage import files

_WORDS_PER_SEQUENCE = 64


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from a local directory or a URL that Spark can read (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return (
        files.read_bytes(spark, f"{directory}/{filename}")
        if "://" in directory
        else Path(directory, filename).read_bytes()
    )


@functools.lru_cache(maxsize=1)
def text_encoder(definition: bytes, plain_specials: bool = False) -> TextEncoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    # Spark allocates one core per task, so extra threads would only contend for it.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition, plain_specials)


def byte_level_token_bytes(definition: dict) -> pa.Array:
    """Return the bytes of each token of a byte-level tokenizer, indexed by token id."""
    # Printable Latin-1 characters map to themselves; the remaining bytes map, in order, to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    vocabulary = definition["model"]["vocab"]
    if not isinstance(vocabulary, dict) or not set(map(ord, "".join(vocabulary))) <= {
        *printable,
        *codepoint_to_byte,
    }:
        raise ValueError("the tokenizer's vocabulary is not byte-level")
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A standard byte-level BPE already splits on spaces, so it is called only for words that are not cached.
    With ``plain_specials``, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: bytes, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._in_added_token = np.isin(np.arange(256), list(added_token_chars.encode()))
        self._cache = None
        if _splits_at_spaces(json.loads(definition)):
            self._cache = WordCache(self._encode_words, len(self._token_bytes))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        return (
            self._cache.ids_of(self._split(to_utf8_bytes(texts)))
            if self._cache
            else self._encode(texts.fill_null(""))
        )

    def _split(self, text: RaggedArray) -> RaggedArray:
        """Split into words, separating ASCII punctuation after a letter like the standard pre-tokenizer, for more cache hits."""
        is_letter = (text.values | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        is_separator = ~is_letter & (text.values < 0x80) & (text.values != 0x20)
        split_points = np.flatnonzero(is_letter[:-1] & is_separator[1:]) + 1
        return split_words(
            text, also=split_points[~self._in_added_token[text.values[split_points]]]
        )

    def _encode(self, texts: pa.Array) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return lists_to_runs([encoding.ids for encoding in encodings])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode concatenated words, which saves a third of the time, then split the ids per word using token lengths."""
        text = to_utf8_bytes(words)
        resplit_bounds = to_utf8_bytes(
            self._split(RaggedArray(text.values, text.bounds[[0, -1]])).values
        ).bounds
        is_sequence_boundary = ~np.isin(text.bounds, resplit_bounds)
        is_sequence_boundary[::_WORDS_PER_SEQUENCE] = is_sequence_boundary[-1] = True
        ids = self._encode(
            from_utf8_bytes(RaggedArray(text.values, text.bounds[is_sequence_boundary]))
        ).values
        return RaggedArray(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), text.bounds)
        )


def _splits_at_spaces(definition: dict) -> bool:
    """Check for a byte-level BPE with the standard pre-tokenizer, whose tokens concatenate to the exact input bytes."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
