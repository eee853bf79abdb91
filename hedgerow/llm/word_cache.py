"""Cache token ids per word, so that each distinct word is tokenized once.

In common tokenizers, no token crosses a single space between two other characters. A text's ids are
therefore the concatenation of its words' ids, and since most words are frequent, only a small
fraction of the corpus has to go through the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hedgerow.kernels.arrays import split_by_weight, sizes_to_offsets
from hedgerow.llm.hashing import RaggedArray, from_utf8_bytes, to_utf8_bytes

# Bytes of text per lookup. Each lookup scans the whole cache, so this is much larger than other batch sizes.
LOOKUP_BYTES = 6 << 20
# Maximum size of the cached words and ids per Python worker.
CACHE_BYTES = 32 << 20
# Bytes of uncached words per tokenizer call. Its output takes about 100 times the memory of its input.
_BYTES_PER_CALL = 1 << 17


def split_words(text: RaggedArray, also: np.ndarray | None = None) -> RaggedArray:
    """Split texts before each space that has no adjacent whitespace, and at the byte offsets in ``also``.

    The result's values are an Arrow array.
    """
    data = text.values
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    before, after = data[spaces - 1], data[spaces + 1]
    # Multi-byte whitespace starts with 0xC2 or 0xE1 to 0xE3, and SentencePiece's space marker ends with 0x81.
    is_ambiguous = (
        (before <= 0x20)
        | (before == 0x81)
        | (after <= 0x20)
        | (after == 0xC2)
        | (after - np.uint8(0xE1) < 3)
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[spaces[~is_ambiguous]] = is_boundary[text.bounds] = True
    if also is not None:
        is_boundary[also] = True
    word_bounds = np.flatnonzero(is_boundary)
    return RaggedArray(
        from_utf8_bytes(RaggedArray(data, word_bounds)),
        np.searchsorted(word_bounds, text.bounds),
    )


class WordCache:
    """Caches the token ids that ``encode`` returns per word. When full, it evicts the least frequently used quarter."""

    def __init__(self, encode: Callable[[pa.Array], RaggedArray], max_token_id: int):
        self._encode = encode
        self._id_type = np.min_scalar_type(max_token_id)
        self._words = pa.array([], pa.string())
        # Store each word's ids as binary, which Arrow gathers several times faster than lists.
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, dtype=np.float32)

    def ids_of(self, words: RaggedArray) -> RaggedArray:
        """Return the token ids of each text, given its words."""
        encoded = words.values.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)
        packed = to_utf8_bytes(
            self._ids.take(cache_indices).take(encoded.indices).view(pa.string())
        )
        self._uses[cache_indices] += 1
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            retained = np.sort(
                np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
            )
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained] * 0.9,
            )
        ids = packed.values.view(self._id_type)
        return RaggedArray(
            ids.astype(np.int32), packed.bounds[words.bounds] // ids.itemsize
        )

    def _entries(self, distinct: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any that are missing."""
        query_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        missing = np.flatnonzero(cache_indices < 0)
        cache_indices[missing] = len(self._words) + np.arange(len(missing))

        new_words = distinct.take(missing)
        batch_ranges = split_by_weight(to_utf8_bytes(new_words).sizes, _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(self._packed(new_words[start:end]) for start, end in batch_ranges),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _packed(self, words: pa.Array) -> pa.Array:
        ids = self._encode(words)
        return from_utf8_bytes(
            RaggedArray(
                ids.values.astype(self._id_type), ids.bounds * self._id_type.itemsize
            )
        ).view(pa.binary())


def lists_to_runs(id_lists: list[list[int]]) -> RaggedArray:
    """Convert Python lists of token ids to a ``RaggedArray``."""
    bounds = sizes_to_offsets(list(map(len, id_lists)))
    return RaggedArray(
        np.fromiter(chain.from_iterable(id_lists), np.int32, bounds[-1]), bounds
    )
