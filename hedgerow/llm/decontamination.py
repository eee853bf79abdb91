"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedgerow.kernels.arrays import expand_runs, sizes_to_offsets
from hedgerow.llm.corpus import (
    Corpus,
    let,
    map_batches,
    materialize_steps,
    slice_batches,
    with_struct_fields,
)
from hedgerow.llm.hashing import RaggedArray, WordOffsets, spaced_hashes, to_utf8_bytes
from hedgerow.operators.skew import skew_join
from hedgerow.storage import scratch

# Spaced seed masks: 1 marks a hashed word and 0 an ignored word. For any three substitutions in a
# thirteen-word window, at least one mask can be aligned so that it hashes none of them.
SEED_MASKS = (
    "111111",
    "11101011",
    "1100110011",
    "1101001011",
    "110001010011",
    "100100011011",
)
# The Bloom filter of benchmark seeds uses about this many bits per seed, capped at 2**28 bits (32 MB) in total.
FILTER_BITS_PER_SEED = 256
MAX_FILTER_ORDER = 28
# Seed hits are verified together in tiles of this many consecutive words.
TILE_WORDS = 64
# Seeds that occur in the benchmark more often than this have an extra word added to their join key.
COMMON_SEED = 4
_PAGE_BITS = 32768
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"

_SeedPredicate = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Decontaminator:
    """Find documents sharing ``window`` consecutive words with a benchmark item, with up to ``substitutions`` mismatches.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
    An item shorter than the window must match over its full length, with proportionally fewer
    substitutions. The masks are validated to guarantee no false negatives. Items of any length are
    used unless ``least_words`` is raised, in which case a warning reports how many were skipped.

    Document seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding
    words. A size-bounded Bloom filter prunes seeds that cannot match. A very large benchmark raises its
    false positive rate but does not change the result.

    Null or blank text, in a document or an item, matches nothing. Text is never truncated. Rows with
    a duplicate or null ``doc_id`` are evaluated independently. Items are reported by distinct
    ``item_id``; an item with a null id still counts as contamination. An empty benchmark flags no
    documents, and an empty corpus gives an empty result.
    """

    window: int = 13
    substitutions: int = 3
    least_words: int = 1
    masks: tuple[str, ...] = SEED_MASKS

    def __post_init__(self):
        if not 0 < self.window < TILE_WORDS:
            raise ValueError(
                f"a window has 1 to {TILE_WORDS - 1} words, not {self.window}"
            )
        for size in range(1, self.window + 1):
            alignments = [
                set(np.add(offsets, shift))
                for offsets in self._places(size)
                for shift in range(size - offsets[-1])
            ]
            for substituted in combinations(
                range(size), self.substitutions * size // self.window
            ):
                if not any(
                    alignment.isdisjoint(substituted) for alignment in alignments
                ):
                    raise ValueError(
                        f"no mask fits {size} words of which those at {substituted} are replaced"
                    )

    def flag(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and ``n_leaked_words`` to every document.

        Other columns are preserved, unless they share a name with an output column.
        """
        corpus = Corpus.of(documents)
        joined, result_col = corpus.attach(self._leaks(corpus, benchmark))
        empty_item_ids = F.array().cast(
            f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
        )
        output_fields = F.struct(
            F.col(result_col).isNotNull().alias("contaminated"),
            F.coalesce(F.col(result_col)["item_ids"], empty_item_ids).alias("item_ids"),
            F.coalesce(F.col(result_col)["n_leaked_words"], F.lit(0)).alias(
                "n_leaked_words"
            ),
        )
        return with_struct_fields(joined, output_fields).drop(result_col)

    def drop(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated documents, with all their columns."""
        corpus = Corpus.of(documents)
        return corpus.without(self._leaks(corpus, benchmark))

    def _places(self, size: int) -> list[tuple[int, ...]]:
        """Return the word offsets that each mask hashes for an overlap of ``size`` words.

        An item shorter than the window is split into (allowed substitutions + 2) blocks; each pair forms a mask.
        """
        if size == self.window:
            masks = [
                np.flatnonzero([bit == "1" for bit in mask]) for mask in self.masks
            ]
        else:
            blocks = np.array_split(
                np.arange(size), self.substitutions * size // self.window + 2
            )
            masks = map(np.concatenate, combinations(blocks, 2))
        return list(
            dict.fromkeys(tuple((offsets - offsets[0]).tolist()) for offsets in masks)
        )

    def _leaks(self, corpus: Corpus, benchmark: DataFrame) -> DataFrame:
        spark = benchmark.sparkSession

        def find_leaks() -> DataFrame:
            all_sizes = range(1, self.window + 1)
            item_tiles = self._tiles(
                benchmark.select("item_id", "text").distinct(), all_sizes
            )
            skipped_expr = (
                f"count_if(start = 0 AND n_words < {self.least_words}) AS passed_over"
            )
            metric_exprs = (
                "sum(size(seeds)) AS seeds",
                skipped_expr,
                *(f"max(size = {n}) AS `{n}`" for n in all_sizes),
            )
            item_tiles, metrics = scratch.checkpoint_with_metrics(
                item_tiles, "items", *metric_exprs
            )
            item_tiles = item_tiles.where(F.col("n_words") >= self.least_words)
            if metrics["passed_over"]:
                logging.getLogger("hedgerow").warning(
                    "%d benchmark items are too short", metrics["passed_over"]
                )

            bloom = spark.sparkContext.broadcast(
                _SeedBloomFilter.of(
                    item_tiles.selectExpr("inline(seeds)"), metrics["seeds"] or 0
                )
            )
            sizes = [size for size in all_sizes if metrics[str(size)]]
            doc_tiles = self._tiles(
                corpus.select("text"), sizes, lambda seeds: bloom.value.passing(seeds)
            )
            doc_tiles = scratch.checkpoint(doc_tiles, "tiles")
            bloom.unpersist()

            hits = self._hits(doc_tiles, item_tiles)
            alignments = hits.selectExpr(
                "tile", "item_tile", "index - item_index AS shift"
            ).distinct()
            candidates = scratch.checkpoint(alignments, "hits").join(
                doc_tiles.select("tile", "doc", "start", "words"), "tile"
            )
            expected = item_tiles.selectExpr(
                "tile AS item_tile", "item_id", "words AS expected", "size", "allowed"
            )
            pairs = skew_join(candidates, expected, "item_tile", "inner")
            leaked = pairs.select(
                "doc", "item_id", F.explode(self._verified_places()).alias("place")
            )
            return leaked.groupBy("doc").agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.size(F.collect_set("place")).cast("long").alias("n_leaked_words"),
            )

        return materialize_steps(spark, find_leaks, "leaks")

    def _hits(self, doc_tiles: DataFrame, item_tiles: DataFrame) -> DataFrame:
        """Join document seeds (``tile``, ``index``) to matching benchmark seeds (``item_tile``, ``item_index``).

        A boilerplate phrase would produce a cross product of all its documents and items. However, a true overlap
        preserves at least one of any ``allowed + 1`` words in the window outside the seed. The join key of a common
        seed is therefore extended with such a word, and each item window uses the keys rarest in the benchmark.
        """

        def join_on_key(
            doc_keys: DataFrame, item_keys: DataFrame, join_key: str
        ) -> DataFrame:
            targets = item_keys.selectExpr(
                join_key, "tile AS item_tile", "index AS item_index"
            ).distinct()
            return skew_join(
                doc_keys.select(join_key, "tile", "index"), targets, join_key, "inner"
            ).drop(join_key)

        def with_extended_key(seeds: DataFrame, tiles: DataFrame) -> DataFrame:
            positions = f"sequence(greatest(index - {self.window}, -1) + 1, least(index + {self.window}, size(words)) - 1)"
            exploded = seeds.join(tiles.select("tile", "words"), "tile").selectExpr(
                "*", f"explode({positions}) AS place"
            )
            context_words = exploded.where(
                "place < index OR bit_get(mask, place - index) = 0"
            )
            return context_words.withColumn(
                "key", F.expr("xxhash64(seed, place - index, words[place])")
            )

        doc_seeds, item_seeds = (
            df.selectExpr("tile", "size", "allowed", "inline(seeds)")
            for df in (doc_tiles, item_tiles)
        )
        is_extendable = F.expr("size - bit_count(mask) > allowed")
        common_seeds = (
            item_seeds.where(is_extendable)
            .groupBy("seed")
            .count()
            .where(F.col("count") > COMMON_SEED)
        )
        common_seeds, n_common = scratch.checkpoint_and_count(
            common_seeds.selectExpr("seed", "true AS is_common"), "common"
        )
        if not n_common:
            return join_on_key(doc_seeds, item_seeds, "seed")

        item_seeds = skew_join(item_seeds, common_seeds, "seed")
        is_common = F.col("is_common").isNotNull() & is_extendable
        keys = with_extended_key(item_seeds.where(is_common), item_tiles).withColumn(
            "words", F.size("words")
        )
        keys = scratch.checkpoint(keys, "keys")
        min_start = "greatest(place + 1, index + length(bin(mask)), size) - size"
        windows = f"explode(sequence({min_start}, least(place, index, words - size))) AS window"
        key_counts = skew_join(keys, keys.groupBy("key").count(), "key").where(
            f"{min_start} <= least(place, index)"
        )
        rarity_rank = "row_number() OVER (PARTITION BY tile, index, mask, window ORDER BY count, place) AS rarity"
        rarest_keys = (
            key_counts.selectExpr("*", windows)
            .selectExpr("*", rarity_rank)
            .where("rarity <= allowed + 1")
        )
        extended_hits = join_on_key(
            with_extended_key(
                skew_join(doc_seeds, common_seeds, "seed", "inner"), doc_tiles
            ),
            rarest_keys,
            "key",
        )
        return join_on_key(doc_seeds, item_seeds.where(~is_common), "seed").union(
            extended_hits
        )

    def _tiles(
        self,
        texts: DataFrame,
        sizes: Sequence[int],
        seed_filter: _SeedPredicate | None = None,
    ) -> DataFrame:
        """Split texts into tiles, returning one row per ``tile`` in which ``seeds`` start, with the first input column.

        ``words`` begins at position ``start`` and is padded to cover every window around those seeds. For a
        benchmark item, ``size`` is the required overlap in words and ``allowed`` is the substitution limit.
        """
        masks = [(size, offsets) for size in sizes for offsets in self._places(size)]

        def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slice_batches(batches, "text"):
                words = _hash_normalized_words(batch["text"])
                seeds, mask_bits, positions, rows = _compute_seeds(
                    words, masks, seed_filter
                )
                tile_starts = positions - (positions - words.bounds[rows]) % TILE_WORDS
                tile_starts, first_indices, tile_ids = np.unique(
                    tile_starts, return_index=True, return_inverse=True
                )
                rows = rows[first_indices]
                starts = np.maximum(tile_starts - self.window + 1, words.bounds[rows])
                lengths = (
                    np.minimum(
                        tile_starts + TILE_WORDS + self.window - 1,
                        words.bounds[rows + 1],
                    )
                    - starts
                )
                run_ids, run_offsets = expand_runs(lengths)
                tile_words = RaggedArray(
                    words.values.view(np.int64)[starts[run_ids] + run_offsets],
                    sizes_to_offsets(lengths),
                )
                fields = (
                    seeds,
                    mask_bits,
                    (positions - starts[tile_ids]).astype(np.int32),
                )
                seed_structs = pa.StructArray.from_arrays(
                    fields, ["seed", "mask", "index"]
                )
                tile_seeds = RaggedArray(
                    seed_structs, np.append(first_indices, len(positions))
                ).to_lists()
                yield batch[0].take(rows), words.sizes[rows], starts - words.bounds[
                    rows
                ], tile_words.to_lists(), tile_seeds

        schema = "n_words long, start long, words array<long>, seeds array<struct<seed: long, mask: long, index: int>>"
        tiles = map_batches(
            texts, build_tiles, f"{' '.join(texts.dtypes[0])}, {schema}"
        )
        size = f"int(least(n_words, {self.window}))"
        allowed = f"{self.substitutions} * {size} DIV {self.window} AS allowed"
        return tiles.selectExpr(
            "*", f"{size} AS size", allowed, "monotonically_increasing_id() AS tile"
        )

    def _verified_places(self) -> Column:
        """Return the document word positions covered by windows of ``words`` matching ``expected``, offset by ``shift``."""
        size, allowed = F.col("size"), F.col("allowed")
        # Comparisons past the end of either array are null, so any window that includes one is rejected.
        mismatches = F.zip_with(
            F.expr("slice(words, greatest(shift, 0) + 1, size(words))"),
            F.expr("slice(expected, greatest(-shift, 0) + 1, size(expected))"),
            lambda word, expected: (word != expected).cast("int"),
        )

        def get_matched_positions(flags: Column) -> Column:
            def is_match(index: Column) -> Column:
                return (
                    F.aggregate(
                        F.slice(flags, index + 1, size),
                        F.lit(0),
                        lambda acc, x: acc + x,
                    )
                    <= allowed
                )

            def get_window_positions(index: Column) -> Column:
                first = F.expr("start + greatest(shift, 0)") + index
                return F.sequence(first, first + size - 1)

            window_starts = F.when(
                F.size(flags) >= size, F.sequence(F.lit(0), F.size(flags) - size)
            )
            return F.array_distinct(
                F.flatten(
                    F.transform(F.filter(window_starts, is_match), get_window_positions)
                )
            )

        return let(mismatches, get_matched_positions)


def _compute_seeds(
    words: RaggedArray,
    masks: Sequence[tuple[int, Sequence[int]]],
    seed_filter: _SeedPredicate | None,
) -> np.ndarray:
    """Return a 4 x N array of seed hashes, mask bits, start positions and input row indices, sorted by position.

    Documents use every mask, pruned by ``seed_filter``. Benchmark items (no filter) use only the masks for their size.
    """
    chunks = [np.empty((4, 0), dtype=np.int64)]
    max_size = max((size for size, _ in masks), default=0)
    for size, offsets in masks:
        seeds = spaced_hashes(words.values, offsets)
        starts = (
            seed_filter(seeds)
            if seed_filter
            else np.flatnonzero(
                np.repeat(words.sizes.clip(0, max_size) == size, words.sizes)
            )
        )
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        starts, rows = np.array([starts, rows])[
            :, starts + offsets[-1] < words.bounds[rows + 1]
        ]
        chunks.append(
            [
                seeds[starts].view(np.int64),
                np.full(len(starts), sum(1 << offset for offset in offsets)),
                starts,
                rows,
            ]
        )
    combined = np.concatenate(chunks, axis=1)
    return combined.take(np.argsort(combined[2]), axis=1)


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Tokenize texts into lowercased runs of letters and digits, and hash each token."""
    text = to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    is_letter = text.values - np.uint8(ord("a")) < 26
    is_digit = text.values - np.uint8(ord("0")) < 10
    return WordOffsets.where(
        text, is_letter | is_digit | (text.values >= 0x80)
    ).hashes()


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of ``2**order`` bits that uses a seed's two highest groups of ``order`` bits as its bit indices."""

    order: int
    bits: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, n_seeds: int) -> _SeedBloomFilter:
        order = min(
            max(n_seeds * FILTER_BITS_PER_SEED, _PAGE_BITS).bit_length(),
            MAX_FILTER_ORDER,
        )
        index_exprs = ", ".join(
            f"shiftrightunsigned(shiftleft(seed, {shift}), {64 - order})"
            for shift in (0, order)
        )
        pages = seeds.selectExpr(f"explode(array({index_exprs})) AS bit").groupBy(
            F.expr(f"bit DIV {_PAGE_BITS}")
        )
        bits = np.zeros((2**order // _PAGE_BITS, _PAGE_BITS // 8), dtype=np.uint8)
        for page_index, page in pages.agg(
            F.expr(f"bitmap_construct_agg(bit % {_PAGE_BITS})")
        ).collect():
            bits[page_index] = np.frombuffer(page, np.uint8)
        return cls(order, bits.ravel())

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        candidates = np.flatnonzero(self._is_set(seeds))
        return candidates[self._is_set(seeds[candidates] << np.uint64(self.order))]

    def _is_set(self, seeds: np.ndarray) -> np.ndarray:
        bit_index = (seeds >> np.uint64(64 - self.order)).view(np.int64)
        return (self.bits[bit_index >> 3] >> (bit_index.astype(np.uint8) & 7) & 1).view(
            bool
        )
