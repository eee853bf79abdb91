"""Incremental builds of a geography's lookups and crosswalks. A rerun rebuilds only tables whose inputs changed.

=====================  ==========================================================
Table                  Depends on
=====================  ==========================================================
Area overlap           the pair's two layers
Layer lookup           that layer, the postcodes and the layer of proxy points
Wide lookup            the lookups of all layers
Population overlap     the lookups of all layers, and the populations
Combined crosswalk     the same inputs, which also cover the pair's area overlap
=====================  ==========================================================

Layers share one table, so each is fingerprinted by a digest of its areas. Other inputs use file signatures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hedgerow.operators import crosswalks, lookups
from hedgerow.operators.locate import (
    POSITION_COLUMNS,
    containing_areas,
    explode_area_codes,
)
from hedgerow.operators.pairs import LAYER_PAIR, Pair, select_pair
from hedgerow.plans.geography import Geography, rename_layer_columns
from hedgerow.session import map_concurrently, memoize, run_concurrently
from hedgerow.sources.inputs import DATA_ZONES
from hedgerow.storage import files, scratch, tables
from hedgerow.storage.stages import StageCache

POINTS = "postcode_points"
POPULATION = "small_area_population"
# All points with their containing areas. Each layer has its own column and cache marker, so it can be recomputed alone.
# Bump the version suffix when the other columns change, so that a table with an older schema is never reused.
_LOCATED_POINTS_PATH = "_stages/placed_points_v2.parquet"
# The _is_proxy flag is true for proxy points and null for postcodes.
_POINT_COLUMNS = ("postcode", *POSITION_COLUMNS, "_is_proxy")


def table_name(pair: Pair, kind: str) -> str:
    """Return the name of a pair's ``area``, ``pop`` or ``combo`` table."""
    return f"{pair[0]}_{pair[1]}_{kind}_overlap.parquet"


def share_sort_order(pair: Pair, kind: str) -> list[str]:
    """Return the sort columns for a pair's ``area`` or ``pop`` table."""
    return [f"percentage_overlap_{kind}", *pair]


class IncrementalBuild:
    """Refreshes a geography's tables in an output folder on demand."""

    def __init__(self, geography: Geography, folder: str):
        self.geography = geography
        self.folder = folder
        self.spark = geography.inputs.spark
        self._digests = memoize(geography.layers.digests)
        self._outdated = memoize(self._find_outdated)
        self._placed = memoize(self._place_points)

    def stages(self, layers: Sequence[str], *input_tables: str) -> StageCache:
        """Return the stage cache for tables that depend only on the given layers and input tables."""
        signatures = [
            (path, files.signature(self.spark, path))
            for path in map(self.geography.inputs.path, input_tables)
        ]

        def get_cache_key() -> list:
            return [
                *signatures,
                *((layer, self._digests().get(layer)) for layer in sorted(layers)),
            ]

        return StageCache(self.spark, self.folder, get_cache_key)

    def lookup_stages(
        self, layers: Sequence[str], *extra_input_tables: str
    ) -> StageCache:
        return self.stages([*layers, DATA_ZONES], POINTS, *extra_input_tables)

    def placed_points(self) -> DataFrame:
        """Return the deduplicated postcode and proxy points, with an array of containing area codes per layer."""
        return self._placed().drop("_is_proxy")

    def placed_postcodes(self, layer: str) -> DataFrame:
        """Return the postcode and one layer's area codes from ``placed_points``, excluding proxy points."""
        return self._placed().where("_is_proxy IS NULL").select("postcode", layer)

    def wide_lookup(self, read_back: bool = True) -> DataFrame:
        """Build each layer's lookup of all postcode and proxy points, and merge them into one wide table.

        If ``read_back`` is true, merge the written lookups. Otherwise, use the located points they were built from.
        """

        def build_layer_lookup(layer: str) -> DataFrame:
            def compute_lookup() -> DataFrame:
                return rename_layer_columns(
                    explode_area_codes(
                        self.placed_points().select("postcode", layer), layer
                    ),
                    layer,
                )

            return self.lookup_stages([layer]).table(
                f"{layer}_lookup.parquet", compute_lookup, ["postcode"]
            )

        def merge_layer_lookups() -> DataFrame:
            if read_back:
                return lookups.merge_lookups(layer_lookups)
            return lookups.merge_lookups(
                rename_layer_columns(
                    self.placed_points().drop(*POSITION_COLUMNS), *layer_names
                )
            )

        layer_names = self.geography.names
        layer_lookups, _ = run_concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, build_layer_lookup, layer_names),
            self._digests,
        )
        return self.lookup_stages(layer_names).table(
            "wide_lookup.parquet", merge_layer_lookups
        )

    def crosswalks(self) -> dict[Pair, DataFrame]:
        """Build each pair's area and population overlap tables, then return its combined crosswalk."""
        geography = self.geography
        population_cache = self.lookup_stages(self.geography.names, POPULATION)

        def compute_population_overlap() -> DataFrame:
            # The rows are already sorted by layer pair, so partitioning by pair adds no cost.
            return scratch.checkpoint_partitioned(
                geography.by_population(self.placed_points()), "pop", *LAYER_PAIR
            )

        overlap_loaders = {
            "area": memoize(
                lambda: scratch.checkpoint(self._outdated().by_area(), "area")
            ),
            "pop": memoize(compute_population_overlap),
        }

        def build_crosswalk(pair: Pair) -> DataFrame:
            def build_overlap_table(kind: str) -> DataFrame:
                cache = population_cache if kind == "pop" else self.stages(pair)
                name = table_name(pair, kind)
                return cache.table(
                    name,
                    lambda: select_pair(overlap_loaders[kind](), pair),
                    share_sort_order(pair, kind),
                )

            area_overlap, population_overlap = map_concurrently(
                self.spark, build_overlap_table, overlap_loaders
            )
            return population_cache.table(
                table_name(pair, "combo"),
                lambda: crosswalks.combine(area_overlap, population_overlap, pair),
                pair,
            )

        combined_crosswalks, _ = run_concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, build_crosswalk, geography.pairs),
            self._digests,
        )
        return dict(zip(geography.pairs, combined_crosswalks))

    def _unplaced_layers(self) -> list[str]:
        return [
            name
            for name in self.geography.names
            if not self.lookup_stages([name]).finished(_LOCATED_POINTS_PATH)
        ]

    def _find_outdated(self) -> Geography:
        """Return a geography of only the stale pairs and lookup layers, to avoid preparing any other layer."""
        geography = self.geography
        stale_pairs = [
            pair
            for pair in geography.pairs
            if not self.stages(pair).finished(table_name(pair, "area"))
        ]
        return Geography(
            geography.inputs, stale_pairs, self._unplaced_layers(), geography.layers
        )

    def _place_points(self) -> DataFrame:
        """Return ``placed_points`` with the ``_is_proxy`` flag, recomputing only the stale layers."""
        path = f"{self.folder}/{_LOCATED_POINTS_PATH}"
        layer_names = self.geography.names
        stale_layers = self._unplaced_layers()
        if not stale_layers:
            return tables.load(self.spark, path).select(*_POINT_COLUMNS, *layer_names)
        stale_geography = self._outdated()
        cached_layers = [name for name in layer_names if name not in stale_layers]
        postcodes = stale_geography.inputs.points()
        layer_columns = dict(zip(stale_layers, stale_layers))
        if cached_layers:
            points = tables.load(self.spark, path).select(
                *_POINT_COLUMNS, *cached_layers
            )
        else:
            # The spatial join deduplicates points. The flag stops a proxy point from being dropped as a duplicate.
            proxies = stale_geography.proxy_points().selectExpr(
                "*", "true AS _is_proxy"
            )
            points = postcodes.unionByName(proxies, allowMissingColumns=True)
        points = containing_areas(
            points,
            stale_geography.ground,
            layer_columns,
            like=postcodes,
            distinct=not cached_layers,
        )
        with tables.new_version(self.spark, path) as version_dir:
            scratch.compressed(points).parquet(version_dir)
            for name in layer_names:
                self.lookup_stages([name]).stamp(version_dir)
        return tables.load(self.spark, path, points.schema).select(
            *_POINT_COLUMNS, *layer_names
        )
