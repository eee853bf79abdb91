"""Shared pipeline steps that build crosswalks from boundaries, postcodes and populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hedgerow.operators import crosswalks, lookups, overlay, population
from hedgerow.operators.batches import distinct_rows
from hedgerow.operators.bundles import TILES
from hedgerow.operators.grid import Grid
from hedgerow.operators.ground import PreparedLayers, extract_hulls, trapezoids
from hedgerow.operators.layers import Layers
from hedgerow.operators.locate import containing_areas
from hedgerow.operators.mask import Mask
from hedgerow.operators.pairs import Pair
from hedgerow.session import memoize, run_concurrently
from hedgerow.sources.inputs import (
    DATA_ZONES,
    DISTRICTS,
    NEW_SEATS,
    OLD_SEATS,
    SMALL_AREAS,
    InputTables,
)

LOOKUP_LAYERS = (SMALL_AREAS, DISTRICTS, OLD_SEATS, NEW_SEATS)
# The directed layer pairs that a release publishes.
PAIRS = (
    (SMALL_AREAS, NEW_SEATS),
    (OLD_SEATS, NEW_SEATS),
    (NEW_SEATS, OLD_SEATS),
    (NEW_SEATS, DISTRICTS),
    (OLD_SEATS, DISTRICTS),
)


def rename_layer_columns(
    df: DataFrame, *layers: str, **column_to_layer: str
) -> DataFrame:
    """Rename area code columns to their lowercase layer names, as used in output tables.

    ``layers`` lists columns already named after their layer; ``column_to_layer`` maps other column names to layers.
    """
    rename_map = {layer: layer for layer in layers} | column_to_layer
    return df.toDF(
        *(
            rename_map[column].lower() if column in rename_map else column
            for column in df.columns
        )
    )


class Geography:
    """The boundary layers in a data folder, with their postcode and population data.

    A postcode in overlapping areas has several lookup rows and is weighted once for each, so
    population figures depend on every layer in ``names``, not only on those in ``pairs``.
    Without ``names``, only area overlaps can be computed. Boundaries are prepared lazily and cached.
    """

    def __init__(
        self,
        inputs: InputTables,
        pairs: Sequence[Pair] = (),
        names: Sequence[str] = LOOKUP_LAYERS,
        layers: Layers | None = None,
    ):
        self.inputs = inputs
        self.pairs = list(dict.fromkeys(map(tuple, pairs)))
        self.names = list(
            dict.fromkeys([*names, *(name for pair in pairs for name in pair)])
        )
        proxy_layers = [DATA_ZONES] if names else []
        self.layers = (layers or inputs.layers()).only(*proxy_layers, *self.names)
        mask_layers = [right for _, right in self.pairs]
        get_bundles_and_grid = memoize(
            lambda: Grid.store_and_size(trapezoids(self.layers, mask_layers), TILES)
        )

        def prepare_layers() -> PreparedLayers:
            bundles, grid = get_bundles_and_grid()
            return PreparedLayers(self.layers, bundles, grid.divided(bundles, TILES))

        self._ground = memoize(prepare_layers)
        self._mask = memoize(
            lambda: Mask.of_hulls(extract_hulls(get_bundles_and_grid()[0]))
        )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, *pairs: Pair) -> Geography:
        return cls(InputTables(spark, data_dir), pairs)

    @classmethod
    def of_layers(cls, spark: SparkSession, data_dir: str, *names: str) -> Geography:
        return cls(InputTables(spark, data_dir), names=names)

    @property
    def ground(self) -> PreparedLayers:
        return self._ground()

    def proxy_points(self) -> DataFrame:
        return lookups.proxy_points(self.ground.bundles_of(DATA_ZONES))

    def points(
        self,
        *columns: str,
        postcodes: DataFrame | None = None,
        marks: Sequence[str] = (),
    ) -> DataFrame:
        """Return the deduplicated postcodes and the proxy points, with extra SQL ``columns`` from the postcode table.

        ``postcodes`` overrides that table. The boolean flags in ``marks`` are merged across duplicates and null for proxies.
        """
        postcodes = postcodes or self.inputs.points(*columns)
        return distinct_rows(postcodes, marks).unionByName(
            self.proxy_points(), allowMissingColumns=True
        )

    def contained(
        self,
        *columns: str,
        postcodes: DataFrame | None = None,
        marks: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``points`` with an array of containing area codes per layer.

        If given, ``like`` is a cheaper table with a similar spatial distribution, used to detect skew.
        """
        layer_columns = {name: name for name in self.names}
        like = like or postcodes or self.inputs.points()
        return containing_areas(
            self.points(*columns, postcodes=postcodes, marks=marks),
            self.ground,
            layer_columns,
            like=like,
        )

    def people(
        self,
        located_points: DataFrame | None = None,
        by: Sequence[str] = (),
        more: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``located_points`` (by default, ``contained()``) and add population weights."""
        located_points = self.contained() if located_points is None else located_points
        aggregated_lookup = population.aggregate_lookup(
            located_points, SMALL_AREAS, self.names, by, more
        )
        return population.with_weights(
            aggregated_lookup, self.inputs.population(), SMALL_AREAS
        )

    def by_population(self, located_points: DataFrame | None = None) -> DataFrame:
        return population.population_overlap(self.people(located_points), self.pairs)

    def by_area(
        self, min_share: float = overlay.SLIVER_SHARE, clip: bool = True
    ) -> DataFrame:
        prepared_layers, mask = (
            run_concurrently(self.inputs.spark, self._ground, self._mask)
            if clip
            else (self.ground, None)
        )
        return overlay.area_overlap(prepared_layers, self.pairs, mask, min_share)

    def by_area_and_population(self) -> list[DataFrame]:
        return run_concurrently(self.inputs.spark, self.by_area, self.by_population)

    def combined(self) -> DataFrame:
        return crosswalks.combine(*self.by_area_and_population())
