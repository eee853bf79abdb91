"""Merge seat boundaries from multiple publishers into one table with a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.functions import geometry
from hedgerow.functions.projection import transform_points, require_supported_crs
from hedgerow.functions.sql_text import quoted
from hedgerow.operators.batches import repartition_if_small
from hedgerow.operators.layers import require_columns

SEAT_COLUMNS = (
    "full_code",
    "short_code",
    "name",
    "name_cy",
    "gss_code",
    "three_code",
    "nation",
    "region",
    "con_type",
    "electorate",
    "area",
    "density",
    "center_lat",
    "center_lon",
    "geometry",
)
LOOKUP_LISTS = ("borough", "correction", "gss", "gss_override", "three")


@dataclass(frozen=True)
class PublisherConfig:
    """Column mapping and cleaning options for one publisher's source data."""

    nation: str
    epsg: int
    name: str
    electorate: str
    welsh_name: str | None = None
    region: str | None = None
    """Region column. If unset, the nation is used as the region."""
    seat_type: str | None = None
    """Seat type column. If unset, seats in the ``borough`` lookup list are boroughs and the rest are counties."""
    tidy_type: str = "lower({})"
    """SQL template that normalises the type column, substituted for ``{}``, to ``borough`` or ``county``."""
    misspells_names: bool = False
    """Whether to apply the ``correction`` lookup list to this publisher's seat names."""

    def conform(self, df: DataFrame) -> DataFrame:
        """Map a source table to the common schema, keeping its original geometry and ``epsg``."""
        source_cols = (
            self.name,
            self.electorate,
            self.welsh_name,
            self.region,
            self.seat_type,
            "geometry",
        )
        require_columns(df, filter(None, source_cols), f"the source for {self.nation}")
        require_supported_crs(self.epsg)
        null_string = "CAST(NULL AS STRING)"
        column_exprs = {
            "nation": quoted(self.nation),
            "name": f"`{self.name}`",
            "name_cy": f"`{self.welsh_name}`" if self.welsh_name else null_string,
            "region": f"`{self.region}`" if self.region else quoted(self.nation),
            "con_type": (
                self.tidy_type.format(f"`{self.seat_type}`")
                if self.seat_type
                else null_string
            ),
            "electorate": f"double(`{self.electorate}`)",
            "states_type": self.seat_type is not None,
            "misspells_names": self.misspells_names,
            "epsg": self.epsg,
        }
        return df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items()), "geometry"
        )


def union_deliveries(deliveries: Mapping[PublisherConfig, DataFrame]) -> DataFrame:
    """Conform each publisher's table to the common schema and union the results."""
    return reduce(
        DataFrame.unionByName,
        (publisher.conform(df) for publisher, df in deliveries.items()),
    )


def get_latest_entries(lookups: DataFrame) -> DataFrame:
    """Return the latest entry for each seat ``name``, with one struct column per lookup list.

    The struct is null if the name is not in that list. An existing entry may have a null ``entry_value``.
    """
    latest = (
        F.expr(
            f"max(IF(list_name = '{name}', struct(entry_id, entry_value), NULL)) AS {name}"
        )
        for name in LOOKUP_LISTS
    )
    return lookups.groupBy(F.col("seat_name").alias("name")).agg(*latest)


def with_codes(
    seats: DataFrame, lookups: DataFrame, id_prefix: str, namespace: str
) -> DataFrame:
    """Enrich the unioned seats with types, corrected names and codes. Codes without a lookup entry are null."""
    entries_df = get_latest_entries(lookups)
    corrected_df = seats.join(entries_df, "name", "left").selectExpr(
        *(name for name in seats.columns if name not in ("name", "con_type")),
        "CASE WHEN states_type THEN con_type WHEN borough IS NULL THEN 'county' ELSE 'borough' END AS con_type",
        "IF(misspells_names AND correction IS NOT NULL, correction.entry_value, name) AS name",
    )
    short_code_expr = f"{quoted(id_prefix)} || three.entry_value"
    return corrected_df.join(entries_df, "name", "left").selectExpr(
        *corrected_df.columns,
        "coalesce(gss_override, gss).entry_value AS gss_code",
        "three.entry_value AS three_code",
        f"{short_code_expr} AS short_code",
        f"lower({quoted(namespace)} || {short_code_expr}) AS full_code",
    )


def with_measures(seats: DataFrame) -> DataFrame:
    """Add geometric measures to the output of ``with_codes`` and select ``SEAT_COLUMNS``.

    Area is in km², density is in electors per km², and the centroid and geometry are in degrees.
    """
    measured_df = repartition_if_small(seats).withColumn(
        "geometry", geometry.measure_and_reproject("geometry", F.col("epsg"))
    )
    measured_df = measured_df.selectExpr("* EXCEPT (geometry)", "geometry.*")
    centroid_df = transform_points(
        measured_df, ("ground.x", "ground.y"), ("center_lon", "center_lat")
    )
    area = F.col("ground.area") / 1e6
    return centroid_df.withColumns(
        {"area": area, "density": F.try_divide("electorate", area)}
    ).select(*SEAT_COLUMNS)


def electorate_rollup(seats: DataFrame) -> DataFrame:
    """Aggregate seat counts, electorate, area and density by region, by nation and overall."""
    non_null_filter = "FILTER (WHERE electorate IS NOT NULL AND area IS NOT NULL)"
    agg_exprs = (
        "CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'nation' ELSE 'all' END AS group_level",
        "count(*) AS seat_count",
        "count_if(con_type = 'borough') AS borough_count",
        "sum(electorate) AS electorate",
        "min(electorate) AS min_electorate",
        "max(electorate) AS max_electorate",
        "sum(area) AS area_km2",
        f"try_divide(sum(electorate) {non_null_filter}, sum(area) {non_null_filter}) AS density",
    )
    summary_df = seats.rollup("nation", "region").agg(*map(F.expr, agg_exprs))
    return summary_df.select(
        "group_level", *(name for name in summary_df.columns if name != "group_level")
    )
