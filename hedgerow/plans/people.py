"""Jobs that estimate populations and apportion statistics to other layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.operators import apportion, learning, population
from hedgerow.operators.ground import compute_centroids
from hedgerow.operators.locate import containing_areas, locate_single_area
from hedgerow.plans.geography import Geography, rename_layer_columns
from hedgerow.sources.inputs import DISTRICTS, NEW_SEATS, OLD_SEATS, SMALL_AREAS
from hedgerow.storage import scratch, tables

SERIES_COLUMNS = ("metric", "stat_year")
SOURCE_LAYERS = (SMALL_AREAS, OLD_SEATS, DISTRICTS)
# Features of the small-area population model. Proxy points are counted separately because each
# represents a whole data zone, and therefore many more people than a postcode.
POPULATION_FEATURES = (
    "log1p(point_count - proxies)",
    "log1p(proxies)",
    "double(point_count = proxies)",
    "double(proxies > 0)",
    "log1p(area)",
)


def postcode_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each small area's population per postcode, the weight used in every population estimate."""
    weights_df = Geography.of_layers(spark, data_dir, SMALL_AREAS).people()
    return rename_layer_columns(
        weights_df.select(SMALL_AREAS, "postcode_count", "pop", "weight"), SMALL_AREAS
    )


def population_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population of every district, old seat and new seat."""
    geography = Geography.of(spark, data_dir)
    layers = (DISTRICTS, OLD_SEATS, NEW_SEATS)
    return population.aggregate_per_area(
        geography.contained(), geography.inputs.population(), SMALL_AREAS, layers
    )


def population_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new seat's population-weighted centroid, which can differ from its geometric centroid."""
    weights_df = Geography.of(spark, data_dir).people(more=population.POSITION_SUMS)
    return rename_layer_columns(
        population.weighted_centroids(weights_df, NEW_SEATS), NEW_SEATS
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of postcode weight per district, to show where estimates rely on few points."""
    weights_df = Geography.of(spark, data_dir).people()
    return rename_layer_columns(
        population.weight_quantiles(weights_df, DISTRICTS, [50, 90, 99]), DISTRICTS
    )


def population_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the population table with the new seats, showing where population is lost or added."""
    geography = Geography.of(spark, data_dir)
    has_geometry_df = (
        geography.ground.bundles_of(SMALL_AREAS)
        .selectExpr("area_code", "true AS has_ground")
        .distinct()
    )
    areas_df = (
        geography.layers.only(SMALL_AREAS)
        .areas.select("area_code")
        .join(has_geometry_df, "area_code", "left")
    )
    reconciled_df = population.reconcile_population(
        geography.people(),
        geography.inputs.population(),
        areas_df,
        SMALL_AREAS,
        NEW_SEATS,
    )
    return rename_layer_columns(reconciled_df, area_code=SMALL_AREAS)


def admin_area_crosswalk(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("admin_district_code", "admin_ward_code"),
) -> DataFrame:
    """Map administrative areas that have no boundaries to the new seats, using the area codes on each postcode."""
    geography = Geography.of(spark, data_dir)
    located_df = geography.contained(
        *(f"nullif({name}, '') AS {name}" for name in columns)
    )
    return population.population_overlap(
        geography.people(located_df, by=columns),
        [(name, NEW_SEATS) for name in columns],
    )


def _load_statistics_and_overlap(
    spark: SparkSession, data_dir: str, metric_kind: str
) -> tuple[DataFrame, DataFrame]:
    geography = Geography.of(
        spark, data_dir, *((layer, NEW_SEATS) for layer in SOURCE_LAYERS)
    )
    predicate = (F.col("metric_kind") == metric_kind) & F.col("layer").isin(
        *SOURCE_LAYERS
    )
    statistics_df = geography.inputs.table("area_statistics").where(predicate)
    return (
        statistics_df.select(
            "layer", "area_code", *SERIES_COLUMNS, "amount"
        ).distinct(),
        geography.by_population(),
    )


def apportion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion counts for small areas, old seats or districts to the new seats, in proportion to population."""
    apportioned_df = apportion.counts(
        *_load_statistics_and_overlap(spark, data_dir, "count"), SERIES_COLUMNS
    )
    return rename_layer_columns(
        apportioned_df.withColumnRenamed("layer", "source_layer"), right_code=NEW_SEATS
    )


def apportion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rates and averages for other areas to the new seats, as population-weighted means."""
    statistics_df, overlap_df = _load_statistics_and_overlap(spark, data_dir, "rate")
    means_df = apportion.rates(
        statistics_df, scratch.checkpoint(overlap_df, "overlap"), SERIES_COLUMNS
    )
    return rename_layer_columns(
        means_df.withColumnRenamed("layer", "source_layer"), right_code=NEW_SEATS
    )


def seat_decile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank small areas on each rate and compute the share of each new seat's population in each national decile."""
    geography = Geography.of(spark, data_dir, (SMALL_AREAS, NEW_SEATS))
    rates_df = geography.inputs.table("area_statistics").where(
        "metric_kind = 'rate' AND abs(amount) < double('inf')"
    )
    matched_rates_df = rates_df.distinct().join(
        geography.layers.only(SMALL_AREAS).areas, ["layer", "area_code"], "left_semi"
    )
    profile_df = apportion.decile_profile(
        scratch.checkpoint(matched_rates_df, "rates"),
        geography.by_population(),
        SERIES_COLUMNS,
    )
    return rename_layer_columns(profile_df, right_code=NEW_SEATS)


def areal_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each new seat's population by area weighting and compare it with the postcode-based estimate."""
    geography = Geography.of(spark, data_dir, (SMALL_AREAS, NEW_SEATS))
    seats_df = geography.layers.only(NEW_SEATS).areas
    comparison_df = apportion.compare_estimates(
        *geography.by_area_and_population(), geography.inputs.population(), seats_df
    )
    return rename_layer_columns(comparison_df, right_code=NEW_SEATS)


def balance_crosswalk(
    spark: SparkSession,
    data_dir: str,
    metric: str = "households",
    year: int = 2023,
    passes: int = 30,
) -> DataFrame:
    """Estimate a count for each old seat and district pair by fitting the crosswalk to both layers' marginal totals."""
    geography = Geography.of(spark, data_dir, (OLD_SEATS, DISTRICTS))
    seed_df = geography.by_population().selectExpr(
        "left_code", "right_code", "overlap_pop AS seed"
    )
    marginal_totals = (
        geography.inputs.statistic(layer, metric, year)
        for layer in (OLD_SEATS, DISTRICTS)
    )
    fitted_df = apportion.fit_to_totals(
        seed_df, *marginal_totals, passes
    ).withColumnsRenamed({"seed": "seed_pop", "fitted": metric})
    return rename_layer_columns(fitted_df, left_code=OLD_SEATS, right_code=DISTRICTS)


def _build_small_area_features(geography: Geography) -> DataFrame:
    """Return the land area, centroid district, point counts and population of each small area that has geometry."""
    prepared_layers = geography.ground
    postcodes_df = geography.inputs.points()
    proxies_df = geography.proxy_points().withColumn("is_proxy", F.lit(True))
    points_df = postcodes_df.unionByName(proxies_df, allowMissingColumns=True)
    counts_df = (
        containing_areas(
            points_df, prepared_layers, {SMALL_AREAS: "codes"}, like=postcodes_df
        )
        .withColumn("area_code", F.explode_outer("codes"))
        .groupBy("area_code")
        .agg(
            F.count_distinct("postcode").alias("point_count"),
            F.count_if("is_proxy").alias("proxies"),
        )
    )
    areas_df = locate_single_area(
        compute_centroids(prepared_layers.bundles_of(SMALL_AREAS)),
        prepared_layers,
        {DISTRICTS: "district"},
        ("x", "y"),
    )
    features_df = areas_df.join(counts_df, "area_code", "left").fillna(
        0, ["point_count", "proxies"]
    )
    return features_df.join(geography.inputs.population(), "area_code", "left")


def estimate_missing_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing small-area populations with a model trained on point counts, land area and district."""
    folder = scratch.resolve_output_folder(spark, out_dir)
    features_df = _build_small_area_features(
        Geography.of_layers(spark, data_dir, SMALL_AREAS, DISTRICTS)
    )
    estimates_df = learning.estimate_counts(
        features_df, "area_code", "pop", POPULATION_FEATURES, "district"
    ).selectExpr(
        "area_code",
        "point_count",
        "pop AS known_pop",
        "estimate AS estimated_pop",
        "coalesce(double(pop), estimate) AS filled_pop",
    )
    result_df = tables.save(
        rename_layer_columns(estimates_df, area_code=SMALL_AREAS),
        f"{folder}/estimated_population.parquet",
    )
    tables.save_document(
        spark,
        f"{folder}/error.json",
        learning.evaluate_held_out_errors(result_df, "known_pop", "estimated_pop"),
    )
    return result_df
