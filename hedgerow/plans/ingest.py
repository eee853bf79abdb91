"""Jobs that ingest downloaded files. Unreadable files and lines are reported without failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hedgerow.functions import geometry
from hedgerow.functions.numbers import parse_count
from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.operators import crosswalks, reshape
from hedgerow.operators.ground import PreparedLayers
from hedgerow.operators.layers import Layers
from hedgerow.operators.locate import (
    POSITION_COLUMNS,
    locate_single_area,
    explode_area_codes,
)
from hedgerow.operators.pairs import select_pair
from hedgerow.plans.build import table_name
from hedgerow.plans.geography import Geography, rename_layer_columns
from hedgerow.session import run_concurrently, small_batches
from hedgerow.sources import csv_files, downloads, geoparquet, vectors
from hedgerow.sources.inputs import DATA_ZONES, NEW_SEATS, SMALL_AREAS, InputTables
from hedgerow.sources.vectors import VectorFiles
from hedgerow.storage import scratch, tables

ID_COLUMN = "code"
ATTRIBUTES = {ID_COLUMN: "string", "name": "string", "electors": "bigint"}


def _read_format(
    spark: SparkSession, data_dir: str, out_dir: str | None, suffix: str
) -> DataFrame:
    vector_files = VectorFiles.read(
        InputTables(spark, data_dir).downloads("layers"), (suffix,)
    )
    tables.report(
        vector_files.problems(),
        f"{scratch.resolve_output_folder(spark, out_dir)}/unreadable_{suffix}_files.parquet",
    )
    features = geometry.with_geometry_summary(vector_files.features(ATTRIBUTES))
    return features.select(
        *(name for name in features.columns if name != "geometry"), "geometry"
    )


def read_geopackage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the features of all GeoPackage files as one table."""
    return _read_format(spark, data_dir, out_dir, "gpkg")


def read_shapefile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the features of all shapefiles, with their attributes, as one table."""
    return _read_format(spark, data_dir, out_dir, "shp")


def read_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the features of all GeoJSON files as one table."""
    return _read_format(spark, data_dir, out_dir, "geojson")


def read_geoparquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all GeoParquet files as one table, using each file's own geometry column and CRS."""
    return _read_format(spark, data_dir, out_dir, "parquet")


def check_layer_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that every boundary file has a supported format, is readable and has a valid id column.

    The saved report also includes each file's columns and any read error.
    """
    path = f"{scratch.resolve_output_folder(spark, out_dir)}/layer_files.parquet"
    source_files = InputTables(spark, data_dir).downloads("layers")
    return tables.save(
        VectorFiles.read(source_files).check(source_files, ID_COLUMN), path
    ).drop("columns", "problem")


def convert_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each dataset to GeoParquet in WGS84, falling back to an earlier copy only if its source is missing."""
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    source_files = InputTables(spark, data_dir).downloads("layers")
    vector_files = VectorFiles.read(vectors.select_preferred_files(source_files))
    features = vectors.with_name_columns(vector_files.converted(ATTRIBUTES, EPSG_WGS84))
    layers = features.selectExpr(
        "dataset", "suffix AS used_format", *ATTRIBUTES, "geometry"
    )
    saved_layers, _ = run_concurrently(
        spark,
        lambda: geoparquet.save(
            layers, f"{output_dir}/layers.parquet", EPSG_WGS84, file_per="dataset"
        ),
        lambda: tables.report(
            vector_files.skipped_datasets(source_files),
            f"{output_dir}/skipped_datasets.parquet",
        ),
    )
    return geometry.with_geometry_summary(saved_layers).select(
        "dataset", "used_format", *ATTRIBUTES, *geometry.EXTENT_COLUMNS
    )


def reproject_shapefiles(shapefiles: DataFrame, output_dir: str) -> DataFrame:
    """Convert a table of shapefiles to GeoParquet in WGS84, reprojecting each from the CRS in its ``.prj`` file.

    Files with an unknown CRS are reported with the definition they declare. Their features are kept
    with a null ``epsg`` and no geometry, to avoid writing incorrect coordinates.
    """
    vector_files = VectorFiles.read(shapefiles, ("shp",))
    features = vector_files.placed({ID_COLUMN: "string"}, EPSG_WGS84).withColumnRenamed(
        "epsg", "declared_epsg"
    )
    saved_features, _ = run_concurrently(
        shapefiles.sparkSession,
        lambda: geoparquet.save(
            features, f"{output_dir}/placed_features.parquet", EPSG_WGS84
        ),
        lambda: tables.report(
            vector_files.problems(), f"{output_dir}/unplaced_files.parquet"
        ),
    )
    select_exprs = "file_path", "feature_no", ID_COLUMN, "declared_epsg AS epsg"
    return geometry.with_geometry_summary(saved_features).selectExpr(
        *select_exprs, *geometry.BBOX_COLUMNS, "geometry"
    )


def _load_valid_point_lines(inputs: InputTables, output_dir: str) -> DataFrame:
    """Return the valid lines of the point files and quarantine the invalid ones."""
    lines = scratch.checkpoint(
        csv_files.read_point_lines(inputs.downloads("points"), "points"), "lines"
    )
    invalid_lines = lines.where("problem IS NOT NULL").select(
        "file_path", "record_no", "record", "problem"
    )
    tables.report(invalid_lines, f"{output_dir}/quarantined_lines.parquet")
    return lines.where("problem IS NULL").drop("record_no", "record", "problem")


def read_headerless_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load folders of headerless postcode files, using the column names from the accompanying header file."""
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    return tables.save(
        _load_valid_point_lines(InputTables(spark, data_dir), output_dir),
        f"{output_dir}/points.parquet",
    )


def read_population_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load population files that have header lines, quoted commas and thousands separators."""
    source_files = downloads.filter_by_glob(
        InputTables(spark, data_dir).downloads("population"), "population/*.csv"
    )
    population = csv_files.read_with_headers(
        source_files, ["code", "name", "pop"]
    ).withColumn("pop", parse_count("pop"))
    return tables.save(
        population,
        f"{scratch.resolve_output_folder(spark, out_dir)}/population.parquet",
    )


def postcode_lookup_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a postcode-to-parish lookup directly from downloaded point files and vector files of any format."""
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)

    def prepare_parishes() -> PreparedLayers:
        preferred_files = vectors.select_preferred_files(inputs.downloads("layers"))
        vector_files = VectorFiles.read(preferred_files)
        parishes = (
            vector_files.converted({ID_COLUMN: "string"}, EPSG_BRITISH_GRID)
            .select(ID_COLUMN, "geometry")
            .distinct()
        )
        invalid_files = vector_files.check(preferred_files, ID_COLUMN).where(
            "status != 'ok'"
        )
        prepared_layers, _ = run_concurrently(
            spark,
            lambda: PreparedLayers.of(Layers.declare(parishes, ID_COLUMN, "parishes")),
            lambda: tables.report(
                invalid_files, f"{output_dir}/faulty_layer_files.parquet"
            ),
        )
        return prepared_layers

    prepared_layers, lines = run_concurrently(
        spark, prepare_parishes, lambda: _load_valid_point_lines(inputs, output_dir)
    )
    lookup = locate_single_area(
        lines.select("postcode", *POSITION_COLUMNS),
        prepared_layers,
        {"parishes": "parish_code"},
    )
    with small_batches(spark):
        lookup = scratch.checkpoint(lookup, "lookup")
    return tables.save(lookup, f"{output_dir}/postcode_parishes.parquet", ["postcode"])


def crosswalk_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    id_column: str = ID_COLUMN,
    output_name: str = "parish_code",
    right: str = NEW_SEATS,
) -> DataFrame:
    """Build an area and population crosswalk from custom boundary files to a stored layer.

    Files are read from ``files_dir``, defaulting to the data folder's downloaded layers. Features with
    the same ``id_column`` are dissolved into one area across all files; those without an id are dropped.
    """
    output_dir = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    pair = (output_name, right)
    if output_name.upper() in (SMALL_AREAS, DATA_ZONES, right.upper()):
        raise ValueError(f"the output name {output_name} is that of a stored layer")
    source_files = (
        downloads.read_folder(spark, files_dir)
        if files_dir
        else inputs.downloads("layers")
    )
    vector_files = VectorFiles.read(vectors.select_preferred_files(source_files))
    # Round to whole metres, like the stored layers, so that shared borders coincide exactly.
    features = Layers.declare(
        vector_files.converted({id_column: "string"}, EPSG_BRITISH_GRID, digits=0),
        id_column,
    ).areas
    with small_batches(spark):
        custom_areas = scratch.checkpoint(
            reshape.dissolve(features, ["area_code"]).select("area_code", "geometry"),
            "areas",
        )
    layers = inputs.layers(SMALL_AREAS, DATA_ZONES, right) + Layers.declare(
        custom_areas, "area_code", output_name
    )
    geography = Geography(inputs, [pair], (output_name, SMALL_AREAS, right), layers)

    def compute_population_overlap() -> DataFrame:
        located_points = scratch.checkpoint(
            geography.contained().drop(*POSITION_COLUMNS), "contained"
        )
        lookup = rename_layer_columns(
            explode_area_codes(located_points, *geography.names), SMALL_AREAS, right
        )
        tables.save(lookup, f"{output_dir}/{output_name}_lookup.parquet")
        return geography.by_population(located_points)

    def report_skipped_datasets() -> None:
        tables.report(
            vector_files.skipped_datasets(source_files, id_column),
            f"{output_dir}/skipped_datasets.parquet",
        )

    area_overlap, population_overlap, _ = run_concurrently(
        spark, geography.by_area, compute_population_overlap, report_skipped_datasets
    )
    crosswalk = scratch.checkpoint(
        rename_layer_columns(
            select_pair(crosswalks.combine(area_overlap, population_overlap), pair),
            right,
        ),
        "crosswalk",
    )
    return tables.save(crosswalk, f"{output_dir}/{table_name(pair, 'combo')}", pair)
