"""Read GeoPackage, shapefile, GeoJSON and GeoParquet files into a single feature table, and write GeoJSON."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hedgerow.functions import geometry, systems
from hedgerow.functions.systems import EPSG_WGS84
from hedgerow.operators.batches import spread
from hedgerow.session import ship_package, small_batches
from hedgerow.sources import formats, json_splits, splits
from hedgerow.sources.byte_ranges import OVER_PRECEDING_RANGES
from hedgerow.sources.downloads import SPLIT_BYTES, parse_json_documents
from hedgerow.storage import scratch

# Supported suffixes in priority order, from the preferred source format to a previously converted copy.
FORMATS = ("gpkg", "shp", "geojson", "parquet")

# Parsing produces one row per feature, plus one file metadata row with a null ``feature_no``.
# Every row carries the file's ``declared`` CRS and whether that CRS ``is_usable``.
_PARSED_SCHEMA = """file_path string, feature_no bigint, attributes map<string, string>, geometry binary,
             epsg int, declared string, is_usable boolean, columns array<string>, problem string"""
# A large file initially produces only one row per ``split``, with its parts' bytes or locations keyed by suffix.
_SPLIT_SCHEMA = "struct<first: bigint, end: bigint, contents: map<string, binary>, locations: map<string, string>>"
_FEATURE_COLLECTION_SCHEMA = """struct<type: string, features: array<struct<
    properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>>"""

_IS_COLLECTION = "type = 'FeatureCollection'"
_SUFFIX = r"regexp_extract(file_path, r'\.([^./]*)\z')"
_STEM = r"regexp_replace(file_path, r'\.[^./]*\z', '')"


def with_name_columns(downloads: DataFrame) -> DataFrame:
    """Add the ``suffix`` and ``dataset`` (file name without directory or suffix) columns."""
    return downloads.selectExpr(
        "*", f"{_SUFFIX} AS suffix", f"substring_index({_STEM}, '/', -1) AS dataset"
    )


def select_main_files(downloads: DataFrame) -> DataFrame:
    """Return the path and name columns of all files except shapefile companion files."""
    return with_name_columns(downloads.select("file_path")).where(
        ~F.col("suffix").isin(*formats.SHAPEFILE_COMPANIONS)
    )


def select_preferred_files(downloads: DataFrame) -> DataFrame:
    """Drop files whose dataset is also available in a higher-priority format."""
    ranked_df = select_main_files(downloads).withColumn(
        "rank", F.array_position(F.lit(list(FORMATS)), F.col("suffix"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("dataset").orderBy("rank", "file_path")
    )
    duplicates_df = (
        ranked_df.where("rank > 0").withColumn("place", row_number).where("place > 1")
    )
    return downloads.join(duplicates_df, "file_path", "left_anti")


@dataclass(frozen=True)
class VectorFiles:
    """Parsed vector files, checkpointed so that features and reports share a single read."""

    rows: DataFrame

    @classmethod
    def read(
        cls, downloads: DataFrame, suffixes: tuple[str, ...] = FORMATS
    ) -> VectorFiles:
        binary_suffixes = [suffix for suffix in suffixes if suffix != "geojson"]
        parsed_dfs = (
            [_parse_binary(downloads, binary_suffixes)] if binary_suffixes else []
        )
        if "geojson" in suffixes:
            parsed_dfs.append(_parse_geojson(downloads))
        combined_df = reduce(DataFrame.unionByName, parsed_dfs)
        with small_batches(downloads.sparkSession):
            df, metrics = scratch.checkpoint_with_metrics(
                combined_df, "features", "count(split) AS splits"
            )
            unsplit_df = df.where("split IS NULL").drop("split")
            return cls(
                unsplit_df.unionByName(_parse_splits(df, metrics["splits"]))
                if metrics["splits"]
                else unsplit_df
            )

    def features(
        self, attributes: Mapping[str, str], shape: Column | None = None
    ) -> DataFrame:
        """Return one row per feature with its stored WKB and ``attributes`` (name to SQL type), null if missing."""
        attribute_cols = (
            _cast_attribute(name, kind) for name, kind in attributes.items()
        )
        shape = F.col("geometry") if shape is None else shape.alias("geometry")
        return self.rows.where("feature_no IS NOT NULL").select(
            "file_path", "feature_no", *attribute_cols, "epsg", shape
        )

    def placed(
        self, attributes: Mapping[str, str], epsg: int, digits: int | None = None
    ) -> DataFrame:
        """Reproject the features to ``epsg``. Features with an unknown CRS get a null ``epsg`` and geometry.

        A CRS that is fully defined in the file is reprojected even if it has no EPSG code.
        """
        is_usable = F.col("is_usable")
        source_crs = F.when(is_usable, F.col("declared")).otherwise(f"EPSG:{epsg}")
        shape = geometry.reproject(
            F.when(is_usable, F.col("geometry")), source_crs, epsg, digits
        )
        return VectorFiles(
            self.rows.withColumn("epsg", F.when(is_usable, F.col("epsg")))
        ).features(attributes, shape)

    def converted(
        self, attributes: Mapping[str, str], epsg: int, digits: int | None = None
    ) -> DataFrame:
        """Reproject the features to ``epsg``, dropping those from files with an unknown CRS."""
        return (
            VectorFiles(self.rows.where("is_usable"))
            .placed(attributes, epsg, digits)
            .drop("epsg")
        )

    def problems(self, id_column: str | None = None) -> DataFrame:
        """Return ``file_path`` and ``problem`` for files that are unreadable, have an unknown CRS or lack the id column."""
        crs_error = F.expr(
            "IF(is_usable, NULL, 'unknown coordinate system ' || declared)"
        )
        id_message = F.concat(
            F.lit(f"no column {id_column}; there are: "), F.array_join("columns", ", ")
        )
        id_error = F.when(
            ~F.array_contains("columns", F.lit(id_column).cast("string")), id_message
        )
        files_df = self.rows.where("feature_no IS NULL").withColumn(
            "problem", F.coalesce("problem", crs_error, id_error)
        )
        return files_df.select("file_path", "problem").where("problem IS NOT NULL")

    def skipped_datasets(
        self, downloads: DataFrame, id_column: str | None = None
    ) -> DataFrame:
        """Return each unusable ``dataset`` in ``downloads`` with its ``problem``."""
        is_supported = F.bool_or(F.col("suffix").isin(*FORMATS)).alias("supported")
        unsupported_df = (
            select_main_files(downloads)
            .groupBy("dataset")
            .agg(is_supported)
            .where("NOT supported")
        )
        invalid_df = with_name_columns(self.problems(id_column)).select(
            "dataset", "problem"
        )
        return invalid_df.union(
            unsupported_df.selectExpr("dataset", "'no file of a supported format'")
        )

    def check(self, downloads: DataFrame, id_column: str) -> DataFrame:
        """Validate each main file, reporting ``status``, ``feature_count``, ``epsg``, ``columns`` and any ``problem``."""
        stats_df = self.rows.groupBy("file_path").agg(
            F.count("feature_no").alias("features"),
            F.count_distinct(F.col("attributes")[id_column]).alias("ids"),
            *(F.max(name).alias(name) for name in ("epsg", "columns", "problem")),
        )
        status = (
            F.when(~F.col("suffix").isin(*FORMATS), "bad_suffix")
            .when(F.isnotnull("problem"), "unreadable")
            .when(F.col("features") == 0, "empty")
            .when(~F.array_contains("columns", id_column), "no_id_column")
            .when(F.col("ids") < F.col("features"), "bad_ids")
            .otherwise("ok")
        )
        feature_count = F.expr("IF(problem IS NULL, features, NULL) AS feature_count")
        files_df = select_main_files(downloads).join(stats_df, "file_path", "left")
        return files_df.select(
            "file_path",
            status.alias("status"),
            feature_count,
            "epsg",
            "columns",
            "problem",
        )


def write_geojson(layer: DataFrame, folder: str, features_per_file: int) -> None:
    """Write a materialized layer as ``.json`` files, each containing one FeatureCollection.

    Coordinates must be in degrees. Non-geometry columns become feature properties.
    """
    properties = F.struct(
        *(name for name in layer.columns if name != "geometry")
    ).alias("properties")
    nested_df = layer.select(
        properties, geometry.to_coordinates("geometry").alias("coordinates")
    )
    geometry_expr = (
        "IF(coordinates IS NULL, NULL, struct('MultiPolygon' AS type, coordinates))"
    )
    features_df = nested_df.selectExpr(
        f"struct(spark_partition_id(), monotonically_increasing_id() DIV {features_per_file}) AS file",
        f"struct('Feature' AS type, properties, {geometry_expr} AS geometry) AS feature",
    )
    agg_exprs = F.lit("FeatureCollection").alias("type"), F.collect_list(
        "feature"
    ).alias("features")
    collections_df = features_df.groupBy("file").agg(*agg_exprs).drop("file")
    collections_df.write.option("maxRecordsPerFile", 1).json(
        folder, ignoreNullFields=False
    )


def _parse_binary(downloads: DataFrame, suffixes: list[str]) -> DataFrame:
    # Key companion files by the path of their .shp, so a single shuffle co-locates all parts of a file.
    companions = formats.SHAPEFILE_COMPANIONS if "shp" in suffixes else ()
    parts_df = downloads.selectExpr("*", f"{_SUFFIX} AS suffix").where(
        F.col("suffix").isin(*suffixes, *companions)
    )
    main_path = F.when(F.col("suffix").isin(*suffixes), F.col("file_path")).otherwise(
        F.expr(f"{_STEM} || '.shp'")
    )
    grouped = spread(parts_df.withColumn("file_path", main_path), "file_path").groupBy(
        "file_path"
    )
    location_expr = (
        "location" if "location" in downloads.columns else "string(NULL) AS location"
    )
    grouped = grouped.agg(
        F.expr(f"collect_list(struct(suffix, file_bytes, {location_expr})) AS parts")
    )
    split_bytes = SPLIT_BYTES

    def parse_file(
        path: str, suffix: str, part_rows: list[dict], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        source_field = (
            "location"
            if any(
                part["location"] and part["file_bytes"] is None for part in part_rows
            )
            else "file_bytes"
        )
        if suffix not in (
            parts := {part["suffix"]: part[source_field] for part in part_rows}
        ):
            return
        if not splits.should_split(suffix, parts, split_bytes):
            yield from _iter_file_batches(path, formats.parse(suffix, parts), schema)
            return
        for start, end, split_parts in splits.plan_splits(suffix, parts, split_bytes):
            split = {
                "first": start,
                "end": end,
                "locations" if source_field == "location" else "contents": split_parts,
            }
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "split": split}], schema
            )

    return _flat_map_files(
        grouped, parse_file, f"{_PARSED_SCHEMA}, split {_SPLIT_SCHEMA}"
    )


def _parse_splits(df: DataFrame, num_splits: int) -> DataFrame:
    """Parse the planned splits. An error in any split marks its entire file as unreadable."""

    def parse_split(
        path: str, suffix: str, split: dict, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        parts = dict(split["locations"] or split["contents"])
        return _iter_file_batches(
            path, splits.parse(suffix, parts, split["first"], split["end"]), schema
        )

    splits_df = df.where("split IS NOT NULL").join(
        df.where("problem IS NOT NULL"), "file_path", "left_anti"
    )
    repartitioned_df = splits_df.select("file_path", "split").repartition(
        num_splits, "file_path", "split.first"
    )
    parsed_df = scratch.checkpoint(
        _flat_map_files(repartitioned_df, parse_split, _PARSED_SCHEMA), "features"
    )
    metadata_row = F.max_by(
        F.struct(*parsed_df.columns), F.coalesce("problem", F.lit(""))
    ).alias("row")
    metadata_df = (
        parsed_df.where("feature_no IS NULL")
        .groupBy("file_path")
        .agg(metadata_row)
        .select("row.*")
    )
    features_df = parsed_df.where("feature_no IS NOT NULL").join(
        parsed_df.where("problem IS NOT NULL"), "file_path", "left_anti"
    )
    return metadata_df.unionByName(features_df)


def _flat_map_files(
    files_df: DataFrame, parse_fn: Callable[..., Iterator[pa.RecordBatch]], columns: str
) -> DataFrame:
    """Apply ``parse_fn`` to each row's path, suffix and second column, emitting a ``problem`` row if unreadable."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, value in (
            row for batch in batches for row in zip(batch[0].to_pylist(), batch[1])
        ):
            try:
                yield from parse_fn(
                    path, path.rpartition(".")[2], value.as_py(), schema
                )
            except formats.Unreadable as error:
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path, "problem": str(error)}], schema
                )

    ship_package(files_df.sparkSession)
    return files_df.mapInArrow(parse_batches, columns)


def _iter_file_batches(
    path: str, parsed: formats.VectorFile, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the file's metadata row, followed by its features."""

    def make_batch(num_rows: int, **columns: object) -> pa.RecordBatch:
        null_columns = {field.name: pa.nulls(num_rows, field.type) for field in schema}
        return pa.record_batch(
            null_columns | {"file_path": pa.repeat(path, num_rows)} | columns, schema
        )

    epsg, declared_crs, feature_numbers, attributes, geometries = parsed
    crs_info = {
        "epsg": epsg,
        "declared": declared_crs,
        "is_usable": systems.is_usable(declared_crs),
    }
    yield make_batch(
        1,
        columns=[list(attributes)],
        **{name: [value] for name, value in crs_info.items()},
    )

    count = len(feature_numbers)
    row_idx, col_idx = np.indices((count, len(attributes))).reshape(2, -1)
    names = pa.array(list(attributes), pa.string())
    values = pa.concat_arrays([names[:0], *attributes.values()]).take(
        col_idx * count + row_idx
    )
    attribute_maps = pa.MapArray.from_arrays(
        np.arange(count + 1) * len(names), names.take(col_idx), values
    )
    crs_columns = {
        name: pa.repeat(pa.scalar(value, schema.field(name).type), count)
        for name, value in crs_info.items()
    }
    yield make_batch(
        count,
        feature_no=feature_numbers,
        attributes=attribute_maps,
        geometry=geometries,
        **crs_columns,
    )


def _cast_attribute(name: str, kind: str) -> Column:
    """Cast a string attribute to a SQL type. Formats with no integer type write whole numbers as ``12.0``."""
    text = F.col("attributes")[name]
    if kind in ("int", "bigint"):
        text = F.regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(kind).alias(name)


def _parse_geojson(downloads: DataFrame) -> DataFrame:
    geojson_df = downloads.where(f"{_SUFFIX} = 'geojson'")
    has_location = "location" in downloads.columns
    loaded_df = (
        geojson_df.where("file_bytes IS NOT NULL") if has_location else geojson_df
    ).select("file_path", "file_bytes")
    parsed_df = _parse_feature_collections(
        spread(loaded_df, "file_path"), _IS_COLLECTION
    ).drop("type", "feature_count")
    if not has_location or geojson_df.where("file_bytes IS NULL").isEmpty():
        return parsed_df
    return parsed_df.unionByName(
        _parse_large_geojson(geojson_df), allowMissingColumns=True
    )


def _parse_large_geojson(geojson_df: DataFrame) -> DataFrame:
    """Parse large GeoJSON files in splits. An error in any split marks its entire file as unreadable."""
    parsed_df = scratch.checkpoint(
        _parse_feature_collections(
            json_splits.split_large_files(geojson_df, "features"), "true"
        ),
        "features",
    )
    # Only one split contains the type. In a multi-split file, a split with no features implies a stray comma.
    file_window = "OVER (PARTITION BY file_path)"
    readable_expr = f"""true <=> (bool_and(problem IS NULL) {file_window} AND bool_and({_IS_COLLECTION}) {file_window}
                             AND (count(*) {file_window} = 1 OR min(feature_count) {file_window} > 0)) AS readable"""
    offset_expr = f"coalesce(sum(feature_count) {OVER_PRECEDING_RANGES}, 0) AS before"
    splits_df = parsed_df.where("feature_no IS NULL").selectExpr(
        "file_path", "start", "columns", readable_expr, offset_expr
    )

    names = F.expr(
        "array_distinct(flatten(sort_array(collect_list(struct(start, columns))).columns)) AS names"
    )
    metadata_df = (
        splits_df.groupBy("file_path", "readable")
        .agg(names)
        .selectExpr("file_path", *_file_metadata_exprs("names"))
    )
    offsets_df = splits_df.where("readable").select("file_path", "start", "before")
    features_df = parsed_df.where("feature_no IS NOT NULL").join(
        offsets_df, ["file_path", "start"]
    )
    features_df = features_df.withColumn(
        "feature_no", F.col("feature_no") + F.col("before")
    )
    return features_df.drop("type", "feature_count", "start", "before").unionByName(
        metadata_df, allowMissingColumns=True
    )


def _file_metadata_exprs(names: str) -> list[str]:
    """Return SQL expressions for a GeoJSON file's metadata, based on its attribute ``names`` and ``readable`` flag."""
    return [
        f"IF(readable, {EPSG_WGS84}, NULL) AS epsg",
        f"'EPSG:{EPSG_WGS84}' AS declared",
        "true AS is_usable",
        f"CAST(NULL AS {_SPLIT_SCHEMA}) AS split",
        f"IF(readable, {names}, NULL) AS columns",
        "IF(readable, NULL, 'not a whole FeatureCollection of polygons') AS problem",
    ]


def _parse_feature_collections(files_df: DataFrame, type_predicate: str) -> DataFrame:
    """Parse each JSON object into rows with its ``type``, ``feature_count`` and all input columns but ``file_bytes``."""
    documents_df = parse_json_documents(files_df, _FEATURE_COLLECTION_SCHEMA)
    passthrough_cols = [name for name in files_df.columns if name != "file_bytes"]
    # The nesting depth of coordinates depends on the geometry type, so they are read as strings first.
    features_expr = """
        transform(document.features, (feature, index) -> struct(
            bigint(index + 1) AS feature_no,
            feature.properties AS attributes,
            feature.geometry IS NOT NULL AS has_shape,
            feature.geometry.type = 'MultiPolygon' AS is_multi,
            from_json(
                CASE feature.geometry.type
                    WHEN 'Polygon' THEN '[' || feature.geometry.coordinates || ']'
                    WHEN 'MultiPolygon' THEN feature.geometry.coordinates
                END,
                'array<array<array<array<double>>>>'
            ) AS polygons
        )) AS features
    """
    readable_expr = f"""
        true <=> ({type_predicate} AND forall(features, feature -> NOT feature.has_shape OR forall(
            flatten(flatten(feature.polygons)), point -> size(point) >= 2 AND forall(point, c -> abs(c) < double('inf'))
        ))) AS readable
    """
    validated_df = documents_df.selectExpr(
        *passthrough_cols, "document.type", features_expr
    ).selectExpr("*", readable_expr)
    names = "array_distinct(flatten(array_compact(transform(features, feature -> map_keys(feature.attributes)))))"
    with_metadata_df = validated_df.selectExpr(
        *passthrough_cols,
        "type",
        "array_size(features) AS feature_count",
        *_file_metadata_exprs(names),
        "concat(array(NULL), IF(readable, features, array())) AS entries",
    )
    exploded_df = with_metadata_df.selectExpr("*", "inline_outer(entries)")
    wkb = geometry.from_coordinates(F.col("polygons"), F.col("is_multi"))
    return exploded_df.withColumn("geometry", wkb).drop(
        "entries", "has_shape", "is_multi", "polygons"
    )
