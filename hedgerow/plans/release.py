"""Jobs that build and publish a full release."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.operators import changes, crosswalks, lookups
from hedgerow.operators.ground import PreparedLayers, trapezoids
from hedgerow.operators.layers import Layers
from hedgerow.operators.locate import POSITION_COLUMNS, explode_area_codes
from hedgerow.operators.pairs import LAYER_PAIR, Pair, stack, select_pair
from hedgerow.operators.quality import CHANGE_COUNTS, validate
from hedgerow.plans.build import POINTS, IncrementalBuild, table_name
from hedgerow.plans.geography import PAIRS, Geography
from hedgerow.plans.lookups import to_point_file_rows
from hedgerow.plans.overlaps import refresh_crosswalks
from hedgerow.plans.seats import build_seat_rules, build_seat_table
from hedgerow.session import (
    create_local_dataframe,
    run_concurrently,
    eager_shuffle_cleanup,
)
from hedgerow.sources import geoparquet, packages
from hedgerow.sources.inputs import (
    DATA_ZONES,
    DISTRICTS,
    NEW_SEATS,
    OLD_SEATS,
    PUBLISHERS,
    SMALL_AREAS,
    InputTables,
)
from hedgerow.sources.packages import Resource
from hedgerow.storage import scratch, tables
from hedgerow.storage.stages import StageCache

FIRST_VERSION = "1.0.0"
# Seat table columns that get an enum constraint in the descriptor.
SEAT_ENUMS = ("nation", "region", "con_type")


def _crosswalk_resources(
    crosswalks_by_pair: Mapping[Pair, DataFrame],
) -> list[Resource]:
    return [
        Resource(table_name(pair, "combo").removesuffix(".parquet"), df, pair)
        for pair, df in crosswalks_by_pair.items()
    ]


def publish_crosswalk_package(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = FIRST_VERSION,
    about: Mapping | None = None,
) -> DataFrame:
    """Atomically publish the crosswalks as a data package of Parquet, CSV and descriptor files.

    ``about`` holds titles, licences and descriptions for the descriptors, in the format ``packages.publish`` expects.
    """
    folder = scratch.resolve_output_folder(spark, out_dir)
    resources = _crosswalk_resources(refresh_crosswalks(spark, data_dir, folder, PAIRS))
    descriptors = packages.publish(
        spark, f"{folder}/package", "crosswalks", version, resources, about
    )

    def to_summary_row(descriptor: dict) -> tuple:
        left_field, right_field, *_ = descriptor["schema"]["fields"]
        key_metadata = (
            left_field["constraints"]["unique"],
            left_field["example"],
            right_field["example"],
        )
        return (
            descriptor["name"],
            descriptor["path"],
            descriptor["row_count"],
            *key_metadata,
            descriptor["hash"],
        )

    schema = """resource string, file_name string, row_count bigint, left_unique boolean,
                 left_example string, right_example string, content_hash string"""
    return create_local_dataframe(spark, map(to_summary_row, descriptors), schema)


def _with_rejection_reason(seats_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column that flags a missing or duplicate short code, and is null for valid seats."""
    duplicate_codes_df = seats_df.groupBy("short_code").count().where("count > 1")
    reason_expr = "CASE WHEN short_code IS NULL THEN 'no short_code' WHEN count > 1 THEN 'shared short_code' END"
    return (
        seats_df.join(duplicate_codes_df, "short_code", "left")
        .withColumn("reason", F.expr(reason_expr))
        .drop("count")
    )


def _valid_seats_to_layer(flagged_seats_df: DataFrame) -> Layers:
    """Convert the valid seats to a layer, rounded to whole metres like the other layers so shared borders coincide."""
    return Layers.declare(
        flagged_seats_df.where("reason IS NULL"), "short_code", NEW_SEATS, EPSG_WGS84
    ).converted_to(EPSG_BRITISH_GRID, digits=0)


def publish_seat_packages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = FIRST_VERSION,
    about: Mapping | None = None,
) -> DataFrame:
    """Publish the merged seats and their postcode lookup as two data packages, and return their field metadata.

    The seat validation rules run on the packaged table. Failures are recorded and do not stop the job.
    ``about`` holds titles, licences and descriptions for the descriptors, in the format ``packages.publish`` expects.
    """
    folder = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    seats_df = scratch.checkpoint(build_seat_table(inputs), "seats")

    def publish_resource(resource: Resource) -> dict:
        path = f"{folder}/{resource.name}_package"
        return packages.publish(spark, path, resource.name, version, [resource], about)[
            0
        ]

    def publish_seats() -> dict:
        descriptor = publish_resource(
            Resource("seats", seats_df, epsg=EPSG_WGS84, enumerated=SEAT_ENUMS)
        )
        packaged_df = geoparquet.read(
            spark, f"{folder}/seats_package/{descriptor['path']}", seats_df.schema
        )
        tables.save(
            validate(packaged_df, build_seat_rules()), f"{folder}/seat_checks.parquet"
        )
        return descriptor

    def publish_lookup() -> dict:
        lookup_df = lookups.published_lookup(
            inputs.points(),
            PreparedLayers.of(_valid_seats_to_layer(_with_rejection_reason(seats_df))),
            NEW_SEATS,
        )
        return publish_resource(
            Resource(
                "postcode_lookup",
                scratch.checkpoint(lookup_df, "lookup"),
                ["postcode"],
                enumerated=(),
            )
        )

    def iter_field_rows(descriptor: dict) -> Iterator[tuple]:
        for field_no, field in enumerate(descriptor["schema"]["fields"], 1):
            example = field["example"]
            constraints = field["constraints"]
            examples = (
                (None, example and float(example))
                if field["type"] == "number"
                else (example, None)
            )
            metadata = (
                descriptor["row_count"],
                constraints["unique"],
                *examples,
                constraints.get("enum") and "|".join(constraints["enum"]),
            )
            yield descriptor["name"], field["name"], field_no, field[
                "type"
            ], *metadata, descriptor["hash"]

    schema = """resource string, field_name string, field_no int, field_type string, row_count bigint,
                 is_unique boolean, example_text string, example_number double, enum_values string,
                 content_hash string"""
    return create_local_dataframe(
        spark,
        chain(
            *map(
                iter_field_rows, run_concurrently(spark, publish_seats, publish_lookup)
            )
        ),
        schema,
    )


def write_change_log(
    spark: SparkSession, old: str, new: str, log_dir: str
) -> DataFrame:
    """Compare two stored packages by resource and write the change log entry for the new package's version."""
    version = packages.load_descriptor(spark, new)["version"]
    diffs = packages.compare_packages(spark, old, new)
    entry = {
        "version": version,
        "data_changed": [
            diff["resource"] for diff in diffs if diff["status"] == "changed"
        ],
    }
    for change_type in ("fields_added", "fields_removed"):
        entry[change_type] = {
            diff["resource"]: diff[change_type] for diff in diffs if diff[change_type]
        }
    tables.save_document(spark, f"{log_dir}/{version}.json", entry)

    rows = (
        tuple(diff[name] for name in ("resource", "status", *CHANGE_COUNTS))
        for diff in diffs
    )
    return create_local_dataframe(
        spark,
        rows,
        "resource string, status string, "
        + ", ".join(f"{n} bigint" for n in CHANGE_COUNTS),
    )


def release_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old: str = FIRST_VERSION,
    new: str = "1.1.0",
) -> DataFrame:
    """Publish releases from before and after the postcode changes, and log which resources differ.

    An existing ``old`` release is compared without being rebuilt. Points common to both releases
    are located once and reused for the lookups and crosswalks of both.
    """
    if old == new:
        raise ValueError("the two releases need different versions")
    folder = scratch.resolve_output_folder(spark, out_dir)
    geography = Geography.of(spark, data_dir, *PAIRS)
    inputs = geography.inputs
    seats_df = (
        inputs.table("boundaries")
        .where(F.col("layer") == NEW_SEATS)
        .select("area_code", "area_name", "geometry")
    )
    # Maps each version to publish to the column that flags its points.
    flag_columns = (
        {new: "_in_new"}
        if tables.exists(spark, f"{folder}/releases/{old}")
        else {old: "_in_old", new: "_in_new"}
    )

    def locate_points() -> DataFrame:
        latest_changes_df = changes.get_latest_changes(inputs.table("postcode_changes"))
        points_by_version = {
            old: inputs.points(),
            new: changes.upsert(inputs.points().distinct(), latest_changes_df),
        }
        flagged_dfs = (
            points_by_version[version].withColumn(flag, F.lit(True))
            for version, flag in flag_columns.items()
        )
        postcodes_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), flagged_dfs
        )
        positions_df = (
            inputs.points()
            .select(*POSITION_COLUMNS)
            .union(inputs.table("postcode_changes").select(*POSITION_COLUMNS))
        )
        contained_df = geography.contained(
            postcodes=postcodes_df, marks=list(flag_columns.values()), like=positions_df
        )
        return scratch.checkpoint(contained_df.drop(*POSITION_COLUMNS), "placed")

    def publish_release(
        version: str, located_df: DataFrame, area_overlap_df: DataFrame
    ) -> None:
        in_release = F.col(flag_columns[version])
        is_proxy = F.coalesce(*flag_columns.values()).isNull()
        population_overlap_df = geography.by_population(
            located_df.where(in_release | is_proxy)
        )
        combined_df = scratch.checkpoint_partitioned(
            crosswalks.combine(area_overlap_df, population_overlap_df),
            "combined",
            *LAYER_PAIR,
        )
        lookup_df = lookups.published_lookup(
            located_df.where(in_release).select("postcode", NEW_SEATS), None, NEW_SEATS
        )
        resources = [
            Resource(
                "seat_boundaries",
                seats_df,
                ["area_code"],
                EPSG_BRITISH_GRID,
                enumerated=(),
            ),
            Resource("published_lookup", lookup_df, ["postcode"]),
            *_crosswalk_resources(
                {pair: select_pair(combined_df, pair) for pair in PAIRS}
            ),
        ]
        packages.publish(
            spark, f"{folder}/releases/{version}", "release", version, resources
        )

    with eager_shuffle_cleanup(spark), scratch.scope(spark):
        located_df, area_overlap_df = run_concurrently(
            spark,
            locate_points,
            lambda: scratch.checkpoint(geography.by_area(), "area"),
        )
        for version in flag_columns:
            publish_release(version, located_df, area_overlap_df)
        return write_change_log(
            spark,
            f"{folder}/releases/{old}",
            f"{folder}/releases/{new}",
            f"{folder}/change_log",
        )


def full_release_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the publishers' seats, locate all postcodes and build every crosswalk against those seats.

    Each stage is materialised as a table. A rerun with the same ``out_dir`` reuses the stages whose
    inputs are unchanged. Seat validation failures are recorded and do not stop the build.
    """
    folder = scratch.resolve_output_folder(spark, out_dir)
    inputs = InputTables(spark, data_dir)
    seat_stages = StageCache.over(
        spark, folder, map(inputs.path, [*PUBLISHERS, "seat_lookups"])
    )
    seats_path = seat_stages.run(
        "seats.parquet",
        lambda version_path: geoparquet.write(
            build_seat_table(inputs), version_path, EPSG_WGS84
        ),
    )
    seats_df = geoparquet.read(spark, seats_path, pattern=tables.PART_FILE_GLOB).drop(
        "epsg"
    )
    flagged_seats_df = _with_rejection_reason(seats_df)
    layers = inputs.layers(
        SMALL_AREAS, DISTRICTS, OLD_SEATS, DATA_ZONES
    ) + _valid_seats_to_layer(flagged_seats_df)
    build = IncrementalBuild(Geography(inputs, pairs=PAIRS, layers=layers), folder)

    def build_wide_lookup() -> DataFrame:
        return explode_area_codes(
            build.placed_points().drop(*POSITION_COLUMNS), *build.geography.names
        )

    def build_proxy_points() -> DataFrame:
        return to_point_file_rows(
            lookups.proxy_points(trapezoids(layers.only(DATA_ZONES)))
        )

    def build_published_lookup() -> DataFrame:
        return lookups.published_lookup(
            build.placed_postcodes(NEW_SEATS), None, NEW_SEATS
        )

    crosswalks_by_pair, *_ = run_concurrently(
        spark,
        build.crosswalks,
        lambda: seat_stages.table(
            "seat_checks.parquet", lambda: validate(seats_df, build_seat_rules())
        ),
        lambda: seat_stages.table(
            "seats_set_aside.parquet",
            lambda: flagged_seats_df.where("reason IS NOT NULL"),
        ),
        lambda: build.lookup_stages(build.geography.names).table(
            "wide_lookup.parquet", build_wide_lookup
        ),
        lambda: build.stages([DATA_ZONES]).table(
            "proxy_points.parquet", build_proxy_points
        ),
        lambda: build.stages([NEW_SEATS], POINTS).table(
            "postcode_seats.parquet", build_published_lookup, ["postcode"]
        ),
    )
    return stack(crosswalks_by_pair)
