"""Publish and compare Frictionless-style data packages: folders of tables with CSV exports and descriptors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from hedgerow.operators import digests
from hedgerow.operators.quality import CHANGE_COUNTS, TableProfile, count_changes
from hedgerow.session import map_concurrently, run_concurrently
from hedgerow.sources import geoparquet
from hedgerow.storage import files, tables

DESCRIPTOR = "datapackage.json"
_DIGESTS = "_digests"


@dataclass(frozen=True)
class Resource:
    """A materialised table to publish in a data package."""

    name: str
    table: DataFrame
    key: Sequence[str] = ()
    """Primary key columns, which also define the sort order."""
    epsg: int | None = None
    """EPSG code of the ``geometry`` column, if there is one."""
    enumerated: Sequence[str] | None = None

    def write(self, package_dir: str, metadata: Mapping) -> dict:
        """Write the table as Parquet or GeoParquet and as CSV with hex-encoded geometry, then write and return its descriptor.

        If the table has a key, key range digests are written too, and the source is not read again after the Parquet write.
        """
        spark = self.table.sparkSession
        base_path = f"{package_dir}/{self.name}"
        sorted_df = tables.sort_for_write(self.table, self.key)
        if self.epsg:
            geoparquet.write(sorted_df, f"{base_path}.parquet", self.epsg)
        else:
            sorted_df.write.parquet(f"{base_path}.parquet")
        written_df = spark.read.schema(sorted_df.schema).parquet(f"{base_path}.parquet")

        def write_digests() -> None:
            if self.key:
                digests.compute_range_digests(written_df, self.key).write.parquet(
                    f"{package_dir}/{_DIGESTS}/{self.name}"
                )

        def write_csv(aggregate: Column) -> Row:
            """Write the CSV export and compute ``aggregate`` over its rows in the same pass."""
            export_df = (
                tables.restore_sort_order(written_df, self.key)
                if self.key
                else self.table
            )
            observation = Observation()
            export_df = export_df.observe(observation, aggregate.alias("value"))
            tables.write_csv(
                (
                    export_df.withColumn("geometry", F.hex("geometry"))
                    if self.epsg
                    else export_df
                ),
                f"{base_path}.csv",
            )
            return observation.get["value"]

        profile, _ = run_concurrently(
            spark,
            lambda: TableProfile.of(written_df, self.enumerated, write_csv),
            write_digests,
        )
        descriptor = profile.descriptor(f"{self.name}.parquet")
        descriptor["schema"]["primaryKey"] = list(self.key)
        descriptor |= {
            name: value
            for name, value in metadata.items()
            if name != "fields" and name not in descriptor
        }
        for field in descriptor["schema"]["fields"]:
            if description := metadata.get("fields", {}).get(field["name"]):
                field["description"] = description
        tables.write_json(spark, f"{base_path}.resource.json", descriptor)
        return descriptor


def publish(
    spark: SparkSession,
    path: str,
    name: str,
    version: str,
    resources: Sequence[Resource],
    metadata: Mapping | None = None,
) -> list[dict]:
    """Publish a package atomically and return its resource descriptors as written.

    ``metadata`` adds properties such as ``title``, ``description`` and ``licenses`` to the descriptor. Its ``resources``
    entry can do the same for each resource by name, where ``fields`` maps column names to descriptions.
    """
    metadata = metadata or {}
    resource_metadata = metadata.get("resources", {})
    with tables.new_version(spark, path) as package_dir:
        resource_descriptors = map_concurrently(
            spark,
            lambda resource: resource.write(
                package_dir, resource_metadata.get(resource.name, {})
            ),
            resources,
        )
        descriptor = {
            "name": name,
            **metadata,
            "version": version,
            "formats": ["parquet", "csv"],
            "resources": resource_descriptors,
        }
        tables.write_json(spark, f"{package_dir}/{DESCRIPTOR}", descriptor)
    return load_descriptor(spark, path)["resources"]


def load_descriptor(spark: SparkSession, path: str) -> dict:
    """Load the descriptor of a published package."""
    return tables.load_document(spark, f"{path}/{DESCRIPTOR}")


def compare_packages(spark: SparkSession, old_path: str, new_path: str) -> list[dict]:
    """Compare two packages, returning the ``status``, ``CHANGE_COUNTS`` and added and removed fields per ``resource``.

    A resource missing from one package is treated as empty there. Without a primary key, rows are matched on all shared columns.
    If both versions have the same key, only the key ranges whose stored digests differ are read and joined.
    """
    resources_by_package = {
        path: {
            resource["name"]: resource
            for resource in load_descriptor(spark, path)["resources"]
        }
        for path in (old_path, new_path)
    }

    def compare_resource(name: str) -> dict:
        descriptors = {
            path: resources[name]
            for path, resources in resources_by_package.items()
            if name in resources
        }
        dfs = {
            path: spark.read.parquet(f"{path}/{resource['path']}")
            for path, resource in descriptors.items()
        }
        latest_path = list(descriptors)[-1]
        old_df, new_df = (
            dfs.get(path, dfs[latest_path].limit(0)) for path in (old_path, new_path)
        )
        shared_columns = [
            column for column in old_df.columns if column in new_df.columns
        ]
        primary_keys = {
            path: resource["schema"]["primaryKey"]
            for path, resource in descriptors.items()
        }
        digest_dirs = {
            path: f"{path}/{_DIGESTS}/{name}" for path in (old_path, new_path)
        }
        range_diff = digests.RangeDiff(old_df, new_df, equal_rows=0)
        if primary_keys.get(old_path) == primary_keys.get(new_path) and all(
            files.exists(spark, folder) for folder in digest_dirs.values()
        ):
            versions = [
                digests.TableVersion(
                    f"{path}/{descriptors[path]['path']}",
                    dfs[path],
                    spark.read.parquet(digest_dirs[path]),
                )
                for path in (old_path, new_path)
            ]
            range_diff = digests.differences(*versions, primary_keys[new_path])
        counts = (
            count_changes(
                range_diff.old,
                range_diff.new,
                primary_keys[latest_path] or shared_columns,
            )
            .first()
            .asDict()
        )
        counts |= {
            side: counts[side] + range_diff.equal_rows for side in CHANGE_COUNTS[:2]
        }
        return {
            "resource": name,
            "status": (
                "changed"
                if any(counts[change_type] for change_type in CHANGE_COUNTS[2:])
                else "unchanged"
            ),
            **counts,
            "fields_added": [
                column for column in new_df.columns if column not in shared_columns
            ],
            "fields_removed": [
                column for column in old_df.columns if column not in shared_columns
            ],
        }

    return map_concurrently(
        spark,
        compare_resource,
        resources_by_package[old_path] | resources_by_package[new_path],
    )
