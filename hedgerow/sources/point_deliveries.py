"""Read deliveries of point records. Each delivery is a ``NAME.parquet`` table with its CRS in ``NAME.prj``."""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions import systems
from hedgerow.functions.projection import transform_points
from hedgerow.operators.layers import require_columns
from hedgerow.session import create_local_dataframe
from hedgerow.storage import files

# Upper bound, in metres, on the distance from a grid's origin to any point on Earth.
_MAX_COORDINATE = 10**8


class PointDeliveries(NamedTuple):
    records: DataFrame
    problems: DataFrame
    """One row per skipped ``delivery``, with the reason in ``problem``."""


def read(
    spark: SparkSession,
    folder: str,
    output_columns: tuple[str, str],
    target_epsg: int = systems.EPSG_BRITISH_GRID,
) -> PointDeliveries:
    """Read all records in a folder with their declared ``epsg``, reprojecting ``x`` and ``y`` to whole metres in the target CRS.

    ``epsg`` is null for a CRS that is fully defined but has no known code. Coordinates that are missing
    or out of range for the target CRS yield nulls. Deliveries that share a CRS are read in one scan.
    """
    file_names = set(files.list_names(spark, folder))
    deliveries_by_crs = defaultdict(dict)
    problems = []
    for stem in sorted(
        name.removesuffix(".parquet")
        for name in file_names
        if name.endswith(".parquet")
    ):
        declared_crs = (
            files.read_bytes(spark, f"{folder}/{stem}.prj")
            if f"{stem}.prj" in file_names
            else b"(there is no .prj)"
        )
        declared_crs = declared_crs.decode("utf-8-sig", errors="replace").strip()
        try:
            deliveries_by_crs[systems.resolve(declared_crs)][
                f"{folder}/{stem}.parquet"
            ] = declared_crs
        except systems.UnsupportedCRSError as error:
            problems.append((stem, str(error)))
    if not deliveries_by_crs:
        raise ValueError(
            f"{folder} has no delivery in a known coordinate system: {problems[:5]}"
        )

    def read_and_reproject(crs_by_path: dict[str, str]) -> DataFrame:
        records_df = spark.read.parquet(*crs_by_path, mergeSchema=True)
        declared_crs = min(crs_by_path.values())
        require_columns(records_df, "xy", min(crs_by_path))
        records_df = records_df.withColumn(
            "epsg", F.lit(systems.identify(declared_crs)).cast("int")
        )
        return transform_points(
            records_df, ("x", "y"), ("_x", "_y"), declared_crs, target_epsg
        )

    records_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_and_reproject, deliveries_by_crs.values()),
    )
    rounded_coords = (
        F.expr(f"IF(abs(_x) + abs(_y) < {_MAX_COORDINATE}, bigint(rint({axis})), NULL)")
        for axis in ("_x", "_y")
    )
    records_df = records_df.withColumns(dict(zip(output_columns, rounded_coords))).drop(
        "_x", "_y"
    )
    return PointDeliveries(
        records_df,
        create_local_dataframe(spark, problems, "delivery string, problem string"),
    )
