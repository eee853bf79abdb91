"""Input tables for the jobs, each stored as a Parquet file or folder in a shared data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedgerow.functions.numbers import parse_count
from hedgerow.functions.systems import EPSG_WGS84, EPSG_BRITISH_GRID
from hedgerow.operators.harmonise import PublisherConfig
from hedgerow.operators.layers import Layers
from hedgerow.session import map_concurrently
from hedgerow.sources.csv_files import POINT_COLUMNS
from hedgerow.sources.downloads import read_folder
from hedgerow.storage import files

# The layers of the ``boundaries`` table.
SMALL_AREAS = "LSOA11"
DISTRICTS = "LAD23"
OLD_SEATS = "PARL10"
NEW_SEATS = "PARL25"
DATA_ZONES = "DZ21"

# Tables with a fixed schema. Boundary tables come from external sources, so their schemas are inferred and then validated.
SCHEMAS = {
    "postcode_points": ", ".join(
        f"{name} {dtype}" for name, dtype in POINT_COLUMNS.items()
    ),
    "postcode_changes": """change_id bigint, postcode string, change_type string, eastings bigint, northings bigint,
                           effective_at timestamp_ntz, received_at timestamp_ntz""",
    "seat_lookups": "entry_id bigint, list_name string, seat_name string, entry_value string",
    "small_area_population": "lsoa string, pop string",
    "area_statistics": """area_code string, layer string, metric string, metric_kind string, stat_year int,
                          amount double""",
    "pasted_postcodes": """line_id bigint, list_id bigint, line_no int, raw_text string, output_type string,
                           pasted_at timestamp_ntz, received_at timestamp_ntz""",
    "source_files": "file_path string, file_bytes binary",
}

PUBLISHERS = {
    "review_england": PublisherConfig(
        "England",
        EPSG_BRITISH_GRID,
        name="constituen",
        electorate="electorate",
        region="region",
        seat_type="designatio",
        tidy_type="lower(replace({}, ' Constituency', ''))",
    ),
    "review_scotland": PublisherConfig(
        "Scotland",
        EPSG_BRITISH_GRID,
        name="name",
        electorate="electors",
        seat_type="designatio",
        tidy_type="replace(lower({}), 'burgh', 'borough')",
    ),
    "review_wales": PublisherConfig(
        "Wales",
        EPSG_WGS84,
        name="official_n",
        electorate="electors",
        welsh_name="alternativ",
        misspells_names=True,
    ),
    "review_ni": PublisherConfig(
        "Northern Ireland", EPSG_WGS84, name="constituen", electorate="electorate"
    ),
}


class InputTables:
    """Lazily loads the input tables in a data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def layers(self, *names: str) -> Layers:
        """Return the named boundary layers, or all layers if no names are given."""
        layers = Layers.declare(
            self.table("boundaries"), "area_code", F.col("layer"), EPSG_BRITISH_GRID
        )
        return layers.only(*names) if names else layers

    def points(self, *extra_exprs: str) -> DataFrame:
        """Return postcodes, their coordinates and any extra SQL expressions, without deduplicating."""
        return self.table("postcode_points").selectExpr(
            "postcode", "eastings", "northings", *extra_exprs
        )

    def population(self) -> DataFrame:
        """Return each small area's ``area_code`` and ``pop``, which is null if the value is not a valid count."""
        return (
            self.table("small_area_population")
            .select("lsoa", parse_count("pop"))
            .toDF("area_code", "pop")
        )

    def statistic(self, layer: str, metric: str, year: int) -> DataFrame:
        """Return the distinct ``area_code`` and ``amount`` pairs for a layer, metric and year."""
        condition = (
            (F.col("layer") == layer)
            & (F.col("metric") == metric)
            & (F.col("stat_year") == year)
        )
        return (
            self.table("area_statistics")
            .where(condition)
            .select("area_code", "amount")
            .distinct()
        )

    def deliveries(self) -> dict[PublisherConfig, DataFrame]:
        """Return each publisher's table of seats, keyed by its config."""
        return dict(
            zip(
                PUBLISHERS.values(),
                map_concurrently(self.spark, self.table, PUBLISHERS),
            )
        )

    def downloads(self, folder: str) -> DataFrame:
        """Return the downloaded files under a folder, from the ``source_files`` directory if it exists or else that table."""
        source_dir = f"{self.folder}/source_files"
        files_df = (
            read_folder(self.spark, source_dir)
            if files.exists(self.spark, source_dir)
            else self.table("source_files")
        )
        return files_df.where(F.col("file_path").startswith(f"{folder}/"))
