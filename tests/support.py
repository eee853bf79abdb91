"""Helpers for building small test inputs and comparing results."""

import inspect
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedgerow.operators.layers import Layers
from hedgerow.plans import sql
from hedgerow.session import create_local_dataframe
from tests import brute


class ReferenceDataset:
    """A folder of input tables, with expected results computed from the SQL definitions in DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self.database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def shapes(self, layer=None):
        rows = self.rows("boundaries")
        return {
            row["area_code"]: brute.from_wkb(row["geometry"])
            for row in rows
            if layer in (None, row["layer"])
        }

    def defined(self, name):
        for step, query in sql.load_definitions(name).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {query}")
        return pa.table(self.database.table(name))

    def copy_with(self, folder, **replacements):
        """Recreate the dataset in ``folder``, replacing the rows of the given tables and symlinking the rest."""
        folder.mkdir(exist_ok=True)
        for path in Path(self.folder).glob("*.parquet"):
            if path.stem in replacements:
                pq.write_table(
                    pa.Table.from_pylist(replacements[path.stem], pq.read_schema(path)),
                    folder / path.name,
                )
            else:
                (folder / path.name).symlink_to(path)
        return ReferenceDataset(folder)


def run(job, spark, dataset, out_dir):
    """Run a job on the dataset, passing ``out_dir`` if the job writes output."""
    writes_output = "out_dir" in inspect.signature(job).parameters
    return (
        job(spark, dataset.folder, out_dir)
        if writes_output
        else job(spark, dataset.folder)
    )


def make_layers(spark, **layers):
    """Build ``Layers`` from dicts that map area codes to shapes, alternating the WKB byte order."""
    areas = [
        (layer, code, shape)
        for layer, shapes in layers.items()
        for code, shape in shapes.items()
    ]
    rows = [
        (layer, code, brute.to_wkb(shape, "<>"[i % 2]))
        for i, (layer, code, shape) in enumerate(areas)
    ]
    df = create_local_dataframe(
        spark, rows, "layer string, area_code string, geometry binary"
    )
    return Layers.declare(df, "area_code", F.col("layer"))


def make_downloads(spark, files):
    """Build a DataFrame of files from a dict that maps paths to text or bytes."""
    rows = [
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in files.items()
    ]
    return create_local_dataframe(spark, rows, "file_path string, file_bytes binary")


def to_tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance=1e-6):
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""

    def sort_key(row):
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            round(value, 3) for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance * 1e-6, abs_tol=tolerance)
        return a == b

    actual, expected = sorted(to_tuples(actual), key=sort_key), sorted(
        to_tuples(expected), key=sort_key
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches[:3], f"{len(mismatches)} rows differ: {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_output_files(path, pattern="*.parquet"):
    """List the files of a published table in row order."""
    return sorted(Path(path).glob(pattern))


def read_output_rows(path):
    return [
        row
        for file in list_output_files(path)
        for row in to_tuples(pq.read_table(file))
    ]
