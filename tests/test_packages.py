"""Tests for data package descriptors and digest-based release comparison."""

import random

import pandas as pd
import pytest

from hedgerow.operators.quality import CHANGE_COUNTS, TableProfile
from hedgerow.session import create_local_dataframe, setting
from hedgerow.sources import packages
from hedgerow.sources.packages import Resource
from tests.support import list_output_files

SCHEMA = "code string, part int, a string, b string"


def test_descriptors_include_titles_licences_and_field_descriptions(spark, out):
    licences = [{"name": "CC-BY-4.0"}]
    resource_metadata = {
        "title": "Numbers",
        "row_count": 0,
        "fields": {"id": "Counts up."},
    }
    package_metadata = {
        "title": "A package",
        "licenses": licences,
        "resources": {"first": resource_metadata},
    }
    resources = [Resource(name, spark.range(3)) for name in ("first", "second")]
    packages.publish(spark, out, "demo", "1.0.0", resources, package_metadata)
    descriptor = packages.load_descriptor(spark, out)
    first, second = descriptor["resources"]
    assert (descriptor["title"], descriptor["licenses"]) == ("A package", licences)
    assert (first["title"], first["row_count"]) == ("Numbers", 3)
    assert first["schema"]["fields"][0]["description"] == "Counts up."
    assert "title" not in second and "description" not in second["schema"]["fields"][0]


@pytest.mark.parametrize("size", [0, 3000])
def test_publish_sorts_resource_once_and_writes_sorted_csv_files(spark, out, size):
    column_exprs = (
        "IF(id % 9 = 0, NULL, id % 1000) AS code",
        "repeat(nullif(id % 3, 0), 70) AS a",
        "float(id + 0.1) AS b",
    )
    df = spark.range(0, size, 1, 3).selectExpr(
        *column_exprs, "date'2020-02-29' AS day", "string(NULL) AS nothing"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    resource = Resource("rows", df.mapInArrow(count_rows, df.schema), ["code"])
    coalescing_disabled = setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    with coalescing_disabled, setting(spark, "spark.sql.files.maxRecordsPerFile", 150):
        (descriptor,) = packages.publish(spark, out, "demo", "1.0.0", [resource])
    # A global sort samples its input first, so each row is read twice.
    assert rows_read.value == 2 * size

    expected = TableProfile.of(df).descriptor("rows.parquet")
    expected["schema"]["primaryKey"] = ["code"]
    assert descriptor == expected
    part_files = list_output_files(f"{out}/rows.csv", "*.csv")
    codes = [
        code
        for file in part_files
        for code in pd.read_csv(file, dtype={"code": float}).code.fillna(1000)
    ]
    assert (
        len(codes) == size and codes == sorted(codes) and len(part_files) > size / 150
    )


def test_compare_packages_reads_only_files_in_changed_key_ranges(spark, out):
    rng = random.Random(0)
    old = {
        (f"A{n:04}", part): tuple(rng.choices(["x", None], k=2))
        for n in range(2000)
        for part in (1, None)
    }
    old |= {
        (None, 1): ("x", "x"),
        ("A0100", 1): ("x", None),
        ("A0300", 1): ("p", "q"),
        ("A0301", 1): ("q", "p"),
    }
    new = {
        key: values
        for key, values in old.items()
        if key != ("A0500", 1) and not str(key[0]).startswith("A07")
    }
    new |= {
        ("A0100", 1): (None, "x"),
        ("A0300", 1): ("q", "p"),
        ("A0301", 1): ("p", "q"),
        ("B0000", 1): (None, None),
    }

    with setting(spark, "spark.sql.files.maxRecordsPerFile", 150):
        for version, rows, extra_columns in (
            ("old", old, []),
            ("new", new, ["1 AS added"]),
        ):
            df = create_local_dataframe(
                spark, [(*key, *values) for key, values in rows.items()], SCHEMA
            ).selectExpr("*", *extra_columns)
            packages.publish(
                spark,
                f"{out}/{version}",
                "demo",
                version,
                [Resource("rows", df, ["code", "part"])],
            )
    for version in ("old", "new"):
        # Leave the first file intact because the schema is read from it.
        unneeded_files = list_output_files(f"{out}/{version}/rows.parquet")[1:]
        unneeded_files = [
            file
            for file in unneeded_files
            if not pd.read_parquet(file).code.str.match("A0[1357]|B").any()
        ]
        assert len(unneeded_files) > 15
        for file in unneeded_files:
            file.write_bytes(b"spoiled")

    (diff,) = packages.compare_packages(spark, f"{out}/old", f"{out}/new")
    assert [diff[name] for name in CHANGE_COUNTS] == [len(old), len(new), 1, 201, 3]
    assert diff["fields_added"] == ["added"]
    (self_diff,) = packages.compare_packages(spark, f"{out}/new", f"{out}/new")
    assert [self_diff[name] for name in ("status", *CHANGE_COUNTS)] == [
        "unchanged",
        len(new),
        len(new),
        0,
        0,
        0,
    ]
