"""Check that reading a file in splits gives the same result as reading it whole."""

import io
import json
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hedgerow.plans.ingest import ATTRIBUTES
from hedgerow.sources import csv_files, downloads, json_splits, splits, vectors
from hedgerow.sources.csv_files import POINT_COLUMNS
from hedgerow.sources.csv_splits import read_splits
from hedgerow.sources.vectors import VectorFiles
from tests.support import assert_same_rows, make_downloads, to_tuples
from tests.test_sources import FEATURES, make_geopackage, make_shapefile

SPLIT_BYTES = 2000
MANY_FEATURES = [(f"P{i}", *FEATURES[i % 3][1:]) for i in range(90)]


@pytest.fixture
def in_folder(spark, tmp_path, monkeypatch):
    """Yield a function that writes files to a folder and reads it in small splits. Loading a larger file whole then fails."""

    def write_and_read(files, split_bytes=SPLIT_BYTES):
        for name, content in files.items():
            (path := tmp_path / "a folder 100%" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        for module in (downloads, vectors):
            monkeypatch.setattr(module, "SPLIT_BYTES", split_bytes)
        spark.conf.set("spark.sql.sources.binaryFile.maxLength", split_bytes)
        return downloads.read_folder(spark, str(tmp_path / "a folder 100%"))

    yield write_and_read
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def read_features_and_report(files_df):
    vector_files = VectorFiles.read(files_df)
    return to_tuples(vector_files.features(ATTRIBUTES)), to_tuples(
        vector_files.check(files_df, "code").drop("problem")
    )


def test_vector_file_splits_preserve_features_numbering_and_errors(spark, in_folder):
    files = {
        "big.gpkg": make_geopackage(MANY_FEATURES),
        "none.gpkg": make_geopackage([]),
    } | make_shapefile("small", FEATURES)
    for stem in ("big", "shuffled", "short", "late", "lone"):
        files |= make_shapefile(stem, MANY_FEATURES, deleted=(1, 40, 41, 89))
    index_entries = [
        files["shuffled.shx"][offset : offset + 8] for offset in range(100, 820, 8)
    ]
    files["shuffled.shx"] = files["shuffled.shx"][:100] + b"".join(
        index_entries[50:] + index_entries[49::-1]
    )
    # Deliberately corrupt these files, two of them only in their last split.
    files |= {
        "cut.gpkg": files["big.gpkg"][:-100],
        "short.dbf": files["short.dbf"][:-9],
    }
    files["late.shp"] = files["late.shp"][:-8] + struct.pack("<d", float("nan"))
    del files["lone.prj"]

    features, statuses = read_features_and_report(make_downloads(spark, files))
    assert (
        len(features) == 90 + 3 + 2 * 86
        and sum(status == "unreadable" for _, status, *_ in statuses) == 4
    )
    for files_df in (in_folder(files), make_downloads(spark, files)):
        for actual, expected in zip(
            read_features_and_report(files_df), (features, statuses)
        ):
            assert_same_rows(actual, expected)


def test_splits_are_close_to_target_size():
    parts = {
        name[2:]: content
        for name, content in make_shapefile("a", MANY_FEATURES).items()
    }
    sizes = [
        len(split_parts["shp"]) + len(split_parts["dbf"])
        for *_, split_parts in splits.plan_splits("shp", parts, SPLIT_BYTES)
    ]
    assert len(sizes) > 8 and max(sizes) < 1.3 * SPLIT_BYTES
    ranges = [
        split[:2]
        for split in splits.plan_splits(
            "gpkg", {"gpkg": make_geopackage(MANY_FEATURES * 50)}, 100_000
        )
    ]
    assert len(ranges) > 8 and [
        row_id for bounds in ranges for row_id in range(*bounds)
    ] == list(range(1, 4501))


def random_collection(seed):
    """Build a GeoJSON FeatureCollection of 40 features whose names contain JSON syntax.

    Other top-level members also hold arrays. Member order and whitespace vary with the seed.
    """
    rng = random.Random(seed)

    def make_feature(i):
        name = "".join(
            rng.choices(['"', "\\", "\\\\\\", "},{", "]", "ô", ',"features":['], k=6)
        )
        geometry = (
            {"type": "Polygon", "coordinates": [[[0, 0], [i + 1, 0], [1, 1], [0, 0]]]}
            if i % 5
            else None
        )
        properties = {"code": f"P{i}", "name": name} | (
            {"electors": i} if i > 30 else {}
        )
        return {"type": "Feature", "properties": properties, "geometry": geometry}

    members = [
        ("type", "FeatureCollection"),
        ("features", list(map(make_feature, range(40)))),
        ("bbox", [0.125] * 60),
    ]
    decoy_features = list(map(make_feature, range(4)))
    members += [
        ("crs", {"features": decoy_features, "b": 1}),
        ('old"features', decoy_features),
        ("fea tures", decoy_features),
    ]
    rng.shuffle(members)
    separators = [(",", ":"), (" , ", "  :\t ")][seed % 2]
    return json.dumps(
        dict(members),
        indent=seed % 3 or None,
        separators=separators,
        ensure_ascii=seed < 2,
    ).encode()


@pytest.mark.parametrize("split_bytes", [11, 600])
def test_geojson_splits_preserve_features_numbering_and_errors(
    spark, in_folder, split_bytes
):
    files = {f"{seed}.geojson": random_collection(seed) for seed in range(5)}
    valid_json = files["0.geojson"]
    prefix = b'{"type":"FeatureCollection","features":['
    files |= {
        "marked.geojson": b"\xef\xbb\xbf" + valid_json,
        "none.geojson": prefix + b" " * 2000 + b"]}",
    }
    # Each of these files is deliberately corrupted in one place.
    corrupt_files = {
        "cut.geojson": valid_json[:-1],
        "twice.geojson": valid_json + valid_json,
        "type.geojson": valid_json.replace(b"FeatureCollection", b"Topology"),
        "late.geojson": valid_json.replace(b"[40,0]", b"[40]"),
        "bytes.geojson": valid_json.replace(b"P39", b"P\xff"),
        "comma.geojson": prefix
        + b"{}," * 600
        + b" " * 700
        + b","
        + b" " * 700
        + b",{}]}",
    }
    features, statuses = read_features_and_report(
        make_downloads(spark, files | corrupt_files)
    )
    assert len(features) == 6 * 40 and {
        path for path, status, *_ in statuses if status == "unreadable"
    } == set(corrupt_files)
    files_df = in_folder(files | corrupt_files, split_bytes)
    for actual, expected in zip(
        read_features_and_report(files_df), (features, statuses)
    ):
        assert_same_rows(actual, expected)

    split_rows = sorted(
        to_tuples(
            json_splits.split_large_files(
                files_df.where("file_path = '0.geojson'"), "features"
            )
        )
    )
    split_features = [json.loads(content)["features"] for *_, content in split_rows]
    assert (
        sum(split_features, []) == json.loads(valid_json)["features"]
        and max(map(len, split_features)) <= 1 + split_bytes // 100
    )


def make_geoparquet(count, **column_metadata):
    """Return the bytes of a GeoParquet file containing `count` triangles, with seven rows per row group."""
    geometries = [
        struct.pack("<BIII8d", 1, 3, 1, 4, 0, 0, i + 1, 0, 1, 1, 0, 0)
        for i in range(count)
    ]
    codes = pa.array([f"P{i}" for i in range(count)], pa.string())
    table = pa.table({"code": codes, "outline": pa.array(geometries, pa.binary())})
    geo = {
        "primary_column": "outline",
        "columns": {"outline": {"encoding": "WKB", **column_metadata}},
        "note": " " * 3000,
    }
    pq.write_table(
        table.replace_schema_metadata({"geo": json.dumps(geo)}),
        buffer := io.BytesIO(),
        row_group_size=7,
    )
    return buffer.getvalue()


def test_geoparquet_is_split_at_row_group_boundaries(spark, in_folder):
    large_file = make_geoparquet(90, crs={"id": {"authority": "EPSG", "code": 27700}})
    files = {
        "big.parquet": large_file,
        "degrees.parquet": make_geoparquet(30),
        "none.parquet": make_geoparquet(0),
    }
    # Deliberately corrupt these files, one of them only in its last row group.
    page_offset = (
        pq.read_metadata(io.BytesIO(large_file))
        .row_group(12)
        .column(1)
        .data_page_offset
    )
    files |= {
        "cut.parquet": large_file[:-9],
        "late.parquet": large_file[:page_offset]
        + b"\xff" * 9
        + large_file[page_offset + 9 :],
    }
    features, statuses = read_features_and_report(make_downloads(spark, files))
    assert (
        len(features) == 120
        and sum(status == "unreadable" for _, status, *_ in statuses) == 2
    )
    for files_df in (in_folder(files), make_downloads(spark, files)):
        for actual, expected in zip(
            read_features_and_report(files_df), (features, statuses)
        ):
            assert_same_rows(actual, expected)
    assert (
        len(list(splits.plan_splits("parquet", {"parquet": large_file}, SPLIT_BYTES)))
        > 4
    )


def test_file_system_error_is_not_treated_as_a_corrupt_file(monkeypatch):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    monkeypatch.setattr(
        downloads, "open_part", lambda location: FailingStream(make_geoparquet(9))
    )
    with pytest.raises(RuntimeError, match="file system"):
        splits.parse("parquet", {"parquet": "file:/a.parquet"}, 0, 7)


def random_csv(seed):
    """Generate CSV text with quoted line breaks and commas, escaped quotes, and stray quotes in unquoted fields."""
    rng = random.Random(seed)
    fields = [
        "P1",
        "",
        "Môr",
        '5" disk',
        '"a,b"',
        '"two\nlines"',
        '""',
        '"say ""\n"""',
        '"\r\n,\n"',
    ]
    fields.append('"' + "long\n" * 40 + '"')
    records = [
        ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(60)
    ]
    header = rng.choice(['\ufeff"pop","a\nb",code\n', "name,code,pop\n"])
    return header + "".join(records) + rng.choice(["", 'x,"open'])


@pytest.mark.parametrize("split_bytes", [7, 150])
def test_csv_splits_preserve_quoted_line_breaks(spark, in_folder, split_bytes):
    files = {f"population/{seed}.csv": random_csv(seed) for seed in range(8)}
    columns = ["code", "name", "pop"]
    expected = to_tuples(
        csv_files.read_with_headers(make_downloads(spark, files), columns)
    )
    files_df = in_folder(files, split_bytes)
    assert_same_rows(csv_files.read_with_headers(files_df, columns), expected)
    num_splits, max_split_size = (
        read_splits(files_df, with_header=True)
        .selectExpr("count(*)", "max(length(file_bytes))")
        .first()
    )
    assert (
        len(expected) >= 480 and num_splits > 100 and max_split_size < split_bytes + 650
    )


def test_point_file_splits_preserve_record_numbers(spark, in_folder):
    lines = [
        f'"P{n}",10,{n},{n % 7 or "x"},,,,,,' if n % 11 else '\ufeff"odd' * (n % 2)
        for n in range(200)
    ]
    header = ",".join(POINT_COLUMNS) + "\nmore,names" * 20
    files = {"points/a/header.csv": header, "points/a/csv/1.csv": "\n".join(lines)}
    expected = to_tuples(
        csv_files.read_point_lines(make_downloads(spark, files), "points")
    )
    assert_same_rows(
        csv_files.read_point_lines(in_folder(files, 100), "points"), expected
    )
    assert all(
        postcode == f"P{record_number - 1}"
        for _, record_number, postcode, *_, error in expected
        if not error
    )
