"""Test the source readers against hand-built and downloaded files."""

import csv
import io
import json
import re
import sqlite3
import struct
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from hedgerow.functions.projection import transform_arrays
from hedgerow.functions.systems import (
    EPSG_WGS84,
    EPSG_BRITISH_GRID,
    EPSG_IRISH_GRID,
    identify,
)
from hedgerow.plans import ingest
from hedgerow.plans.ingest import ATTRIBUTES
from hedgerow.session import create_local_dataframe
from hedgerow.sources import csv_files, downloads, geoparquet, vectors
from hedgerow.sources.csv_files import POINT_COLUMNS
from hedgerow.sources.inputs import SCHEMAS
from hedgerow.sources.vectors import VectorFiles
from tests import brute
from tests.brute import box
from tests.geodesy import BAVARIAN_GRID, IRISH, grid_to_wkt, grid_to_degrees
from tests.support import (
    assert_same_rows,
    make_downloads,
    to_tuples,
    list_output_files,
    read_output_rows,
)

# Exterior rings are clockwise and holes anticlockwise, as the shapefile format requires.
ISLANDS = [[box(0, 0, 9, 9)[::-1], box(1, 1, 2, 2)], [box(20, 0, 21.5, 1)[::-1]]]
FEATURES = [
    ("P1", 'Môr "Old"', 7.0, ISLANDS),
    ("P2", None, None, None),
    ("P3", "Plain", 0, ISLANDS[1:]),
]
GRID_WKT = (
    'PROJCS["Grid",GEOGCS["Old",DATUM["Old",SPHEROID["Airy",6377563.396,299.3249646]],PRIMEM["Greenwich",0],'
    'UNIT["Degree",0.0174532925199433]],PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",400000.0],'
    'PARAMETER["False_Northing",-100000.0],PARAMETER["Central_Meridian",-2.0],PARAMETER["Scale_Factor",0.9996012717],'
    'PARAMETER["Latitude_Of_Origin",49.0],UNIT["Meter",1.0]]'
)


def make_geopackage(
    features, id_column="code", epsg=EPSG_BRITISH_GRID, definition="undefined"
):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"""
            CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization, organization_coordsys_id, definition);
            INSERT INTO gpkg_spatial_ref_sys VALUES (1, 'epsg', {epsg}, '{definition}');
            CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id);
            INSERT INTO gpkg_geometry_columns VALUES ('odd "name"', 'shape', 1);
            CREATE TABLE [odd "name"] (SHAPE, {id_column}, name, electors, number INTEGER PRIMARY KEY);
        """)
        for index, (*values, shape) in enumerate(features):
            header = b"GP\0\x03" + bytes(36) if index else b"GP\0\x01" + bytes(4)
            blob = shape and header + brute.to_wkb(shape, ">")
            connection.execute(
                'INSERT INTO [odd "name"] VALUES (?, ?, ?, ?, NULL)', [blob, *values]
            )
        connection.commit()
        return connection.serialize()


def make_shapefile(stem, features, deleted=()):
    def encode_polygon_record(shape):
        rings = sum(shape, [])
        points = brute.vertices(shape)
        ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
        struct_format = f"<i32xii{len(rings)}i{2 * len(points)}d"
        return struct.pack(
            struct_format, 5, len(rings), len(points), *ring_offsets, *sum(points, ())
        )

    def with_header(body):
        return (
            struct.pack(">i20xi", 9994, 50 + len(body) // 2)
            + struct.pack("<ii64x", 1000, 5)
            + body
        )

    shp = shx = dbf_records = b""
    for record_number, (code, name, electors, shape) in enumerate(features, 1):
        content = encode_polygon_record(shape) if shape else bytes(4)
        shx += struct.pack(">ii", 50 + len(shp) // 2, len(content) // 2)
        shp += struct.pack(">ii", record_number, len(content) // 2) + content
        field_values = (
            "" if value is None else str(value) for value in (code, name, electors)
        )
        dbf_records += (b"*" if record_number in deleted else b" ") + b"".join(
            text.encode().center(20) for text in field_values
        )
    field_descriptors = b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"C", 20) for name in ATTRIBUTES
    )
    dbf = (
        struct.pack("<4xIHH20x", len(features), 33 + len(field_descriptors), 61)
        + field_descriptors
        + b"\r"
        + dbf_records
    )
    parts = {
        "shp": with_header(shp),
        "shx": with_header(shx),
        "dbf": dbf,
        "prj": GRID_WKT.encode(),
    }
    return {f"{stem}.{suffix}": content for suffix, content in parts.items()}


def geojson(features):
    def make_feature(*values, shape):
        geometry_type, coordinates = (
            ("Polygon", shape[0])
            if shape and len(shape) == 1
            else ("MultiPolygon", shape)
        )
        geometry = shape and {"coordinates": coordinates, "type": geometry_type}
        return {
            "type": "Feature",
            "properties": dict(zip(ATTRIBUTES, values)),
            "geometry": geometry,
        }

    geojson_features = [
        make_feature(*values, shape=shape) for *values, shape in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": geojson_features}, indent=1
    )


def parquet(features, **column_metadata):
    rows = [
        dict(zip(ATTRIBUTES, values), geom=brute.to_wkb(shape, ">"))
        for *values, shape in features
    ]
    metadata = {
        "geo": json.dumps(
            {"primary_column": "geom", "columns": {"geom": column_metadata}}
        )
    }
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows).replace_schema_metadata(metadata), buffer)
    return buffer.getvalue()


def test_all_vector_formats_return_same_features(spark):
    files = {
        "a.gpkg": make_geopackage(FEATURES),
        "a.geojson": "\ufeff" + geojson(FEATURES),
        "a.parquet": parquet(FEATURES),
    }
    files |= make_shapefile("a", FEATURES * 2, deleted=(4, 5))
    features_df = VectorFiles.read(make_downloads(spark, files)).features(ATTRIBUTES)
    epsg_by_path = {
        "a.gpkg": EPSG_BRITISH_GRID,
        "a.shp": EPSG_BRITISH_GRID,
        "a.geojson": EPSG_WGS84,
        "a.parquet": EPSG_WGS84,
    }
    numbered_features = [
        (path, number, feature)
        for path in epsg_by_path
        for number, feature in enumerate(FEATURES, 1)
    ]
    expected = [
        (path, n, *f[:3], epsg_by_path[path], f[3])
        for path, n, f in [*numbered_features, ("a.shp", 6, FEATURES[2])]
    ]
    assert_same_rows(
        [
            (*row[:-1], row[-1] and brute.from_wkb(row[-1]))
            for row in to_tuples(features_df)
        ],
        expected,
    )


def test_invalid_files_are_reported_with_reason(spark):
    # The files are intentionally malformed.
    geojson_text = geojson(FEATURES)
    shapefiles = {
        suffix: make_shapefile(f"cut_{suffix}", FEATURES)
        for suffix in ("shp", "shx", "dbf")
    }
    unreadable_files = {
        "cut.gpkg": make_geopackage(FEATURES)[:-100],
        "text.gpkg": b"no database, whatever its name says",
        "cut.parquet": parquet(FEATURES)[:-1],
        "blank.parquet": b"",
        "cut.geojson": geojson_text[:-1],
        "other.geojson": '{"type": "Feature"}',
        "line.geojson": geojson_text.replace('"Polygon"', '"LineString"'),
        "flat.geojson": geojson_text.replace('"Polygon"', '"MultiPolygon"'),
        "gap.geojson": geojson_text.replace("21.5", "null"),
        "alone.shp": make_shapefile("alone", FEATURES)["alone.shp"],
    }
    for suffix, parts in shapefiles.items():
        unreadable_files |= parts | {
            f"cut_{suffix}.{suffix}": parts[f"cut_{suffix}.{suffix}"][:-8]
        }
    other_cases = {
        "sketch.kml": ("<kml/>", "bad_suffix", None, None),
        "loud.GPKG": (make_geopackage(FEATURES), "bad_suffix", None, None),
        "none.geojson": (geojson([]), "empty", 0, EPSG_WGS84),
        "none.gpkg": (make_geopackage([], "ref"), "empty", 0, EPSG_BRITISH_GRID),
        "ref.gpkg": (
            make_geopackage(FEATURES, "ref"),
            "no_id_column",
            3,
            EPSG_BRITISH_GRID,
        ),
        "twice.geojson": (geojson(FEATURES * 2), "bad_ids", 6, EPSG_WGS84),
        "null.geojson": (geojson([(None, None, None, None)]), "bad_ids", 1, EPSG_WGS84),
        "good.parquet": (
            parquet(FEATURES, crs={"id": {"code": EPSG_BRITISH_GRID}}),
            "ok",
            3,
            EPSG_BRITISH_GRID,
        ),
    }
    downloads_df = make_downloads(
        spark,
        unreadable_files
        | {path: case[0] for path, case in other_cases.items()}
        | {"orphan.dbf": b""},
    )
    report = VectorFiles.read(downloads_df).check(downloads_df, "code").collect()
    expected = [
        (path, "unreadable", None, None)
        for path in unreadable_files
        if path[-3:] not in ("shx", "dbf", "prj")
    ]
    assert_same_rows(
        [row[:4] for row in report],
        expected + [(path, *case[1:]) for path, case in other_cases.items()],
    )
    assert all(bool(row.problem) == (row.status == "unreadable") for row in report)
    assert [row.columns for row in report if row.status == "no_id_column"] == [
        ["ref", "name", "electors"]
    ]


def test_source_file_takes_precedence_over_parquet_copy_even_if_corrupt(spark):
    parquet_copies = {
        f"layers/{stem}.parquet": parquet(FEATURES)
        for stem in ("both", "broken", "copy")
    }
    sources = {
        "both.gpkg": make_geopackage(FEATURES[:1]),
        "both.geojson": geojson(FEATURES),
        "broken.geojson": "{",
    }
    sources |= {"sketch.kml": "", "foreign.gpkg": make_geopackage(FEATURES, epsg=3035)}
    downloads_df = make_downloads(
        spark,
        parquet_copies
        | {f"layers/{name}": content for name, content in sources.items()},
    )
    vector_files = VectorFiles.read(vectors.select_preferred_files(downloads_df))
    counts_df = (
        vector_files.converted(ATTRIBUTES, EPSG_WGS84).groupBy("file_path").count()
    )
    assert_same_rows(counts_df, [("layers/both.gpkg", 1), ("layers/copy.parquet", 3)])
    assert sorted(
        row.dataset for row in vector_files.skipped_datasets(downloads_df).collect()
    ) == ["broken", "foreign", "sketch"]


def test_geoparquet_save_compresses_records_crs_and_overwrites(spark, tmp_path):
    path = str(tmp_path / "a layer 100%")
    rows = [
        (f"set {index % 3}/x", brute.to_wkb(ISLANDS) if index else None)
        for index in range(9)
    ]
    layer_df = create_local_dataframe(spark, rows, "dataset string, geometry binary")
    assert geoparquet.save(layer_df.limit(0), path, EPSG_WGS84).isEmpty()
    assert_same_rows(
        geoparquet.save(layer_df, path, EPSG_BRITISH_GRID, file_per="dataset"),
        [(*row, EPSG_BRITISH_GRID) for row in rows],
    )
    footers = [pq.read_metadata(file) for file in list_output_files(path)]
    assert [geoparquet.primary_geometry(footer) for footer in footers] == [
        ("geometry", EPSG_BRITISH_GRID)
    ] * 3
    assert {footer.row_group(0).column(1).compression for footer in footers} == {"GZIP"}


def test_failed_task_attempt_leaves_no_partial_file(spark, out):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")

    layer_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "binary(NULL) AS geometry"
    )
    saved_df = geoparquet.save(
        layer_df.mapInArrow(fail_first_attempt, layer_df.schema), out, EPSG_BRITISH_GRID
    )
    assert saved_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        50_000,
        50_000,
    )
    assert len(list_output_files(out)) == 2


def test_csv_fields_can_contain_commas_quotes_and_newlines(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_BLOCK", 2)
    long_value = 'x,"\n' * 20_000
    files = {
        "a": '\ufeff"pop",code,name\r\n"1,234",P1,"A, ""B""\r\nC"\r\n,"", x"y \r\n\r\nn/a,P2',
        "b": 'name,pop,code\n"' + long_value.replace('"', '""') + '",1,P3\n',
        "header only": "code,name,pop",
        "nothing": "",
    }
    expected = [
        ("a", "P1", 'A, "B"\r\nC', "1,234"),
        ("a", None, ' x"y ', None),
        ("a", "P2", None, "n/a"),
    ]
    result_df = csv_files.read_with_headers(
        make_downloads(spark, files), ["code", "name", "pop"]
    )
    assert_same_rows(result_df, [*expected, ("b", "P3", long_value, "1")])


def test_malformed_point_lines_keep_raw_text_and_report_reason(spark):
    # Synthetic lines, most of them intentionally malformed.
    errors_by_line = {
        'w,d,c,h,r,"n,1","-7",+8,10,"A1 1AA"': None,
        ',,,,,"",,"",,': None,
        "w,d,c,h,r,n,7,8,10": "9 fields instead of 10",
        "w,d,c,h,r,n,7,8,10,p,": "11 fields instead of 10",
        "w,d,c,h,r,n,7,8.0,10,p": "eastings is no whole number",
        "w,d,c,h,r,n, 7,8,10,p": "northings is no whole number",
        "w,d,c,h,r,n,7,8,99999999999,p": "positional_quality_indicator is no whole number",
    }
    files = {
        "points/a/header.csv": ",".join(
            name.title() for name in reversed(POINT_COLUMNS)
        )
        + "\r\nissue,4",
        "points/a/csv/1.csv": "\r\n\n".join(errors_by_line),
        "points/a/csv/notes.txt": "ignored",
        "points/b/csv/1.csv": "headless",
    }
    rows = csv_files.read_point_lines(make_downloads(spark, files), "points").collect()
    expected_errors = {
        line: error for line, error in errors_by_line.items() if error
    } | {"headless": "no header file"}
    assert {row.record: row.problem for row in rows if row.problem} == expected_errors
    expected_valid = [
        ("A1 1AA", 10, 8, -7, "n,1", "r", "h", "c", "d", "w"),
        (None,) * 10,
    ]
    assert_same_rows([row[2:12] for row in rows if not row.problem], expected_valid)


def test_write_point_files_overwrites_only_its_own_output(spark, tmp_path):
    folder = tmp_path / "points" / "a"
    (folder / "csv").mkdir(parents=True)
    (folder / "header.csv").write_text(",".join(POINT_COLUMNS))
    (folder / "csv" / "other.csv").write_text("kept,10,1,2,,,,,,\n")
    for postcodes in (["first", "second", "third"], ["fourth"]):
        points_df = create_local_dataframe(
            spark,
            [(postcode, 10, 1, 2, *[""] * 6) for postcode in postcodes],
            SCHEMAS["postcode_points"],
        )
        csv_files.write_point_files(points_df, str(folder / "csv"), "proxy")
        result_df = csv_files.read_point_lines(
            downloads.read_folder(spark, str(tmp_path)), "points"
        )
        assert_same_rows(
            result_df.select("postcode", "problem"),
            [(postcode, None) for postcode in ["kept", *postcodes]],
        )


def test_jobs_read_downloads_from_plain_directory(spark, tmp_path, out):
    (tmp_path / "source_files" / "layers").mkdir(parents=True)
    (tmp_path / "source_files" / "layers" / "my parishes.gpkg").write_bytes(
        make_geopackage(FEATURES)
    )
    assert to_tuples(ingest.check_layer_files(spark, str(tmp_path), out)) == [
        ("layers/my parishes.gpkg", "ok", 3, EPSG_BRITISH_GRID)
    ]


def summary(shape):
    return (
        len(shape),
        len(sum(shape, [])) - len(shape),
        len(brute.vertices(shape)),
        *brute.bounding_box(shape),
    )


def texts(data, pattern):
    files = (row.values() for row in data.rows("source_files"))
    return {
        path: content.decode("utf-8-sig")
        for path, content in files
        if re.fullmatch(pattern, path)
    }


def test_population_reader_matches_stdlib_csv(spark, data, out):
    expected = []
    for path, text in texts(data, r"population/.*\.csv").items():
        for row in csv.DictReader(io.StringIO(text, newline="")):
            digits = row["pop"].replace(",", "").strip(" ")
            expected.append(
                (
                    path,
                    row["code"] or None,
                    row["name"] or None,
                    int(digits) if digits.isdigit() else None,
                )
            )
    assert_same_rows(ingest.read_population_csv(spark, data.folder, out), expected)


def test_point_reader_matches_stdlib_csv(spark, data, out):
    headers = texts(data, r"points/.*/header\.csv")
    valid_rows = []
    invalid_count = 0
    for path, text in texts(data, r"points/.*/csv/.*\.csv").items():
        column_names = (
            headers[str(Path(path).parent.with_name("header.csv"))]
            .splitlines()[0]
            .lower()
            .split(",")
        )
        for fields in filter(None, csv.reader(text.splitlines())):
            try:
                row = {
                    name: field or None
                    for name, field in zip(column_names, fields, strict=True)
                }
                typed_values = (
                    row[name] if dtype == "string" else row[name] and int(row[name])
                    for name, dtype in POINT_COLUMNS.items()
                )
                valid_rows.append((path, *typed_values))
            except ValueError:
                invalid_count += 1
    assert_same_rows(ingest.read_headerless_csv(spark, data.folder, out), valid_rows)
    assert (
        len(read_output_rows(f"{out}/quarantined_lines.parquet")) == invalid_count > 0
    )


def test_geojson_reader_matches_stdlib_json(spark, data, out):
    expected, unreadable_paths = [], []
    for path, text in texts(data, r"layers/.*\.geojson").items():
        try:
            features = json.loads(text)["features"]
        except ValueError:
            unreadable_paths.append(path)
            continue
        for feature_number, feature in enumerate(features, 1):
            geometry = feature["geometry"] or {"type": None, "coordinates": []}
            shape = (
                [geometry["coordinates"]]
                if geometry["type"] == "Polygon"
                else geometry["coordinates"]
            )
            values = map(feature["properties"].get, ATTRIBUTES)
            expected.append(
                (path, feature_number, *values, EPSG_WGS84, *summary(shape))
            )
    assert_same_rows(
        ingest.read_geojson(spark, data.folder, out).drop("geometry"),
        expected,
        tolerance=0,
    )
    report_rows = read_output_rows(f"{out}/unreadable_geojson_files.parquet")
    assert sorted(path for path, _ in report_rows) == sorted(unreadable_paths)


@pytest.fixture(scope="module")
def downloaded_features(spark, data, tmp_path_factory):
    readers = (
        ingest.read_geopackage,
        ingest.read_shapefile,
        ingest.read_geojson,
        ingest.read_geoparquet,
    )
    out = str(tmp_path_factory.mktemp("reports"))
    return [
        row for reader in readers for row in reader(spark, data.folder, out).collect()
    ]


@pytest.fixture(scope="module")
def chosen_features(data, downloaded_features):
    """Return (row, WGS84 shape) for every feature in each dataset's preferred file."""
    paths = {row["file_path"] for row in data.rows("source_files")}
    preferred_features = []
    for row in downloaded_features:
        stem = row.file_path.rpartition(".")[0]
        if row.file_path == next(
            path for suffix in vectors.FORMATS if (path := f"{stem}.{suffix}") in paths
        ):
            to_wgs84 = (
                grid_to_degrees
                if row.epsg == EPSG_BRITISH_GRID
                else lambda x, y: (x, y)
            )
            shape = [
                [[to_wgs84(*point) for point in ring] for ring in polygon]
                for polygon in brute.from_wkb(row.geometry)
            ]
            preferred_features.append((row, shape))
    return preferred_features


def test_check_layer_files_is_consistent_with_readers(
    spark, data, downloaded_features, out
):
    for row in downloaded_features:
        assert row[6:13] == summary(brute.from_wkb(row.geometry))
    for path, status, count, epsg in to_tuples(
        ingest.check_layer_files(spark, data.folder, out)
    ):
        file_rows = [row for row in downloaded_features if row.file_path == path]
        assert len(file_rows) == (count or 0) and all(
            row.epsg == epsg for row in file_rows
        )
        assert (status == "ok") == (
            0 < len(file_rows) == len({row.code for row in file_rows} - {None})
        )


def test_convert_layers_reprojects_to_wgs84_and_is_idempotent(
    spark, data, chosen_features, out
):
    expected = [
        (
            Path(row.file_path).stem,
            Path(row.file_path).suffix[1:],
            *row[2:5],
            row.vertex_count,
            *brute.bounding_box(shape),
        )
        for row, shape in chosen_features
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.convert_layers(spark, data.folder, out), expected, tolerance=1e-7
        )
    assert len(list_output_files(f"{out}/layers.parquet")) == len(
        {row[0] for row in expected}
    )


def test_postcode_lookup_from_files_assigns_containing_parish(
    spark, data, chosen_features, out
):
    parishes = [
        (row.code, shape, brute.bounding_box(shape))
        for row, shape in chosen_features
        if row.code and shape
    ]
    lookup_rows = to_tuples(ingest.postcode_lookup_from_files(spark, data.folder, out))
    points_df = ingest.read_headerless_csv(spark, data.folder, out)[
        "postcode", "eastings", "northings"
    ]
    assert_same_rows([row[:3] for row in lookup_rows], points_df)
    for _, x, y, code in lookup_rows:
        point = grid_to_degrees(x, y) if None not in (x, y) else (0, 0)
        candidates = [
            (parish_code, shape)
            for parish_code, shape, bbox in parishes
            if brute.bounding_boxes_intersect(bbox, point * 2, 1e-6)
        ]
        if code != min(
            (
                parish_code
                for parish_code, shape in candidates
                if brute.covers(shape, point)
            ),
            default=None,
        ):
            assert (
                min(
                    brute.distance_to_edge(point, *edge)
                    for _, shape in candidates
                    for edge in brute.edges(shape)
                )
                < 9e-7
            )


def test_crs_is_identified_by_all_parameters_not_by_name():
    assert (
        identify(GRID_WKT)
        == identify(GRID_WKT.lower().replace(",", ", "))
        == EPSG_BRITISH_GRID
    )
    for original, replacement in (
        ("49.0", "49.5"),
        ("6377563", "6378137"),
        ('r",1.0', 'r",0.3048'),
        ("Transverse_", ""),
    ):
        assert identify(GRID_WKT.replace(original, replacement)) is None
    assert (
        identify('PROJCS["British_National_Grid"]')
        is identify(GRID_WKT[14:])
        is identify("")
        is None
    )


def test_irish_grid_transform_matches_reference_series_and_round_trips():
    position = np.array([[309_958.0], [371_707.0]])
    actual = np.ravel(transform_arrays(*position, EPSG_IRISH_GRID, EPSG_WGS84))
    assert actual == pytest.approx(grid_to_degrees(*position.ravel(), IRISH), abs=1e-7)
    round_tripped = transform_arrays(
        *transform_arrays(*position, EPSG_IRISH_GRID, EPSG_BRITISH_GRID),
        EPSG_BRITISH_GRID,
        EPSG_IRISH_GRID,
    )
    assert np.array(round_tripped) == pytest.approx(position, abs=0.005)


def test_shapefile_with_unknown_crs_is_reported_and_not_reprojected(spark, out):
    files = (
        make_shapefile("grid", FEATURES[:1])
        | make_shapefile("site", FEATURES[:1])
        | {"site.prj": 'PROJCS["Site"]'}
    )
    reprojected_rows = ingest.reproject_shapefiles(
        make_downloads(spark, files), out
    ).collect()
    assert {
        (row.file_path, row.epsg, row.geometry is None) for row in reprojected_rows
    } == {
        ("grid.shp", EPSG_BRITISH_GRID, False),
        ("site.shp", None, True),
    }
    assert read_output_rows(f"{out}/unplaced_files.parquet") == [
        ("site.shp", 'unknown coordinate system PROJCS["Site"]')
    ]


def test_files_without_known_epsg_code_are_reprojected_from_wkt_definition(spark):
    corners = box(4_468_000, 5_333_000, 4_469_000, 5_334_000)[::-1]
    features = [("P1", "Far", 1, [[corners]])]
    crs_wkt = grid_to_wkt(BAVARIAN_GRID)
    files = make_shapefile("own", features) | make_shapefile("unshifted", features)
    files |= {
        "own.prj": crs_wkt,
        "unshifted.prj": re.sub(r",TOWGS84\[.*?\]", "", crs_wkt),
    }
    files["own.gpkg"] = make_geopackage(features, epsg=31468, definition=crs_wkt)
    vector_files = VectorFiles.read(make_downloads(spark, files))
    rows_by_path = {
        row.file_path: row for row in vector_files.placed({}, EPSG_WGS84).collect()
    }
    assert [row.file_path for row in vector_files.problems().collect()] == [
        "unshifted.shp"
    ]
    assert rows_by_path.pop("unshifted.shp").geometry is None
    assert {path: row.epsg for path, row in rows_by_path.items()} == {
        "own.shp": None,
        "own.gpkg": 31468,
    }
    expected = np.array([grid_to_degrees(*corner, BAVARIAN_GRID) for corner in corners])
    for row in rows_by_path.values():
        assert np.array(brute.vertices(brute.from_wkb(row.geometry))) == pytest.approx(
            expected, abs=1e-7
        )
