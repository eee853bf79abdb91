"""Jobs on a made-up country that is small enough to work out by hand.

It is a strip 100 m high, so an area is given by where it starts and ends:

    metres       0    50   100       190 200     280 300     400     500
    small areas  |   S1    |     S2      |    S3     |  S4   |  S5   |
    people       |   200   |     100     |    0      |  n/a  |  40   |
    old seats    | O1 |       O2         |            O3             |
    new seats    |   N1    |         N2          |           |  N3   |
    districts    | D1 |      D2      |              D3               |

D4 is an enclave of 4 m² in D2 with one postcode. A postcode weighs 100 in S1, 10 in S2 and 1 in S3.
"""

import csv
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from hedgerow.plans import (
    analysis,
    converter,
    describe,
    ingest,
    lookups,
    overlaps,
    people,
    release,
    updates,
)
from hedgerow.storage import tables
from hedgerow.streaming import jobs as streams
from tests import brute
from tests.geodesy import grid_to_degrees
from tests.support import (
    assert_same_rows,
    run,
    to_tuples,
    list_output_files,
    read_output_rows,
)
from tests.test_sources import make_geopackage

EAST, NORTH = 400_000, 300_000
S, O, N, D = "LSOA11", "PARL10", "PARL25", "LAD23"
JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 1) for month in range(1, 5))


def strip(start, end, *holes):
    return [[brute.box(EAST + start, NORTH, EAST + end, NORTH + 100), *holes]]


ENCLAVE = brute.box(EAST + 104, NORTH + 49, EAST + 106, NORTH + 51)
AREAS = {
    S: {
        f"S{number + 1}": strip(100 * number, 100 * number + 100) for number in range(5)
    },
    O: {"O1": strip(0, 50), "O2": strip(50, 200), "O3": strip(200, 500)},
    N: {"N1": strip(0, 100), "N2": strip(100, 280), "N3": strip(400, 500)},
    D: {
        "D1": strip(0, 50),
        "D2": strip(50, 190, ENCLAVE),
        "D3": strip(190, 500),
        "D4": [[ENCLAVE]],
    },
}
B1_POSTCODES = [f"B1 1A{letter}" for letter in "ABCDEFGH"]
# C1 1AE lies on the border of S1 and S2.
POSTCODES = {"A1 1AA": 25, "A1 2AA": 75, "A1 2AB": 105, "A1 3AA": 115} | dict(
    zip(B1_POSTCODES, range(125, 200, 10))
)
POSTCODES |= {"C1 1AA": 250, "C1 1AB": 290, "C1 1AD": 350, "C1 1AE": 100}
# The third change comes late, after the end of its postcode.
CHANGES = [
    ("A1 1AA", "move", 150, FEBRUARY),
    ("B1 1AA", "end", 125, MARCH),
    ("B1 1AA", "move", 25, FEBRUARY),
    ("E1 1AA", "add", 450, APRIL),
]
LINES = [
    *[
        (1, "a1 1aa", JANUARY),
        (1, "B1 1AA", MARCH),
        (1, " ", MARCH),
        (1, "junk", MARCH),
        (1, "BT1 1AA", MARCH),
    ],
    *[
        (1, "C1 1AB", MARCH),
        (2, "L1 1AA", MARCH),
        (2, "l11aa", FEBRUARY),
        (2, "B1 1AA", FEBRUARY),
    ],
    (2, "A1 1AA", FEBRUARY),
]
# O9 and S9 are retired codes.
STATISTICS = {
    (O, "households", "count"): [
        ("O1", 10),
        ("O2", 30),
        ("O2", 30),
        ("O3", 8),
        ("O9", 5),
    ],
    (O, "age", "rate"): [("O1", 20), ("O2", 50)],
    (S, "age", "rate"): [
        ("S1", 30),
        ("S2", 40),
        ("S3", 141),
        ("S4", 30),
        ("S5", None),
        ("S9", 1),
    ],
}

EXPECTED = {
    # Exactly 5% of O2 live in D3, which is not enough. N1 is tied between D1 and D2.
    analysis.partners_per_area: [
        (O, "O1", 1, "D1", "D1", 1.0),
        (O, "O2", 1, "D2", "D2", 0.9),
        (O, "O3", 1, "D3", "D3", 1.0),
        (N, "N1", 2, "D1|D2", "D1", 0.5),
        (N, "N2", 2, "D2|D3", "D2", 0.79),
        (N, "N3", 0, None, None, None),
    ],
    analysis.split_distribution: [(1, 3, 0, "100%", "0%"), (2, 0, 2, "0%", "67%")],
    analysis.best_fit_lookup: [
        (S, N, "S1", "N1", "population", 1.0, 1.0, 1),
        (S, N, "S2", "N2", "population", 1.0, 1.0, 1),
        (S, N, "S3", "N2", "population", 0.5, 1.0, 1),
        (S, N, "S5", "N3", "area", 0.0, 1.0, 1),
        (O, N, "O1", "N1", "population", 1.0, 1.0, 1),
        (O, N, "O2", "N2", "population", 0.5, 0.67, 2),
        (O, N, "O3", "N2", "population", 0.5, 0.44, 2),
        (N, O, "N1", "O1", "population", 0.5, 0.5, 2),
        (N, O, "N2", "O2", "population", 0.99, 0.56, 2),
        (N, O, "N3", "O3", "area", 0.0, 1.0, 1),
        (N, D, "N1", "D1", "population", 0.5, 0.5, 2),
        (N, D, "N2", "D2", "population", 0.79, 0.5, 2),
        (N, D, "N3", "D3", "area", 0.0, 1.0, 1),
        (O, D, "O1", "D1", "population", 1.0, 1.0, 1),
        (O, D, "O2", "D2", "population", 0.9, 0.93, 2),
        (O, D, "O3", "D3", "population", 1.0, 1.0, 1),
    ],
    analysis.seat_predecessors: [
        ("N1", "O1", 2, 0.5, 1.0, 0.5),
        ("N2", "O2", 2, 100 / 101, 0.5, 100 / 201),
    ],
    analysis.chain_crosswalks: [
        ("O1", "D1", 0.5, 1.0, 1),
        ("O1", "D2", 0.5, 0.0, 1),
        ("O2", "D1", 0.25, 0.0, 1),
        ("O2", "D2", 0.25 + 40 / 101, 0.9, 2),
        ("O2", "D3", 5.5 / 101, 0.05, 1),
        ("O2", "D4", 5 / 101, 0.05, 1),
        ("O3", "D2", 40 / 101, 0.0, 1),
        ("O3", "D3", 5.5 / 101, 1.0, 1),
        ("O3", "D4", 5 / 101, 0.0, 1),
    ],
    analysis.crosswalk_share_audit: [
        (S, N, "S1", 1, 1.0, 200.0, 0.0, 0.0),
        (S, N, "S2", 1, 1.0, 100.0, 0.0, 0.0),
        (S, N, "S3", 1, 1.0, 1.0, 0.0, 1.0),
        (S, N, "S4", 0, 0.0, 0.0, 0.0, 0.0),
        (S, N, "S5", 1, 1.0, 0.0, 0.0, 0.0),
        (O, N, "O1", 1, 1.0, 100.0, 0.0, 0.0),
        (O, N, "O2", 2, 1.0, 200.0, 0.0, 0.0),
        (O, N, "O3", 2, 1.0, 1.0, 0.0, 1.0),
        (N, O, "N1", 2, 1.0, 200.0, 0.0, 0.0),
        (N, O, "N2", 2, 1.0, 101.0, 0.0, 0.0),
        (N, O, "N3", 1, 1.0, 0.0, 0.0, 0.0),
        (N, D, "N1", 2, 1.0, 200.0, 0.0, 0.0),
        (N, D, "N2", 2, 17996 / 18000, 91.0, 10.0, 0.0),
        (N, D, "N3", 1, 1.0, 0.0, 0.0, 0.0),
        (O, D, "O1", 1, 1.0, 100.0, 0.0, 0.0),
        (O, D, "O2", 2, 14996 / 15000, 190.0, 10.0, 0.0),
        (O, D, "O3", 1, 1.0, 2.0, 0.0, 0.0),
    ],
    overlaps.sliver_profile: [
        (S, N, 0.5, 4, 4, 38000.0),
        (O, N, 0.05, 2, 2, 13000.0),
        (O, N, 0.5, 3, 3, 25000.0),
        (N, O, 0.05, 1, 1, 8000.0),
        (N, O, 0.5, 4, 3, 30000.0),
        (N, D, 0.0, 1, 1, 4.0),
        (N, D, 0.05, 1, 1, 8996.0),
        (N, D, 0.5, 4, 3, 29000.0),
        (O, D, 0.0, 1, 1, 4.0),
        (O, D, 0.05, 1, 1, 1000.0),
        (O, D, 0.5, 3, 3, 48996.0),
    ],
    # All 53 households arrive somewhere.
    people.apportion_counts: [
        (O, "households", 2023, "N1", 25.0, 2),
        (O, "households", 2023, "N2", 19.0, 2),
        (O, "households", 2023, None, 9.0, 2),
    ],
    people.apportion_rates: [
        (O, "age", 2023, "N1", 35.0, 200.0, 1.0),
        (O, "age", 2023, "N2", 50.0, 100.0, 100 / 101),
        (S, "age", 2023, "N1", 30.0, 200.0, 1.0),
        (S, "age", 2023, "N2", 41.0, 101.0, 1.0),
    ],
    people.seat_decile_profile: [
        ("age", 2023, "N1", 1, 1, 200.0, 1.0),
        ("age", 2023, "N2", 6, 1, 100.0, 100 / 101),
        ("age", 2023, "N2", 8, 1, 1.0, 1 / 101),
    ],
    people.areal_interpolation: [
        ("N1", 200.0, 200.0, 1.0),
        ("N2", 100.0, 101.0, 100 / 101),
        ("N3", 40.0, 0.0, None),
    ],
    people.population_reconciliation: [
        ("S1", "spread", 200, 200.0, 200.0),
        ("S2", "spread", 100, 100.0, 100.0),
        ("S3", "zero_filled", 0, 2.0, 1.0),
        ("S4", "no_population", None, 0.0, 0.0),
        ("S5", "no_postcodes", 40, 0.0, 0.0),
        ("S9", "no_boundary", 1007, 0.0, 0.0),
    ],
    people.population_centres: [
        (
            seat,
            population,
            EAST + x,
            NORTH + 50.0,
            *grid_to_degrees(EAST + x, NORTH + 50),
        )
        for seat, population, x in (("N1", 200.0, 50.0), ("N2", 101.0, 15250 / 101))
    ],
    people.admin_area_crosswalk: [
        ("admin_ward_code", N, "WA", "N1", 200 / 220, 200.0, 220.0),
        ("admin_ward_code", N, "WA", "N2", 20 / 220, 20.0, 220.0),
        ("admin_ward_code", N, "WB", "N2", 1.0, 80.0, 80.0),
    ],
    lookups.lookup_coverage: [
        *[
            (S, "E", 16, 0, 1, 15, 0),
            (O, "E", 16, 0, 0, 16, 0),
            (N, "E", 16, 0, 3, 13, 0),
            (D, "E", 16, 0, 0, 16, 0),
        ],
        *[(layer, None, 1, 1, 0, 0, 0) for layer in AREAS],
    ],
    lookups.partial_postcode_crosswalk: [
        ("outward", "A1", "N1", 2, 0.5, True),
        ("outward", "A1", "N2", 2, 0.5, False),
        ("outward", "B1", "N2", 8, 1.0, True),
        ("outward", "C1", "N2", 1, 0.25, True),
        ("outward", "C1", None, 3, 0.75, False),
        ("sector", "A1 1", "N1", 1, 1.0, True),
        ("sector", "A1 2", "N1", 1, 0.5, True),
        ("sector", "A1 2", "N2", 1, 0.5, False),
        ("sector", "A1 3", "N2", 1, 1.0, True),
        ("sector", "B1 1", "N2", 8, 1.0, True),
        ("sector", "C1 1", "N2", 1, 0.25, True),
        ("sector", "C1 1", None, 3, 0.75, False),
    ],
    describe.value_counts: [
        ("country_code", "E", 17, 1),
        ("admin_ward_code", "WB", 8, 1),
        ("admin_ward_code", "", 5, 2),
        ("admin_ward_code", "WA", 5, 3),
    ],
    converter.conversion_quality: [
        (1, 6, 1, 1, 1, 1, 2, 1 / 3),
        (2, 4, 0, 0, 0, 0, 4, 1.0),
    ],
    converter.list_area_counts: [
        (1, "X", 1, 1, 0.5, 1),
        (1, "Y", 1, 1, 0.5, 2),
        (2, "X", 3, 2, 0.75, 1),
        (2, "Y", 1, 1, 0.25, 2),
    ],
    # The stored 0L1 1AA is another text, although it is the same number.
    converter.range_index_guesses: [("L11AA", "X", 2, 1, date(2024, 2, 1))],
    updates.convert_postcodes_as_of: [
        (1, 1, 1, JANUARY, "converted", "N1"),
        (2, 1, 2, MARCH, "not_live", None),
        (2, 1, 2, MARCH, "not_live", None),
        (3, 1, 3, MARCH, "malformed", None),
        (4, 1, 4, MARCH, "malformed", None),
        (5, 1, 5, MARCH, "excluded", None),
        (6, 1, 6, MARCH, "no_seat", None),
        (7, 2, 7, MARCH, "unknown", None),
        (8, 2, 8, FEBRUARY, "unknown", None),
        (9, 2, 9, FEBRUARY, "converted", "N1"),
        (10, 2, 10, FEBRUARY, "converted", "N2"),
    ],
    ingest.crosswalk_from_files: [
        ("P1", "N1", 10000.0, 15000.0, 0.67, 0.8, 200.0, 250.0),
        ("P1", "N2", 5000.0, 15000.0, 0.33, 0.2, 50.0, 250.0),
    ],
    release.release_change_log: [
        ("seat_boundaries", "unchanged", 3, 3, 0, 0, 0),
        ("published_lookup", "changed", 17, 17, 1, 1, 1),
        ("lsoa11_parl25_combo_overlap", "changed", 4, 4, 0, 0, 1),
        ("parl10_parl25_combo_overlap", "changed", 5, 5, 0, 0, 5),
        ("parl25_parl10_combo_overlap", "changed", 5, 5, 0, 0, 3),
        ("parl25_lad23_combo_overlap", "changed", 5, 5, 0, 0, 3),
        ("parl10_lad23_combo_overlap", "changed", 4, 4, 0, 0, 4),
    ],
    streams.stream_assign_points: [
        *[
            ("A1 1AA", "N1", "D1"),
            ("A1 2AA", "N1", "D2"),
            ("A1 2AB", "N2", "D4"),
            ("A1 3AA", "N2", "D2"),
        ],
        *[(postcode, "N2", "D2") for postcode in B1_POSTCODES[:-1]],
        *[
            ("B1 1AH", "N2", "D3"),
            ("C1 1AA", "N2", "D3"),
            ("C1 1AB", None, "D3"),
            ("C1 1AD", None, "D3"),
        ],
        *[("C1 1AE", None, "D2"), ("0L1 1AA", None, None)],
    ],
    streams.stream_convert_postcodes: [
        *[
            (1, 1, 1, "X", "Exe"),
            (2, 1, 2, "Y", None),
            *((number, 1, number, None, None) for number in (3, 4, 5, 6)),
        ],
        *[
            (7, 2, 7, "X", "Exe"),
            (8, 2, 8, "X", "Exe"),
            (9, 2, 9, "Y", None),
            (10, 2, 10, "X", "Exe"),
        ],
    ],
    streams.stream_lookup_upserts: [
        *[("A1 1AA", "N2", 1), ("A1 2AA", "N1", None), ("E1 1AA", "N3", 4)],
        *[
            (postcode, "N2", None)
            for postcode in ("A1 2AB", "A1 3AA", *B1_POSTCODES[1:], "C1 1AA")
        ],
        *[
            (postcode, None, None)
            for postcode in ("C1 1AB", "C1 1AD", "C1 1AE", "0L1 1AA")
        ],
    ],
    streams.stream_population_overlap: [
        ("O2", "N1", 2 / 3, 200.0, 300.0),
        ("O2", "N2", 1 / 3, 100.0, 300.0),
        ("O3", "N2", 1 / 42, 1.0, 42.0),
        ("O3", "N3", 40 / 42, 40.0, 42.0),
        ("O3", None, 1 / 42, 1.0, 42.0),
    ],
}


@pytest.fixture(scope="module")
def country(tiny, tmp_path_factory):
    def at(x):
        return {"eastings": EAST + x, "northings": NORTH + 50}

    wards = {"A": "WA", "B": "WB", "C": ""}
    points = [
        {"postcode": name, "country_code": "E", "admin_ward_code": wards[name[0]]}
        | at(x)
        for name, x in POSTCODES.items()
    ]
    points += [
        points[0],
        {"postcode": "0L1 1AA", "admin_ward_code": "", "eastings": 0, "northings": 0},
    ]
    lines = [
        {
            "line_id": number,
            "list_id": owner,
            "line_no": number,
            "raw_text": text,
            "pasted_at": time,
        }
        for number, (owner, text, time) in enumerate(LINES, 1)
    ]
    starts = [0, *(int(text, 36) for text in ("A11AA", "B11AA", "C11AA", "L11AA"))]
    steps = [later - earlier for earlier, later in zip(starts, starts[1:])]
    index = {
        "postcode_keys": steps,
        "value_key": [1, 2, 3, 1],
        "value_values": ["X", "Y"],
    }
    files = {
        "converter/all/ranges.json": json.dumps(index).encode(),
        "converter/all/areas.json": b'{"X": {"name": "Exe"}}',
        "layers/west.gpkg": make_geopackage(
            [("P1", None, None, strip(0, 60)), (None, None, None, strip(0, 500))]
        ),
        "layers/east.gpkg": make_geopackage([("P1", None, None, strip(25, 150.4))] * 2),
        "layers/other.gpkg": make_geopackage(
            [("R1", None, None, strip(200, 450))], "ref"
        ),
    }
    residents = {
        "S1": "200",
        "S2": " 100",
        "S3": "0",
        "S4": "n/a",
        "S5": "40",
        "S9": "1,007",
    }
    return tiny.copy_with(
        tmp_path_factory.mktemp("country"),
        boundaries=[
            {"area_code": code, "layer": layer, "geometry": brute.to_wkb(shape)}
            for layer, shapes in AREAS.items()
            for code, shape in shapes.items()
        ],
        postcode_points=points,
        postcode_changes=[
            {
                "change_id": number,
                "postcode": name,
                "change_type": kind,
                "effective_at": time,
            }
            | at(x)
            for number, (name, kind, x, time) in enumerate(CHANGES, 1)
        ],
        small_area_population=[
            {"lsoa": code, "pop": pop} for code, pop in residents.items()
        ],
        area_statistics=[
            dict(
                area_code=code,
                layer=layer,
                metric=metric,
                metric_kind=kind,
                stat_year=2023,
                amount=amount,
            )
            for (layer, metric, kind), amounts in STATISTICS.items()
            for code, amount in amounts
        ],
        pasted_postcodes=[*lines, lines[1]],
        source_files=[
            {"file_path": path, "file_bytes": content}
            for path, content in files.items()
        ],
    )


@pytest.fixture(scope="module")
def outcomes(spark, country, tmp_path_factory):
    """Each job's rows and output folder, from runs side by side."""

    def outcome(job, out):
        return to_tuples(run(job, spark, country, out)), out

    with ThreadPoolExecutor(4) as pool:
        jobs = [*EXPECTED, lookups.multi_layer_lookup]
        yield {
            job: pool.submit(outcome, job, str(tmp_path_factory.mktemp(job.__name__)))
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_a_job_gives_the_rows_worked_out_by_hand(job, outcomes):
    assert_same_rows(outcomes[job].result()[0], EXPECTED[job])


def test_the_splits_are_written_as_sorted_csv(outcomes):
    files = list_output_files(
        f"{outcomes[analysis.split_distribution].result()[1]}/split_distribution.csv",
        "*.csv",
    )
    rows = [
        list(row.values())
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert rows == [["1", "3", "0", "100%", "0%"], ["2", "0", "2", "0%", "67%"]]


def test_the_lookup_of_each_layer_is_sorted_by_postcode(outcomes):
    for layer in AREAS:
        rows = read_output_rows(
            f"{outcomes[lookups.multi_layer_lookup].result()[1]}/{layer}_lookup.parquet"
        )
        assert [row[0] for row in rows] == ["0L1 1AA", *POSTCODES]


def test_a_file_without_the_id_column_is_reported_and_serves_for_another(
    spark, country, outcomes, out
):
    skipped = read_output_rows(
        f"{outcomes[ingest.crosswalk_from_files].result()[1]}/skipped_datasets.parquet"
    )
    assert skipped == [("other", "no column code; there are: ref, name, electors")]
    found = ingest.crosswalk_from_files(
        spark, country.folder, out, id_column="ref", output_name="zone", right=D
    )
    assert found.columns[:2] == ["zone", "lad23"]
    assert to_tuples(found) == [("R1", "D3", 25000.0, 25000.0, 1.0, 1.0, 2.0, 2.0)]


def test_the_change_log_has_one_entry_per_version(spark, outcomes):
    out = outcomes[release.release_change_log].result()[1]
    old = f"{out}/releases/1.0.0"
    new = f"{out}/releases/1.1.0"
    log = f"{out}/change_log"
    assert {
        row.status for row in release.write_change_log(spark, old, old, log).collect()
    } == {"unchanged"}
    release.write_change_log(spark, old, new, log)
    entries = [
        tables.load_document(spark, str(file))
        for file in list_output_files(log, "*.json")
    ]
    assert [(entry["version"], len(entry["data_changed"])) for entry in entries] == [
        ("1.0.0", 0),
        ("1.1.0", 6),
    ]
