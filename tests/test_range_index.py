import json
import random
from bisect import bisect_right
from itertools import groupby
from pathlib import Path

from hedgerow.operators import range_index
from hedgerow.session import create_local_dataframe, setting
from hedgerow.sources import converter_files
from tests.support import assert_same_rows, make_downloads, to_tuples

PAYLOAD = {
    "postcode_keys": [23569439, 1283, 13429156, 22397632701, 4, 6, 40452338293],
    "value_key": [1, 2, 0, 3, 0, 4, 2],
    "value_values": ["K0", "K1", "K2"],
}
AREAS = {
    "K0": {"name": "Zero", "name_cy": "Dim"},
    "K1": {"name": None, "gss_code": "G1"},
}
RANGES_SCHEMA = "pos bigint, range_start bigint, area_id string"


def make_converter_downloads(spark, **folders):
    files = {
        f"converter/{folder}/{name}.json": (
            content if isinstance(content, str) else json.dumps(content)
        )
        for folder, contents in folders.items()
        for name, content in zip(("ranges", "areas"), contents)
    }
    return make_downloads(spark, files)


def test_zero_value_keys_are_back_references_and_out_of_range_keys_are_null(spark):
    chained_payload = {
        "postcode_keys": [5, 1, 1, 1, 1, 1],
        "value_key": [0, 1, 0, 0, -2, 0],
        "value_values": ["K"],
    }
    ranges_df = converter_files.read_ranges(
        make_converter_downloads(spark, a=[PAYLOAD], b=[chained_payload])
    )
    range_starts = [
        23569439,
        23570722,
        36999878,
        22434632579,
        22434632583,
        22434632589,
        62886970882,
    ]
    expected = [
        ("a", pos, *row)
        for pos, row in enumerate(
            zip(range_starts, ["K0", "K1", "K0", "K2", "K0", None, "K1"])
        )
    ]
    expected += [("b", pos, 5 + pos, "K" if pos % 2 else None) for pos in range(6)]
    assert_same_rows(
        ranges_df.select("folder", "pos", "range_start", "area_id"), expected
    )


def test_malformed_files_produce_no_rows(spark):
    # The files are intentionally malformed.
    ranges_json = json.dumps(PAYLOAD)
    areas_json = json.dumps(AREAS)
    downloads_df = make_converter_downloads(
        spark,
        cut=[ranges_json[:-1], areas_json[:-1]],
        longer=[ranges_json + "]", areas_json + " {}"],
        uneven=[PAYLOAD | {"value_key": [1]}, {}],
        mistyped=[PAYLOAD | {"postcode_keys": "many"}, [1]],
        blank=["", ""],
    )
    assert converter_files.read_ranges(downloads_df).isEmpty()
    assert converter_files.read_attributes(downloads_df).isEmpty()


def test_convert_matches_last_range_starting_at_or_below_key(spark, salting):
    cases = [
        ("A1 1AA", "id", None, None),
        ("e1 6an", None, "K0", "Zero"),
        ("E1 6ZZ", "name_cy", "K0", "Dim"),
        ("ZE2 9AA", "gss_code", "K0", None),
        ("AB10 1AD", "id", "K2", "K2"),
        ("AB10 1AD", "name", "K2", None),
        ("AB10 1AZ", "id", None, None),
        ("ZZ99 9ZZ", "gss_code", "K1", "G1"),
        ("ZZ99 9ZZ", "other", "K1", None),
        ("E1 7AA", "name", "K0", "From the later folder"),
        (" BT1 1AA", "id", None, None),
        *[
            ("postcode", "id", None, None),
            (None, None, None, None),
            ("E16AN", "id", "K0", "K0"),
        ]
        * 6,
    ]
    tied_payload = {
        "postcode_keys": [23570722, 0],
        "value_key": [2, 1],
        "value_values": ["K0", "K9"],
    }
    downloads_df = make_converter_downloads(
        spark,
        a=[PAYLOAD, AREAS],
        b=[tied_payload, {"K0": {"name": "From the later folder"}}],
    )
    lines_df = create_local_dataframe(
        spark, [case[:2] for case in cases], "raw_text string, output_type string"
    )
    result_df = converter_files.read_converter(downloads_df).convert(lines_df)
    assert_same_rows(
        result_df.select("raw_text", "output_type", "area_id", "result"), cases
    )


def test_ranges_span_outward_codes_and_lookup_matches_binary_search(spark):
    rng = random.Random(7)
    outward_codes = [
        f"{letters}{number}" for letters in ("A", "ZE", "AB") for number in range(1, 14)
    ]
    areas_by_code = {
        code: rng.choice([["K1"], ["K1"], [None], ["K1", "K2", None]])
        for code in outward_codes
    }
    samples = [
        (code, f"{code} {rng.randint(0, 3)}AA")
        for code in rng.choices(outward_codes, k=150)
    ]
    rows = [
        (postcode, rng.choice(areas_by_code[code])) for code, postcode in samples
    ] + [("junk", "K3"), ("BT1 1AA", "K3")]

    areas_by_key = {}
    for postcode, area in rows[:-2]:
        areas_by_key.setdefault(int(postcode.replace(" ", ""), 36), []).append(area)
    entries = sorted(
        (key, min(filter(None, areas), default=None))
        for key, areas in areas_by_key.items()
    )
    runs = [list(run) for _, run in groupby(entries, key=lambda entry: entry[1])]
    ranges_df = range_index.build_ranges(
        create_local_dataframe(spark, rows, "postcode string, seat string"), "seat"
    )
    assert_same_rows(
        ranges_df, [(pos, *run[0], len(run)) for pos, run in enumerate(runs)]
    )

    range_starts = [run[0][0] for run in runs]
    lookup_keys = {key + offset for key, _ in entries for offset in (-50_000, -1, 0, 1)}
    result_df = range_index.find(
        create_local_dataframe(
            spark, [(key,) for key in [*lookup_keys, None]], "postcode_key bigint"
        ),
        ranges_df,
    )
    expected = [
        (key, bisect_right(range_starts, key) - 1)
        for key in lookup_keys
        if key >= range_starts[0]
    ]
    assert_same_rows(result_df.select("postcode_key", "pos"), expected)


def test_saved_ranges_are_valid_json_regardless_of_block_size(spark, out, monkeypatch):
    monkeypatch.setattr(range_index, "POSITIONS_PER_BLOCK", 3)
    areas = ["b", None, "b", None, 'Môn "a"', None, "c", "d", "c"]
    ranges_df = create_local_dataframe(
        spark,
        [(pos, 10 + pos * pos, area) for pos, area in enumerate(areas)],
        RANGES_SCHEMA,
    )
    decoded_df = converter_files.save_ranges(ranges_df, out, "seats")
    assert sorted(to_tuples(decoded_df.select(ranges_df.columns))) == to_tuples(
        ranges_df
    )
    assert json.loads(Path(out, "converter/seats/ranges.json").read_bytes()) == {
        "postcode_keys": [10, 1, 3, 5, 7, 9, 11, 13, 15],
        "value_key": [2, 5, 0, 0, 1, 0, 3, 4, 0],
        "value_values": ['Môn "a"', "b", "c", "d"],
    }


def test_back_references_resolve_across_blocks_in_different_partitions(
    spark, out, monkeypatch
):
    monkeypatch.setattr(range_index, "POSITIONS_PER_BLOCK", 3)
    areas = ["a", None] * 10 + ["a", "b"] * 10
    ranges_df = create_local_dataframe(
        spark,
        [(pos, 10 + pos * pos, area) for pos, area in enumerate(areas)],
        RANGES_SCHEMA,
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 40):
        decoded_df = converter_files.save_ranges(ranges_df, out, "seats")
    assert decoded_df.where("value_key != 0").count() == 3
    assert sorted(to_tuples(decoded_df.select(ranges_df.columns))) == to_tuples(
        ranges_df
    )
