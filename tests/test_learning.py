import math
import random
from collections import Counter
from statistics import mean, median

import pytest

from hedgerow.operators import learning
from hedgerow.plans import lookups, people
from hedgerow.session import create_local_dataframe
from hedgerow.storage import tables
from tests.support import assert_same_rows, to_tuples


def test_estimate_does_not_leak_its_own_label(spark):
    rng = random.Random(11)
    sizes = [rng.randint(1, 99) for _ in range(200)]
    rows = [(i, size, 30 * size, f"d{i % 4}") for i, size in enumerate(sizes)] + [
        (200, 50, None, None)
    ]

    def compute_estimates(rows):
        df = create_local_dataframe(
            spark, rows, "id int, size int, pop bigint, district string"
        )
        return dict(
            to_tuples(
                learning.estimate_counts(df, "id", "pop", ["ln(size)"], "district")[
                    "id", "estimate"
                ]
            )
        )

    before = compute_estimates(rows)
    after = compute_estimates([(0, sizes[0], 10**9, "d0"), *rows[1:]])
    assert before[0] == after[0] and before != after
    assert before[200] == pytest.approx(1500, rel=0.01)


def test_predict_by_vote_is_leave_one_out(spark):
    labels_by_street = {"one": ["A", "A", "B", None], "two": ["B", "C"], "three": ["D"]}
    rows = [
        (street, label)
        for street, labels in labels_by_street.items()
        for label in labels
    ]
    result_df = learning.predict_by_vote(
        create_local_dataframe(spark, rows, "street string, seat string"),
        "seat",
        [["street"]],
    )
    predictions = [("A", 1 / 2.5)] * 2 + [
        ("A", 2 / 2.5),
        ("A", 2 / 3.5),
        ("C", 1 / 1.5),
        ("B", 1 / 1.5),
        ("A", 2 / 5.5),
    ]
    assert_same_rows(
        result_df, [(*row, *prediction) for row, prediction in zip(rows, predictions)]
    )


def test_sole_labelled_row_has_no_prediction(spark):
    result_df = learning.predict_by_vote(
        create_local_dataframe(spark, [("A",), (None,)], "seat string"), "seat", []
    )
    assert_same_rows(result_df, [("A", None, 0.0), (None, "A", 1 / 1.5)])


def test_population_estimates_beat_median_baseline_on_held_out_areas(spark, data, out):
    rows = people.estimate_missing_population(spark, data.folder, out).collect()
    area_postcodes = {
        (row["lsoa11"], row["postcode"])
        for row in data.defined("multi_layer_lookup").to_pylist()
    }
    postcode_counts = Counter(area for area, _ in area_postcodes)
    known_pops = dict(to_tuples(data.defined("usable_population")))
    areas = [
        row["area_code"]
        for row in data.defined("ground_measures").to_pylist()
        if row["layer"] == "LSOA11"
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(area, postcode_counts[area], known_pops.get(area)) for area in areas],
    )
    assert all(0 <= row.estimated_pop < math.inf for row in rows)
    assert all(
        row.filled_pop
        == (row.estimated_pop if row.known_pop is None else row.known_pop)
        for row in rows
    )

    labelled = [row for row in rows if row.known_pop is not None]
    median_pop = median(row.known_pop for row in labelled)
    model_mae = mean(abs(row.estimated_pop - row.known_pop) for row in labelled)
    baseline_mae = mean(abs(median_pop - row.known_pop) for row in labelled)
    assert model_mae <= 0.8 * baseline_mae
    expected_report = {
        "held_out": len(labelled),
        "model_error": model_mae,
        "baseline_error": baseline_mae,
    }
    assert tables.load_document(spark, f"{out}/error.json") == pytest.approx(
        expected_report, rel=1e-3
    )


def test_seat_predictions_meet_accuracy_threshold_on_held_out_postcodes(
    spark, data, out
):
    rows = lookups.predict_seat_from_postcode(spark, data.folder, out).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        data.defined("seat_and_district_lookup").drop_columns("lad23"),
    )
    labels = {row.known_seat for row in rows} - {None}
    assert all(row.predicted_seat in labels and 0 < row.confidence < 1 for row in rows)

    by_confidence = sorted(
        (row.confidence, row.postcode, row[1] == row[2])
        for row in rows
        if row.known_seat
    )
    correct = [is_correct for _, _, is_correct in by_confidence]
    assert mean(correct) >= 0.65 and mean(correct[: len(correct) // 2]) < mean(
        correct[len(correct) // 2 :]
    )
    expected_report = {"held_out": len(correct), "accuracy": mean(correct)}
    assert tables.load_document(spark, f"{out}/accuracy.json") == pytest.approx(
        expected_report
    )
