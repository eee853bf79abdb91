import numpy as np
import pytest

from hedgerow.operators import apportion, crosswalks, population
from hedgerow.session import create_local_dataframe
from tests.support import assert_same_rows, to_tuples

KEY_SCHEMA = (
    "left_layer string, right_layer string, left_code string, right_code string"
)
# One row per postcode: the codes of the areas that contain it in layers S (small areas), L and R.
CONTAINED = [
    (["S1"], ["A"], ["X"]),
    (["S1"], ["A"], ["Y"]),
    (["S1"], ["A"], []),
    (["S2"], ["B"], ["Z"]),
    (["S2"], ["B"], ["Z"]),
    (["S3"], ["B"], ["Y"]),
    ([], ["A"], ["X"]),
    (["S2"], [], ["Z"]),
]


def inputs(spark, lookup_rows, populations):
    lookup_df = create_local_dataframe(
        spark, lookup_rows, "S array<string>, L array<string>, R array<string>"
    )
    return lookup_df, create_local_dataframe(
        spark, populations.items(), "area_code string, pop bigint"
    )


def compute_population_overlap(spark, lookup_rows, populations):
    lookup_df, population_df = inputs(spark, lookup_rows, populations)
    weighted_df = population.with_weights(
        population.aggregate_lookup(lookup_df, "S", ["L", "R"]), population_df, "S"
    )
    return population.population_overlap(weighted_df, [("L", "R")])


@pytest.fixture(scope="module")
def combined(spark):
    area_rows = [
        ("A", "X", 9950.0, 1e4, 0.995),
        ("B", "Y", 100.0, 1e4, 0.01),
        ("B", "Z", 9900.0, 1e4, 0.99),
    ]
    schema = f"{KEY_SCHEMA}, overlap_area double, original_area double, percentage_overlap_area double"
    area_df = create_local_dataframe(
        spark, [("L", "R", *row) for row in area_rows], schema
    )
    return crosswalks.combine(
        area_df, compute_population_overlap(spark, CONTAINED, {"S1": 1200, "S2": 0})
    )


def test_population_is_split_evenly_and_unpopulated_areas_use_unit_weights(spark):
    result_df = compute_population_overlap(
        spark, CONTAINED, {"S1": 1200, "S2": 0, "S3": None}
    )
    expected = [("A", right, 1 / 3, 400.0, 1200.0) for right in ("X", "Y", None)] + [
        ("B", "Z", 1.0, 2.0, 2.0)
    ]
    assert_same_rows(result_df.drop("left_layer", "right_layer"), expected)


def test_weights_are_single_precision_and_count_once_per_lookup_row(spark):
    lookup_rows = [
        (["S1"], ["A"], ["X", "Y"]),
        (["S1"], ["A"], ["X"]),
        (["S1"], ["A"], ["X"]),
    ]
    weight = float(np.float32(100 / 3))
    result_df = compute_population_overlap(spark, lookup_rows, {"S1": 100}).select(
        "right_code", "overlap_pop", "original_pop"
    )
    assert sorted(to_tuples(result_df)) == [
        ("X", 3 * weight, 4 * weight),
        ("Y", weight, 4 * weight),
    ]


def test_aggregate_per_area_counts_each_postcode_once(spark):
    lookup_rows = [(["S1", "S2", "S3"], ["A"], ["X", "Y"])] * 2 + [
        (["S1"], ["A"], []),
        (["S3"], ["A"], ["X"]),
    ]
    result_df = population.aggregate_per_area(
        *inputs(spark, lookup_rows, {"S1": 30, "S2": 2}), "S", ["L", "R"]
    )
    assert_same_rows(
        result_df,
        [("L", "A", 54.0, 3, 2), ("R", "X", 22.0, 2, 2), ("R", "Y", 22.0, 2, 2)],
    )


def test_combine_takes_pairs_from_area_overlap(combined):
    expected = [
        ("A", "X", 9950.0, 1e4, 1.0, 0.33, 400.0, 1200.0),
        ("B", "Y", 100.0, 1e4, 0.01, 0.0, 0.0, 0.0),
        ("B", "Z", 9900.0, 1e4, 0.99, 1.0, 2.0, 2.0),
    ]
    assert sorted(to_tuples(combined.drop("left_layer", "right_layer"))) == expected


def test_minority_share_threshold_is_exclusive_and_empty_groups_are_zero(combined):
    expected = [
        (0.5, "L", 400.0, 2.0, 402.0, 400 / 402, 2 / 402),
        (0.33, "L", 0.0, 402.0, 402.0, 0.0, 1.0),
    ]
    expected += [
        (threshold, "absent", 0.0, 0.0, 0.0, None, None) for threshold in (0.5, 0.33)
    ]
    assert_same_rows(
        crosswalks.minority_share(combined, ["L", "absent"], [0.5, 0.33]), expected
    )


def test_split_distribution_ignores_shares_at_threshold(spark):
    histograms = {"old": [478, 155, 16, 1], "new": [404, 220, 26, 0]}
    rows = [
        (
            layer,
            "R",
            f"{n_overlaps}-{area}",
            str(right_index),
            0.2 if right_index else 0.05,
        )
        for layer, counts in histograms.items()
        for n_overlaps, count in enumerate(counts, 1)
        for area in range(count)
        for right_index in range(n_overlaps + 1)
    ]
    crosswalk_df = create_local_dataframe(
        spark, rows, f"{KEY_SCHEMA}, percentage_overlap_pop double"
    )
    result_df = crosswalks.split_distribution(
        crosswalk_df, {"old": "a", "new": "b", "absent": "c"}, 0.05
    )
    percents = [("74%", "62%"), ("24%", "34%"), ("2%", "4%"), ("0%", "0%")]
    counts = enumerate(zip(*histograms.values(), percents), 1)
    assert_same_rows(
        result_df,
        [
            (n_overlaps, old, new, 0, *shares, None)
            for n_overlaps, (old, new, shares) in counts
        ],
    )


def test_iterative_proportional_fitting_matches_matrix_scaling(spark):
    matrix = np.array([[5.0, 1, 0], [0, 2, 7], [3, 0, 4]])
    totals = {"l": [10.0, 20, 30], "r": [25.0, 15, 40]}
    cells = [(f"l{i}", f"r{j}", float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    invalid_cells = [
        ("l0", None, 9.0),
        ("l0", "r3", 9.0),
        ("l4", "r0", 9.0),
        ("l5", "r0", 9.0),
    ]
    seed_df = create_local_dataframe(
        spark, cells + invalid_cells, "left_code string, right_code string, seed double"
    )

    def make_targets(side):
        amounts = [
            (f"{side}{index}", amount)
            for index, amount in enumerate([*totals[side], 0.0, None])
        ]
        return create_local_dataframe(spark, amounts, "area_code string, amount double")

    for _ in range(30):
        matrix *= (totals["l"] / matrix.sum(axis=1))[:, None]
        matrix *= totals["r"] / matrix.sum(axis=0)
    expected = [
        (left, right, seed, float(matrix[int(left[1]), int(right[1])]))
        for left, right, seed in cells
    ]
    assert_same_rows(
        apportion.fit_to_totals(
            seed_df, make_targets("l"), make_targets("r"), passes=30
        ),
        expected,
    )
