from pyspark.sql import Window
from pyspark.sql import functions as F

from hedgerow.operators.quality import (
    TableProfile,
    ValidationRule,
    diff_versions,
    validate,
)
from hedgerow.operators.ranking import with_running_totals
from hedgerow.plans import describe
from hedgerow.session import create_local_dataframe, setting
from tests.support import assert_same_rows, to_tuples

SCHEMA = "id string, kind string, other string, size double"
ROWS = [("a", "x", None, 1e21), ("b", "", "x", 2.5e22), ("c", None, None, None)]


def test_validation_rules_count_violations(spark):
    rules = [
        ValidationRule.row_count("all", 3),
        ValidationRule.row_count("of_kind", 2, kind="x"),
        ValidationRule.filled("filled", "other"),
        ValidationRule.unique("id"),
        ValidationRule.unique("kind"),
        ValidationRule.one_of("kind", ["x", "y"]),
    ]
    results = validate(create_local_dataframe(spark, ROWS, SCHEMA), rules)
    actual = {
        rule: (observed, passed) for rule, observed, _, passed in to_tuples(results)
    }
    expected_failures = {
        "of_kind": (1, False),
        "filled": (2, False),
        "unique_kind": (1, False),
        "enum_kind": (1, False),
    }
    assert actual == {"all": (3, True), "unique_id": (0, True)} | expected_failures


def test_profile_enumerates_low_cardinality_values_and_avoids_scientific_notation(
    spark,
):
    fields = TableProfile.of(create_local_dataframe(spark, ROWS, SCHEMA)).descriptor(
        "Table.parquet"
    )["schema"]["fields"]
    assert [
        (field["type"], field["constraints"], field["example"]) for field in fields
    ] == [
        ("string", {"unique": True, "enum": ["a", "b", "c"]}, "a"),
        ("string", {"unique": False, "enum": ["", "x"]}, ""),
        ("string", {"unique": False, "enum": ["x"]}, "x"),
        ("number", {"unique": False}, "1" + "0" * 21),
    ]


def test_content_hash_depends_on_values_not_row_order(spark):
    def compute_hash(rows):
        return TableProfile.of(create_local_dataframe(spark, rows, SCHEMA)).content_hash

    assert compute_hash(ROWS) == compute_hash(ROWS[::-1])
    swapped_null_rows = [("a", None, "x", 1e21), *ROWS[1:]]
    assert (
        len(
            {
                compute_hash(rows)
                for rows in (ROWS, swapped_null_rows, ROWS + ROWS[:1] * 2, [])
            }
        )
        == 4
    )


def test_diff_versions_reports_changes_per_column(spark):
    common_schema = "id int, p string, q string"
    old = create_local_dataframe(
        spark,
        [(1, None, "x", 0), (2, "a", None, 0), (3, "a", "x", 0)],
        f"{common_schema}, r int",
    )
    new = create_local_dataframe(
        spark, [(1, None, "x", 0), (2, "a", "y", 0)], f"{common_schema}, s int"
    )
    expected_diffs = [("id", "changed", 1), ("p", "unchanged", 0), ("q", "changed", 1)]
    expected_diffs += [("r", "removed", None), ("s", "added", None)]
    assert_same_rows(
        diff_versions(old, new, "id"), [(*diff, 3, 2) for diff in expected_diffs]
    )


def test_blockwise_running_totals_match_single_window(spark):
    df = spark.range(500).selectExpr(
        "IF(id % 10 = 0, NULL, int(id % 10 = 1)) AS key", "id * 37 % 501 AS amount"
    )
    window = Window.partitionBy("key")
    expected = df.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("amount"))),
        F.sum("amount").over(window),
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(
            with_running_totals(df, ["key"], [F.desc("amount")], "amount"), expected
        )


def test_preview_returns_first_postcodes_in_sort_order_including_duplicates(
    spark, tiny, tmp_path
):
    rows = tiny.rows("postcode_points")
    rows = [*rows[::-1], min(rows, key=lambda row: row["postcode"])]
    expected_rows = sorted(rows, key=lambda row: row["postcode"])[:5]
    actual = describe.preview_points(
        spark, tiny.copy_with(tmp_path, postcode_points=rows).folder
    )
    assert to_tuples(actual) == [
        (row_number, *row.values()) for row_number, row in enumerate(expected_rows, 1)
    ]
