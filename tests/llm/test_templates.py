import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hedgerow.llm import templates
from hedgerow.llm.quality import QualityRules
from hedgerow.llm.templates import SiteTemplates
from hedgerow.session import create_local_dataframe, setting
from tests.llm import samples
from tests.llm.samples import random_text
from tests.support import to_tuples

FOOTER = "Kiitos, että luit lehteämme tänään."


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        request.getfixturevalue("salting")
        monkeypatch.setattr(templates, "BROADCAST_BYTES", 0)


def pages(spark, rows):
    return create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


def test_removes_footer_only_when_enough_distinct_site_texts_contain_it(spark):
    def make_site_rows(name, n_with_footer, n_without_footer):
        return [
            (name, random_text(i, 25) + f"\n{FOOTER}" * (i < n_with_footer))
            for i in range(n_with_footer + n_without_footer)
        ]

    rows = (
        make_site_rows("a quarter", 10, 30)
        + make_site_rows("less", 10, 31)
        + make_site_rows("few", 9, 0)
        + make_site_rows(None, 20, 0)
    )
    rows += make_site_rows("copies", 1, 10) + make_site_rows("copies", 1, 0) * 30
    expected = [
        (i, name, text.split("\n")[0] if name == "a quarter" else text)
        for i, (name, text) in enumerate(rows)
    ]
    assert sorted(to_tuples(QualityRules().clean(pages(spark, rows)))) == expected


def test_template_removal_matches_reference_implementation(spark, either_join):
    rng = random.Random(0)
    line_pool = [random_text(seed, 3) for seed in range(40)] + [
        "",
        random_text(99, 60),
    ] * 4
    rows = [
        (
            rng.choice(["hot"] * 4 + ["", "b", "c", None]),
            "\n".join(rng.choices(line_pool, k=rng.randrange(25))),
        )
        for _ in range(300)
    ]
    rows += rows[:1] * 50
    distinct_pages = {
        (site, text) for site, text in rows if site is not None and text.strip()
    }
    page_counts = Counter(site for site, _ in distinct_pages)
    lines = (
        (site, line) for site, text in distinct_pages for line in set(text.split("\n"))
    )
    line_counts = Counter((site, line) for site, line in lines if 0 < len(line) <= 200)
    template_lines = {
        key
        for key, count in line_counts.items()
        if count >= 10 and 100 * count >= 25 * page_counts[key[0]]
    }
    expected = [
        (
            "\n".join(
                line for line in text.split("\n") if (site, line) not in template_lines
            ),
        )
        for site, text in rows
    ]

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            to_tuples(
                QualityRules()
                .assess(pages(spark, rows))
                .orderBy("doc_id")
                .select("text")
            )
            == expected
        )
    assert 10 < len(template_lines) < len(line_counts) / 2


def test_handles_single_site_edge_case_rows_and_unhashable_columns(spark, either_join):
    rules = QualityRules(templates=SiteTemplates(least_texts=2))
    extra_columns = {
        name: F.lit(name) for name in ("source", "site", "row", "template")
    }
    df = samples.edge_case_documents(spark).withColumns(extra_columns)
    df = df.withColumns(
        {"tags": F.expr("map('a', 1)"), "text": F.concat("text", F.lit(f"\n{FOOTER}"))}
    )
    rows = rules.assess(df).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        samples.EDGE_CASE_ROWS
    )
    assert samples.preserves_extra_columns(rows) and all(
        r.tags == {"a": 1} and r.template == "template" for r in rows
    )
    assert (
        rules.clean(df).dtypes == df.dtypes
        and rules.assess(samples.empty_documents(spark)).collect() == []
    )


def test_rejects_zero_percent_threshold():
    with pytest.raises(ValueError, match="percent"):
        SiteTemplates(percent=0)
