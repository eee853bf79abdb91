"""Test job results against their SQL definitions, job query plans, and the corpus pipeline."""

import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from hedgerow.llm import definitions, jobs
from hedgerow.session import create_local_dataframe
from hedgerow.storage import scratch
from tests.llm import samples
from tests.llm.samples import random_words, random_text
from tests.support import assert_same_rows

JOBS_WITH_DEFINITIONS = {
    jobs.scan_secrets: definitions.STRONG_SECRETS_SQL,
    jobs.apply_quality_rules: definitions.QUALITY_COUNTS_SQL,
    jobs.group_near_duplicates: definitions.WORD_PAIR_COMPONENTS_SQL,
    jobs.remove_repeated_passages: definitions.WORDS_OUTSIDE_REPEATED_PASSAGES_SQL,
    jobs.find_personal_data: definitions.VALIDATED_PERSONAL_DATA_SQL,
    jobs.audit_filter_orders: definitions.FILTER_ORDER_COUNTS_SQL,
}
JOBS_WITHOUT_DEFINITIONS = (
    jobs.extract_page_text,
    jobs.flag_benchmark_leaks,
    jobs.store_token_ids,
    jobs.remove_similar_lines,
    jobs.encode_sentence_pieces,
    jobs.shard_documents,
    jobs.align_tokenizers,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(spark, data, job):
    expected = pa.table(data.database.sql(JOBS_WITH_DEFINITIONS[job]))
    assert_same_rows(job(spark, data.folder).select(expected.column_names), expected)


@pytest.mark.parametrize("job", [*JOBS_WITH_DEFINITIONS, *JOBS_WITHOUT_DEFINITIONS])
def test_empty_tables_produce_empty_result(spark, tiny, tmp_path, job):
    assert (
        job(spark, tiny.copy_with(tmp_path, documents=[], pages=[]).folder).collect()
        == []
    )


@pytest.mark.parametrize(
    "job, options",
    [
        (jobs.scan_secrets, {}),
        (jobs.apply_quality_rules, {}),
        (jobs.shard_documents, {"shards": 2}),
    ],
)
def test_native_job_plan_has_no_python_udfs_or_cross_joins(
    spark, tiny, monkeypatch, job, options
):
    dfs, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch, "_store", lambda df, path: dfs.append(df) or original_store(df, path)
    )
    dfs.append(job(spark, tiny.folder, **options))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)


def test_each_pipeline_stage_drops_expected_documents(spark, tiny, tmp_path):
    words = random_words(0, 400)
    question = random_text(1, 30)
    texts = [
        " ".join(words) + ".",
        f"Home | News | Contact\n{random_text(2, 50)}\n{random_text(3, 9)}",
        f"{random_text(3, 9)}\n{random_text(4, 50)}",
        "too short.",
        " ".join(words) + ".",
        # The same words with different line breaks, which only document-level deduplication detects.
        "\n".join(
            " ".join(words[start : start + 100]) + "." for start in range(0, 400, 100)
        ),
        f"{random_text(5, 60)} {question.upper()} {random_text(6, 60)}",
    ]
    rows = [
        {"doc_id": i, "text": text, "lang": "xx", "n_chars": len(text)}
        for i, text in enumerate(texts)
    ]
    folder = tiny.copy_with(
        tmp_path, documents=rows, benchmark=[{"item_id": 0, "text": question}]
    ).folder

    documents_df = jobs.read_table(spark, folder, "documents")
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, ([4, 5, 6], [5, 6], [6], [])
    ):
        output_df = stage(spark, documents_df, folder)
        assert output_df.dtypes == documents_df.dtypes
        output_rows = sorted(output_df.collect())
        assert [row.doc_id for row in output_rows] == [0, 1, 2, *expected]
        assert all(row.n_chars == len(row.text) for row in output_rows)
        documents_df = create_local_dataframe(
            spark, output_rows, documents_df.schema.toDDL()
        )
    assert [row.text for row in output_rows[1:]] == [
        f"{random_text(2, 50)}\n{random_text(3, 9)}",
        random_text(4, 50),
    ]

    encoded = sorted(corpus_pipeline.run(spark, folder).collect())
    assert [(r.doc_id, r.n_chars, r.round_trip) for r in encoded] == [
        (r.doc_id, r.n_chars, True) for r in output_rows
    ]


def test_pipeline_deduplicates_documents_with_an_edit_in_every_line(
    spark, tiny, tmp_path
):
    def make_near_duplicate(group, variant):
        lines = (
            random_words(10 * group + line, 8 if line < 2 else 40) for line in range(6)
        )
        return "\n".join(
            " ".join(samples.replace_random_words(line, 99 * variant + i, 1)) + "."
            for i, line in enumerate(lines)
        )

    texts = [
        make_near_duplicate(group, variant)
        for variant in range(5)
        for group in range(3)
    ]
    texts.append(f"{random_text(77, 19)}\n{texts[0].splitlines()[0]}")
    folder = tiny.copy_with(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    ).folder
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    ) == [0, 1, 2]


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_rules", 8),
        ("line_dedup", 6),
        ("near_dedup", 10),
        ("decontamination", 12),
        ("sentencepiece", 12),
    ],
)
def test_stage_handles_edge_case_rows(spark, tiny, name, rows):
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, samples.edge_case_documents(spark), tiny.folder
    ).collect()
    assert len(output_rows) == rows and samples.preserves_extra_columns(output_rows)
    assert Counter(row.doc_id for row in output_rows) <= Counter(
        i for i, _ in samples.EDGE_CASE_ROWS
    )
