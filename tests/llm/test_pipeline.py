"""Tests for the end-to-end corpus pipeline and for corpus queries on sample data. All toxic text is synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_arrow_table, sample_dir, collect_sorted_tuples
from trendlens.llm import queries


def write_tables(data_dir, docs, labels, benchmark_items) -> str:
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    pq.write_table(
        make_arrow_table(benchmark_items, BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_removes_injected_content_and_shards_clean_and_edge_case_rows(
    spark, tmp_path
):
    rng = random.Random(1)
    item = generate_text(rng, 20)
    clean = [generate_text(rng, 120) for _ in range(60)]
    toxic = [f"{generate_text(rng, 60)} idiot moron" for _ in range(20)]
    injected = [
        f"{generate_text(rng, 60)} 1d10t m o r o n",
        clean[0],
        f"{clean[1]} more",
    ]
    injected += [f"{item} too", f"{generate_text(rng, 50)} {item}"]
    docs = make_documents(spark, [*clean, *toxic, *injected])
    docs = make_edge_case_documents(spark).unionByName(
        docs.withColumn("doc_id", docs.doc_id + 100), allowMissingColumns=True
    )
    labels = [(100 + i, 1, int(i >= 60)) for i in range(80)]

    result_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, docs, labels, [(1, item)])
    )
    assert result_df.columns == [*docs.columns, "shard"]
    assert collect_sorted_tuples(
        result_df.filter("doc_id >= 100"), "doc_id", "text"
    ) == [
        *enumerate(clean, 100),
        (184, injected[-1].removesuffix(item)),
    ]
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            result_df.filter("row = 'row'"), "doc_id"
        )
    ] == [1, 4, 5, 6, 7, None, None]


def test_empty_tables_produce_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, make_documents(spark, []), [], [])
        ).count()
        == 0
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path, make_documents(spark, "abc"), [], [])
    work_dir = str(tmp_path / "work")
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    first_filter = "doc_id > 0"
    failing_filter = "if(doc_id = 2, raise_error('stopped'), true)"
    second_filter = "doc_id < 2"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, input_dir, work_dir)
    corpus_pipeline.STAGES[1] = ("second", make_filter_stage(second_filter))
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir, work_dir), "text"
    ) == [("b",)]
    assert stage_calls == [first_filter, failing_filter, second_filter]

    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="belongs to a run"):
        corpus_pipeline.run(
            spark,
            write_tables(tmp_path / "other", make_documents(spark, "d"), [], []),
            work_dir,
        )


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.toxicity_scores, "labels", "toxic = predicted", 0.96),
        (queries.language_predictions, "documents", "lang = lang_pred", 0.99),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, query, table, is_right, least):
    data_dir = sample_dir("sf0.01")
    predictions_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read(spark, data_dir, table), "doc_id")
    )
    assert predictions_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least
