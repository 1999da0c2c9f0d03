"""Tests for the corpus operator CLI. All credentials and personal data are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents
from tests.support import make_arrow_table, collect_sorted_tuples
from trendlens.llm.__main__ import main
from trendlens.llm.spans import SPANS_TYPE

TEXTS = ["write to ann@example.org", "password=hunter22", None]


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(
        make_documents(spark, TEXTS).toArrow(), tmp_path / "documents.parquet"
    )
    for table in ("marked_secrets", "marked_personal_data"):
        pq.write_table(
            make_arrow_table([], f"text string, spans {SPANS_TYPE}"),
            tmp_path / f"{table}.parquet",
        )

    def run_job(job: str):
        main([job, str(tmp_path), str(tmp_path / job)])
        return spark.read.parquet(str(tmp_path / job / "result"))

    return run_job


def test_redact_preserves_columns_and_replaces_original_text(run):
    redacted_df = run("redact")
    assert redacted_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    expected = [(0, "write to [EMAIL]", 16), (1, TEXTS[1], 17), (2, None, 0)]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == expected


def test_secrets_outputs_offsets_without_secret_values(run):
    assert collect_sorted_tuples(run("secrets")) == [(1, "assign", 0, 17)]


def test_every_document_gets_a_fingerprint(run):
    assert collect_sorted_tuples(
        run("fingerprints").selectExpr("doc_id", "left(fingerprint, 2)")
    ) == [(i, "8:") for i in range(3)]


def test_written_shards_match_result_assignments(spark, run, tmp_path):
    assignments = collect_sorted_tuples(run("shards"), "doc_id", "shard")
    assert assignments == collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards/documents")), "doc_id", "shard"
    )
    assert len(assignments) == len(TEXTS)
