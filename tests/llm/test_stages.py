"""Tests for resuming from stage checkpoints and for the per-stage yield report."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, write_corpus
from tests.support import fail_commits, collect_sorted_tuples
from wattshed.llm import production
from wattshed.llm.stages import run_stages, summarize_yield_by_source


@pytest.fixture
def corpus(tmp_path) -> str:
    return write_corpus(
        tmp_path, table(["a", "éé", None, "dddd"], sources=["web", None, "web", "news"])
    )


@pytest.fixture
def run(spark, corpus, tmp_path):
    """Provide a two-stage runner that reuses one work directory and returns the executed stage names and all results."""

    def run_pipeline() -> tuple[list[str], dict]:
        def make_filter_stage(name: str, excluded_id: int):
            def stage(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(F.col("doc_id") != excluded_id)

            return name, stage

        executed_stages = []
        return executed_stages, run_stages(
            spark,
            [make_filter_stage("first", 3), make_filter_stage("second", 0)],
            corpus,
            str(tmp_path / "work"),
        )

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(run):
    with fail_commits("second"):
        run()
    for expected in (["second"], []):
        executed_stages, results = run()
        assert (
            executed_stages,
            collect_sorted_tuples(results["second"], "doc_id"),
        ) == (expected, [(1,), (2,)])


def test_changed_documents_labels_or_settings_invalidate_checkpoints(
    run, tmp_path, monkeypatch
):
    run()
    for apply_change in (
        lambda: write_corpus(tmp_path, table(list("abcde"))),
        lambda: write_corpus(tmp_path, table(list("abcde")), [(1, 1)]),
        lambda: monkeypatch.setattr(production, "MAX_EPOCHS", 3),
    ):
        apply_change()
        executed_stages, results = run()
        assert (
            executed_stages,
            collect_sorted_tuples(results["second"], "doc_id"),
        ) == (["first", "second"], [(1,), (2,), (4,)])


def test_reports_yield_by_stage_and_source(run):
    assert collect_sorted_tuples(summarize_yield_by_source(run()[1])) == [
        (0, "documents", "news", 1, 4),
        (0, "documents", "web", 2, 1),
        (0, "documents", None, 1, 4),
        (1, "first", "web", 2, 1),
        (1, "first", None, 1, 4),
        (2, "second", "web", 1, 0),
        (2, "second", None, 1, 4),
    ]
