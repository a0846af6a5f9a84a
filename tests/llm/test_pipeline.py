"""Tests for the individual corpus pipeline stages and the end-to-end run."""

from collections import Counter
from functools import partial

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import lower, split_words
from tests.llm.test_queries import best_fit_packing
from tests.support import collect_sorted_tuples
from wattshed.llm.documents import read_documents
from wattshed.session import run_concurrently, settled


def test_stages_transform_documents_and_preserve_intermediate_schema(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus)
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = settled(stage(spark, docs, odd_corpus))
        stage_outputs[name] = docs.toArrow().to_pylist()
    filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs.values()

    def count_ids(rows: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in rows)

    assert count_ids(filtered).keys() & range(200) == {
        doc_id for doc_id in range(80) if doc_id % 4
    }
    assert Counter(lower(row["text"]) for row in exact_deduped) == Counter(
        {lower(row["text"]) for row in filtered}
    )
    assert count_ids(filtered) - count_ids(exact_deduped) == Counter(
        [1, 300, 9, 9, 10, None, -(2**63)]
    )
    assert count_ids(exact_deduped) - count_ids(near_deduped) == Counter([303])

    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 3
        and count_ids(mixed).keys() <= count_ids(near_deduped).keys()
    )
    assert {row["key"] for row in mixed} == {"key"}
    best_fit_packing(packed, mixed)


def test_filtering_stages_handle_edge_cases_in_isolation(spark, odd_corpus):
    def run_stage(stage) -> list[dict]:
        result = stage(spark, docs, odd_corpus)
        assert result.dtypes == docs.dtypes
        return result.toArrow().to_pylist()

    docs = read_documents(spark, odd_corpus)
    input_rows = docs.toArrow().to_pylist()
    exact_deduped, near_deduped, mixed = run_concurrently(
        spark, *(partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES[1:4])
    )
    assert all(row in input_rows for row in exact_deduped + near_deduped)
    assert sorted(lower(row["text"]) for row in exact_deduped) == sorted(
        {lower(row["text"]) for row in input_rows}
    )

    fingerprints = {row["text"]: brute_force.simhash(row["text"]) for row in input_rows}
    roots = brute_force.connected_components(
        fingerprints.values(),
        brute_force.find_hamming_pairs(list(fingerprints.values()), 2),
    )
    assert sorted(roots[fingerprints[row["text"]]] for row in near_deduped) == sorted(
        set(roots.values())
    )

    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (input_rows, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 3 and all(
        split_words(row["text"]) for row in mixed
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    packed = corpus_pipeline.run(spark, empty_corpus)
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed.isEmpty()


def test_cli_reports_yield_and_resumes_without_recomputing(spark, odd_corpus, tmp_path):
    first_output, second_output, work_dir, report_dir = (
        str(tmp_path / name) for name in ("first", "second", "work", "report")
    )
    corpus_pipeline.main([odd_corpus, first_output, "--work", work_dir], spark)
    checkpoint_paths = set(tmp_path.glob("work/**/*"))
    corpus_pipeline.main(
        [odd_corpus, second_output, "--work", work_dir, "--report", report_dir], spark
    )

    packed = spark.read.parquet(second_output)
    assert set(
        tmp_path.glob("work/**/*")
    ) == checkpoint_paths and collect_sorted_tuples(packed) == collect_sorted_tuples(
        spark.read.parquet(first_output)
    )
    doc_counts = dict(
        spark.read.parquet(report_dir).groupBy("stage").sum("documents").collect()
    )
    assert (
        doc_counts["documents"]
        == read_documents(spark, odd_corpus).count()
        > doc_counts["quality_rules"]
        > doc_counts["exact_dedup"]
    )
    assert doc_counts["source_mixing"] == packed.filter("piece = 0").count()
