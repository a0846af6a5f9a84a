"""Tests for exact deduplication: the merge tree at several depths and duplicate removal."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_tuples
from wattshed.llm import exact_dedup
from wattshed.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


@pytest.mark.parametrize(
    ("keep", "fan_in", "runs"), [("largest", 2, 5), ("smallest", 4, 19)]
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, keep, fan_in, runs
):
    rng = random.Random(1)
    texts = ["hot" if i % 3 == 0 else f"Text {rng.randrange(150)}" for i in range(600)]
    docs = make_documents_df(spark, texts, ids=range(-300, 300)).repartition(runs)
    duplicates_df = find_exact_duplicates(docs, keep, fan_in, segment_entries=8)

    ids_by_text = {
        text: [i - 300 for i, other in enumerate(texts) if other == text]
        for text in set(texts)
    }
    select_keep_id = max if keep == "largest" else min
    expected = [
        (i - 300, select_keep_id(ids_by_text[text]), len(ids_by_text[text]))
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(duplicates_df, "doc_id", "keep_id", "group_size")
        == expected
    )


def test_hash_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.lit("ab" * 32))
    duplicates_df = find_exact_duplicates(
        make_documents_df(spark, ["left", "lift", "LEFT"]).repartition(3)
    )
    assert collect_sorted_tuples(duplicates_df, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_keeps_exactly_one_row_per_text(spark):
    texts = ["É", "é", "a", "A", "a", None, "", "b", "b", "c"]
    docs = make_documents_df(spark, texts, ids=[1, 1, 2, 2, None, 3, 4, None, None, 2])
    deduped_df = drop_exact_duplicates(
        docs.withColumn("tags", F.create_map(F.lit("k"), F.lit(1)))
    )
    assert deduped_df.columns == [*docs.columns, "tags"]
    expected = [(1, "é"), (1, "é"), (2, "a"), (2, "c"), (4, ""), (None, "b")]
    assert (
        collect_sorted_tuples(deduped_df.select("doc_id", F.lower("text"))) == expected
    )


def test_fan_in_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        find_exact_duplicates(make_documents_df(spark, []), fan_in=3)
