"""Tests for source mixing: per-source targets, word budgets and output documents."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.support import settings, collect_sorted_tuples
from wattshed.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_documents,
    plan_mix,
)
from wattshed.session import settled

JOIN_STRATEGIES = pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, -1], ids=["broadcast", "salted"]
)


def weights(spark, source_weights: dict):
    return spark.createDataFrame(
        pa.table(
            {"source": list(source_weights), "weight": list(source_weights.values())}
        )
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["😀", None, "￿", "a", "B", "a", ""]
    weights_df = assign_round_robin_weights(
        make_documents_df(spark, [""] * 7, sources=sources), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "￿": 5,
        "😀": 2,
        None: 1,
    }


def test_redistributed_excess_can_cap_another_source(spark):
    docs = make_documents_df(
        spark,
        ["w " * 10, "w " * 40, "w " * 150, ""],
        sources=["a", "b", None, "silent"],
    )
    config = MixConfig(
        weights(spark, {"a": 5, "b": 2, None: 1, "silent": 1}), scale=1.5, max_epochs=2
    )
    plan = collect_sorted_tuples(plan_mix(docs, config), "doc_id", "target", "taken")
    assert plan == [(0, 20, 20), (1, 80, 80), (2, 200, 200), (3, 0, 0)]


def test_unweighted_source_is_excluded_even_if_budget_is_unmet(spark):
    docs = make_documents_df(spark, ["a b", "c d e"], sources=["listed", "other"])
    assert collect_by_id(
        plan_mix(docs, MixConfig(weights(spark, {"listed": 1}))), "taken"
    ) == {0: 2, 1: 0}


@JOIN_STRATEGIES
def test_output_matches_plan_regardless_of_partitioning(spark, max_broadcast_bytes):
    texts = [" " + generate_prose(i, 5 + i % 40) for i in range(200)] + [
        generate_prose(0, 30_000),
        None,
    ]
    sources = [("hot", "small", "hot", None)[i % 4] for i in range(200)] + [
        "long",
        "hot",
    ]
    docs = make_documents_df(spark, texts, sources=sources)
    config = MixConfig(
        weights(spark, {"hot": 1, "small": 1, None: 0.3, "long": 9}),
        scale=0.5,
        max_epochs=3,
    )
    plan = collect_by_id(plan_mix(docs, config), "taken")
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        mixed_rows = mix_documents(
            docs.repartition(5), config, max_broadcast_bytes
        ).collect()

    word_counts = Counter()
    for row in mixed_rows:
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == +Counter(plan)
    assert (
        Counter(
            row.source for row in mixed_rows if row.text != texts[row.doc_id]
        ).most_common(1)[0][1]
        == 1
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2


@JOIN_STRATEGIES
def test_budget_cutoff_within_duplicates_or_at_document_or_epoch_boundary(
    spark, max_broadcast_bytes
):
    texts = ["a b c"] * 4 + ["d e", "f g"] + ["h i j k", " "]
    docs = make_documents_df(
        spark,
        texts,
        ids=[None] * 4 + [1, 2, 3, 4],
        sources=[None] * 4 + ["x", "x", "y", "y"],
    )
    config = MixConfig(
        weights(spark, {None: 16, "x": 6, "y": 8}), scale=1.5, max_epochs=2
    )
    text_counts = Counter(
        row.text for row in mix_documents(docs, config, max_broadcast_bytes).collect()
    )
    assert sorted([text_counts.pop("d e"), text_counts.pop("f g")]) == [1, 2]
    assert text_counts == {"a b c": 5, "a": 1, "h i j k": 2}


def test_scans_texts_once_without_shuffle_after_computing_cutoffs(spark, capsys):
    docs = settled(make_documents_df(spark, [generate_prose(i) for i in range(9)]))
    mixed_df = mix_documents(docs, MixConfig(weights(spark, {"web": 1}), scale=0.5))
    assert len(mixed_df.collect()) == 5
    mixed_df.explain()
    executed_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        "Exchange hashpartitioning" not in executed_plan
        and executed_plan.count("FileScan parquet [doc_id") == 1
    )
