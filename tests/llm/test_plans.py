"""Tests for the physical plans of corpus queries, which determine whether they scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import settings
from wattshed.llm import queries
from wattshed.llm.documents import document_key, select_documents_by_key
from wattshed.llm.exact_dedup import find_exact_duplicates
from wattshed.llm.secret_scan import mask_secrets
from wattshed.session import settled


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_physical_plan


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.source_mixing, queries.sharding]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, plan, odd_corpus, query
):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan(query(spark, odd_corpus))
    )


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.line_dedup, queries.secrets]
)
def test_texts_are_evaluated_in_one_pass_without_shuffle(
    spark, plan, odd_corpus, query
):
    plan_text = plan(query(spark, odd_corpus))
    assert (plan_text.count("Exchange"), plan_text.count("ArrowEvalPython")) == (0, 1)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan_text


def test_secrets_are_scanned_once_and_masked_without_shuffle(spark, plan):
    plan_text = plan(mask_secrets(make_documents_df(spark, [generate_prose(1)])))
    assert (
        plan_text.count("Exchange"),
        plan_text.count("scan("),
        plan_text.count("covered("),
    ) == (0, 1, 1)


def test_deduplication_shuffles_documents_and_keys_once_each(spark, plan):
    docs = make_documents_df(spark, [generate_prose(1), generate_prose(2)])
    assert (
        plan(select_documents_by_key(docs, settled(docs.select(document_key())))).count(
            "Exchange"
        )
        == 2
    )


def test_sharding_shuffles_once_by_partition_id(spark, plan, odd_corpus):
    assert re.findall(r"Exchange (\w+)", plan(queries.sharding(spark, odd_corpus))) == [
        "shufflepartitionidpassthrough"
    ]


def test_filters_do_not_reevaluate_merge_expressions(spark, plan):
    plan_text = plan(
        find_exact_duplicates(
            make_documents_df(spark, list("abcdefgh")).repartition(4), fan_in=2
        )
    )
    assert plan_text.count("partial_collect_list(entries") == 2
    assert not re.search("Filter .*lambdafunction", plan_text)
