"""Tests for the input text normalization that all operators rely on."""

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, lower
from wattshed.llm.documents import ascii_lower, sanitized_text
from wattshed.llm.secret_scan import find_secrets


def test_lowercases_only_ascii_letters(spark):
    lowercased_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "text", ascii_lower(sanitized_text())
    )
    assert collect_by_id(lowercased_df, "text") == dict(
        enumerate(map(lower, EDGE_CASE_TEXTS))
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The invalid byte and the credential are synthetic test data.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"\xff token=abcdef").cast("string").alias("text"),
    )
    assert [span[:3] for span in find_secrets(docs).first().spans] == [
        ("assign", 2, 14)
    ]
