"""Queries that run each corpus operator with production settings on a directory's full ``documents`` table.

Results contain checksums instead of texts and token ids, so runs are cheap to store and compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm import identifiers, production, secret_scan
from wattshed.llm.documents import read_documents, read_quality_labels, sanitized_text
from wattshed.llm.exact_dedup import find_exact_duplicates
from wattshed.llm.line_dedup import drop_shared_lines
from wattshed.llm.line_index import build_line_index
from wattshed.llm.mixing import plan_mix
from wattshed.llm.personal_data import find_personal_data
from wattshed.llm.quality_classifier import score_quality, train_quality_model
from wattshed.llm.quality_rules import evaluate_quality_rules
from wattshed.llm.sharding import ShardingConfig, assign_shards
from wattshed.llm.simhash import find_near_duplicates
from wattshed.llm.spans import format_spans, filter_spans_by_kind


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the largest id among documents with identical text."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), production.DEDUP_KEEP_STRATEGY
    ).drop("document")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, using a model trained with one of five folds held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % production.NUM_FOLDS == 0
    docs_df = read_documents(spark, data_dir)
    model = train_quality_model(
        docs_df, read_quality_labels(spark, data_dir).filter(~is_held_out)
    )
    predicted_label = (F.col("score") >= production.MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped per document and the SHA-256 of the remaining text."""
    docs_df = read_documents(spark, data_dir)
    line_index = build_line_index(docs_df, production.MIN_LINE_CHARS)
    cleaned_df = drop_shared_lines(docs_df, line_index, production.MIN_LINE_DOCUMENTS)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    docs_df = read_documents(spark, data_dir)
    clusters_df = find_near_duplicates(
        docs_df, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's target."""
    docs_df = read_documents(spark, data_dir)
    return plan_mix(docs_df, production.build_mix_config(docs_df))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's email and IP addresses, card and phone numbers, and identifiers learned from context."""
    return _summarize_spans(
        find_personal_data(read_documents(spark, data_dir)), identifiers.KINDS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the outcome of the fixed and learned quality rules."""
    evaluated_df = evaluate_quality_rules(
        read_documents(spark, data_dir),
        production.learn_rules_from_dir(spark, data_dir),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the CRC-32 of its text after sharding.

    Shards are balanced by size in bytes, so adding a shard would move rows between all of them.
    ``grown_shard`` is therefore always null.
    """
    sharded_df = assign_shards(
        read_documents(spark, data_dir), ShardingConfig(production.NUM_SHARDS)
    )
    return sharded_df.select("row.doc_id", "row.text", "size", "shard", "slot").select(
        "doc_id",
        "size",
        F.crc32(sanitized_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each tokenized document."""
    return production.build_packing_manifest(read_documents(spark, data_dir))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, tokens and keys in each document."""
    return _summarize_spans(
        secret_scan.find_secrets(read_documents(spark, data_dir)), secret_scan.KINDS
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a SHA-256 of the fixed-pattern spans, plus a formatted list of all spans."""
    spans = F.col("spans")
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
