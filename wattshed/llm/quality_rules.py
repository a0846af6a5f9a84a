"""Quality filtering with a decision list: two fixed rules, then rules learned from labelled documents.

The list compiles to a single ``CASE`` expression over each text's statistics. The first matching rule
rejects the document and is reported in the result. Applying the rules requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.decision_list import Condition, Rule, learn_rules
from wattshed.llm.documents import doc_id, sample_labelled_documents, sanitized_text
from wattshed.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio features available to learned rules, as (numerator, denominator) fields of the text statistics.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
_RULE_SCHEMA = "place int, conditions array<struct<feature: string, above: boolean, threshold: double>>"


def learn_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 20_000,
    min_precision: float = 0.8,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that reject documents with ``label`` 0. Return no rules unless both labels are present.

    Args:
        max_documents: maximum size of the labelled sample. Only its statistics are collected.
        min_precision: minimum fraction of the documents rejected by a rule that must have ``label`` 0.
        max_conditions: maximum number of threshold conditions per rule.
    """
    sample_df = sample_labelled_documents(docs_df, labels_df, max_documents).withColumn(
        "counts", text_statistics(F.col("text"))
    )
    features = _build_features(F.col("counts"))
    examples_df = sample_df.withColumns(features).select("draw", "label", *features)
    examples_pdf = (
        examples_df.orderBy(*examples_df.columns)
        .limit(max_documents)
        .toArrow()
        .to_pandas()
    )
    return learn_rules(
        examples_pdf[list(features)],
        examples_pdf["label"] == 0,
        min_precision,
        max_conditions,
    )


def save_rules(spark: SparkSession, rules: Sequence[Rule], path: str) -> None:
    """Write the rules to a new directory as JSON Lines, so they can be reviewed and edited by hand."""
    rows = [
        (position, list(map(astuple, rule.conditions)))
        for position, rule in enumerate(rules)
    ]
    spark.createDataFrame(rows, _RULE_SCHEMA).coalesce(1).write.json(path)


def load_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Load rules written by :func:`save_rules`, ordered by ``place``. A malformed line raises an error."""
    rows = (
        spark.read.json(path, _RULE_SCHEMA, mode="FAILFAST").orderBy("place").collect()
    )
    return [
        Rule(tuple(Condition(*condition) for condition in row.conditions))
        for row in rows
    ]


def evaluate_quality_rules(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules on each row. A null or empty text has all-zero counts and is rejected as too short.

    Returns:
        ``doc_id``, the counts from :func:`~wattshed.llm.text_statistics.text_statistics`,
        ``base_failed`` (whether a fixed rule matched), ``kept``, and ``rejected_by`` (the first matching rule).
    """
    counts = F.col("counts")
    rejected_by = first_matching_rule(counts, rules)
    return docs_df.select(
        doc_id(), text_statistics(sanitized_text()).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        first_matching_rule(counts, ()).isNotNull().alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def drop_rejected(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass :func:`evaluate_quality_rules`, preserving all columns."""
    stats_df = docs_df.select(
        F.struct("*").alias("row"), text_statistics(sanitized_text()).alias("counts")
    )
    return stats_df.where(first_matching_rule(F.col("counts"), rules).isNull()).select(
        "row.*"
    )


def first_matching_rule(counts: Column, rules: Sequence[Rule]) -> Column:
    """Build an expression that returns the description of the first matching rule, or null if none match."""
    word_count = counts["n_words"]
    rejected_by = F.when(word_count < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count,
        f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}",
    )
    features = _build_features(counts)
    for rule in rules:
        rejected_by = rejected_by.when(rule.covers(features), str(rule))
    return rejected_by


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numer] / F.greatest(counts[denom], F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    return ratios | {"n_words": counts["n_words"].cast("double")}
