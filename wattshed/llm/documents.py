"""Readers for the corpus tables, and column expressions shared by all corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the rated documents: 1 for high quality, 0 for low quality."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", F.col("quality").alias("label"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.struct(doc_id(), F.xxhash64(sanitized_text()).alias("text_hash")).alias(
        "document"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses Spark's much faster ``lower``."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def replace_text(docs: DataFrame, row: Column, text: Column) -> Column:
    """Replace ``text`` in a struct holding a row of ``docs``, and update ``n_chars`` if present."""
    row = row.withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` key. The keys must be distinct.

    Among rows with the same id and text, the one whose other columns sort first is kept. Duplicates
    are pruned map-side before the single shuffle, which the join then reuses.
    """
    dedup_window = Window.partitionBy("document").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    # If the keys' types differed even in nullability, the join would cast them and shuffle again.
    join_key = document_key().cast(keys.schema["document"].dataType).alias("document")
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(keys.select("document"), "document")
        .select("row.*")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids, returning ``text``, ``label`` and the sampling hash ``draw``.

    Labels other than 0 and 1, and labels without a matching document, are ignored. Conflicting labels
    resolve to 0. Only ids are shuffled, and only the sampled ones are broadcast.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select(doc_id(), sanitized_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
