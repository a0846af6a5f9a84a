"""Run corpus pipeline stages with checkpoints, so that a failed multi-day run loses only its current stage."""

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.frames import union_with_label
from wattshed.llm import production
from wattshed.llm.documents import read_documents, sanitized_text
from wattshed.sources.tables import table_path
from wattshed.storage.files import Folder
from wattshed.storage.table import Table

# A stage takes a Spark session, the previous stage's output documents, and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order, and return the input ``documents`` and each stage's output by name.

    Outputs are checkpointed under ``work_dir``, and a completed checkpoint is reused if its input is
    unchanged. All stages rerun if the production settings change, or if the path or size of the
    documents or labels changes. Nothing is overwritten or deleted.
    """
    docs = read_documents(spark, data_dir)
    input_fingerprint = _fingerprint_input(spark, data_dir)
    results = {"documents": docs}
    for name, stage in stages:
        checkpoint = Table(spark, f"{work_dir}/{name}")
        metadata = {"input": input_fingerprint}
        if checkpoint.notes != metadata:
            checkpoint.replace(stage(spark, docs, data_dir), metadata, rebalance=False)
        results[name] = docs = checkpoint.read()
        input_fingerprint = checkpoint.origin
    return results


def summarize_yield_by_source(results: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate ``documents`` and ``text_bytes`` per ``source`` after each ``stage``, numbered by ``step``.

    Null sources form their own group. A source with no documents left after a stage has no row for that stage.
    """
    size = F.octet_length(sanitized_text()).alias("size")
    sizes_by_stage = {
        name: docs.select(F.lit(step).alias("step"), "source", size)
        for step, (name, docs) in enumerate(results.items())
    }
    aggregations = F.count("*").alias("documents"), F.sum("size").alias("text_bytes")
    return (
        union_with_label("stage", sizes_by_stage)
        .groupBy("step", "stage", "source")
        .agg(*aggregations)
    )


def _fingerprint_input(spark: SparkSession, data_dir: str) -> str:
    tables = (
        Folder(spark, table_path(data_dir, name)) for name in ("documents", "labels")
    )
    settings = {
        name: value for name, value in vars(production).items() if name.isupper()
    }
    return sha256(
        repr(
            (settings, [(table.absolute_path(), table.size()) for table in tables])
        ).encode()
    ).hexdigest()
