"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve their input columns. See :mod:`wattshed.llm` for how edge-case rows are handled.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattshed.llm import production
from wattshed.llm.exact_dedup import drop_exact_duplicates
from wattshed.llm.mixing import mix_documents
from wattshed.llm.quality_rules import drop_rejected
from wattshed.llm.simhash import drop_near_duplicates
from wattshed.llm.stages import Stage, run_stages, summarize_yield_by_source
from wattshed.session import build_session, new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the fixed rules, which also reject null and empty texts, and rules learned from ``sf_dir`` labels."""
    return drop_rejected(docs, production.learn_rules_from_dir(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id, even if that row is duplicated."""
    return drop_exact_duplicates(docs, production.DEDUP_KEEP_STRATEGY)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate cluster, even if that row is duplicated."""
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample or truncate documents so each source, including null, meets its target word count."""
    return mix_documents(docs, production.build_mix_config(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's pieces to sequences. Upsampled documents are packed once per occurrence."""
    return production.build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet in the shared scratch space."""
    *_, manifest_df = run_stages(
        spark, STAGES, sf_dir, new_scratch_path(spark, "pipeline")
    ).values()
    return manifest_df


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, creating a session if ``spark`` is not provided."""
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new Parquet folder for the place of every piece")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results; name it again to resume a run",
    )
    parser.add_argument(
        "--report", help="new Parquet folder for what each stage leaves of each source"
    )
    args = parser.parse_args(argv)

    spark = spark or build_session()
    stage_outputs = run_stages(
        spark, STAGES, args.data, args.work or new_scratch_path(spark, "pipeline")
    )
    _, manifest_df = stage_outputs.popitem()
    manifest_df.write.parquet(args.out)
    if args.report:
        summarize_yield_by_source(stage_outputs).write.parquet(args.report)


if __name__ == "__main__":
    main()
