"""Command-line interface for the corpus operators, using the settings in :mod:`~wattshed.llm.production`.

Each command reads a corpus directory and writes to a new directory. Commands that output documents use
the same corpus layout, so they can be chained in any order. Existing data is never overwritten.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattshed.llm import production, quality_classifier, quality_rules
from wattshed.llm.documents import read_documents, read_quality_labels
from wattshed.llm.exact_dedup import drop_exact_duplicates
from wattshed.llm.line_dedup import strip_shared_lines
from wattshed.llm.line_index import build_line_index
from wattshed.llm.mixing import MixConfig, mix_documents
from wattshed.llm.packing import assemble_sequences, pack_pieces
from wattshed.llm.personal_data import find_personal_data
from wattshed.llm.secret_scan import mask_secrets
from wattshed.llm.sharding import ShardingConfig, write_shards
from wattshed.llm.simhash import drop_near_duplicates
from wattshed.llm.spans import MASK, mask_spans
from wattshed.session import build_session
from wattshed.sources.tables import table_path

# A job either returns the documents to write, or writes its own output and returns None.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, building a Spark session if ``spark`` is not provided."""
    options = _build_parser().parse_args(argv)
    try:
        docs = options.job(
            read_documents(spark or build_session(), options.corpus), options
        )
        if docs is not None:
            docs.write.parquet(table_path(options.out, "documents"))
    except AnalysisException as error:
        sys.exit(f"wattshed.llm: {error}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m wattshed.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, **defaults: int | float | str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "corpus",
            help="folder with documents.parquet and, to learn from, labels.parquet",
        )
        subparser.add_argument("out", help="new folder for the result")
        for option, value in defaults.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        subparser.set_defaults(job=job)
        return subparser

    add_command("learn-rules", _learn_rules)
    add_command("apply-rules", _apply_rules).add_argument(
        "rules", help="what learn-rules wrote"
    )
    add_command("train-model", _train_model)
    apply_model_parser = add_command(
        "apply-model", _apply_model, min_score=production.MIN_QUALITY_SCORE
    )
    apply_model_parser.add_argument("model", help="what train-model wrote")
    add_command("dedup", _dedup)
    add_command(
        "near-dedup",
        _near_dedup,
        shingle_words=production.SHINGLE_WORDS,
        max_bits=production.MAX_HAMMING_DISTANCE,
    )
    add_command(
        "line-dedup",
        _line_dedup,
        min_chars=production.MIN_LINE_CHARS,
        min_documents=production.MIN_LINE_DOCUMENTS,
    )
    add_command("mask-personal", _mask_pii, mask=MASK)
    add_command("mask-secrets", _mask_secrets, mask=MASK)
    mix_parser = add_command(
        "mix",
        _mix,
        scale=production.MIX_SCALE,
        max_epochs=production.MAX_EPOCHS,
        seed=0,
    )
    mix_parser.add_argument("weights", help="CSV file with the header source,weight")
    add_command("shard", _shard, shards=production.NUM_SHARDS)
    add_command("pack", _pack).add_argument(
        "--tokenizer-dir", help="default: $TOKENIZER_DIR"
    )
    return parser


def _learn_rules(docs: DataFrame, options: Namespace) -> None:
    """Learn quality rules from the labelled documents, and write them as JSON lines."""
    rules = quality_rules.learn_quality_rules(
        docs, read_quality_labels(docs.sparkSession, options.corpus)
    )
    quality_rules.save_rules(docs.sparkSession, rules, options.out)


def _apply_rules(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that pass both the built-in and the saved quality rules."""
    return quality_rules.drop_rejected(
        docs, quality_rules.load_rules(docs.sparkSession, options.rules)
    )


def _train_model(docs: DataFrame, options: Namespace) -> None:
    """Train the quality classifier on the labelled documents, and write its weights."""
    model = quality_classifier.train_quality_model(
        docs, read_quality_labels(docs.sparkSession, options.corpus)
    )
    quality_classifier.save_model(docs.sparkSession, model, options.out)


def _apply_model(docs: DataFrame, options: Namespace) -> DataFrame:
    """Score documents with a saved classifier and keep those that meet the minimum score."""
    model = quality_classifier.load_model(docs.sparkSession, options.model)
    return quality_classifier.drop_low_scores(docs, model, options.min_score)


def _dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(docs, production.DEDUP_KEEP_STRATEGY)


def _near_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster."""
    return drop_near_duplicates(docs, options.shingle_words, options.max_bits)


def _line_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in only one document."""
    return strip_shared_lines(
        docs, build_line_index(docs, options.min_chars), options.min_documents
    )


def _mask_pii(docs: DataFrame, options: Namespace) -> DataFrame:
    """Mask addresses, card and phone numbers, and identifiers learned from their context."""
    return mask_spans(docs, find_personal_data(docs), options.mask)


def _mask_secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Mask passwords, tokens and keys."""
    return mask_secrets(docs, mask=options.mask)


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Downsample, upsample or truncate documents so each source has its target share of words."""
    weights_df = docs.sparkSession.read.csv(
        options.weights,
        "source string, weight double",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return mix_documents(
        docs, MixConfig(weights_df, options.scale, options.max_epochs, options.seed)
    )


def _shard(docs: DataFrame, options: Namespace) -> None:
    """Write the documents as shuffled shards of roughly equal byte size."""
    write_shards(docs, options.out, ShardingConfig(options.shards))


def _pack(docs: DataFrame, options: Namespace) -> None:
    """Write packed training sequences with their token ids and source documents."""
    packed_df = pack_pieces(
        production.pieces(docs, options.tokenizer_dir), production.SEQUENCE_LENGTH
    )
    assemble_sequences(packed_df).write.parquet(options.out)
