"""Production settings for building the training corpus, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.decision_list import Rule
from wattshed.llm.documents import read_documents, read_quality_labels
from wattshed.llm.mixing import MixConfig, assign_round_robin_weights
from wattshed.llm.packing import pack_pieces
from wattshed.llm.quality_rules import learn_quality_rules
from wattshed.llm.tokens import load_tokenizer, tokenize_documents

DEDUP_KEEP_STRATEGY = "largest"

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

MIN_LINE_CHARS = 40
MIN_LINE_DOCUMENTS = 5

NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 16

# This tokenizer drops whitespace, so it can be applied word by word.
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096


def learn_rules_from_dir(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Learn quality rules from the labelled documents in ``data_dir``."""
    return learn_quality_rules(
        read_documents(spark, data_dir), read_quality_labels(spark, data_dir)
    )


def build_mix_config(docs_df: DataFrame) -> MixConfig:
    """Build the training mix weights and limits for the sources in ``docs_df``."""
    return MixConfig(
        assign_round_robin_weights(docs_df, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def pieces(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit the training sequence length."""
    tokenizer = load_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    return tokenize_documents(
        docs_df, tokenizer, SEQUENCE_LENGTH, EOD_TOKEN_ID, by_word=True
    )


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with their CRC-32 checksum."""
    checksummed_df = (
        pieces(docs_df, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(checksummed_df, SEQUENCE_LENGTH)
