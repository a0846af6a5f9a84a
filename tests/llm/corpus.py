"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row key size kept rank range counts spans fingerprint repeat label length target".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ straße K",
    "école i̇stanbul σίσυφος STRASSE k",
    "no break spaces\x1cand\x85controls \x00 😀 é",
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words, separated by spaces or newlines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_junk_text(seed: int) -> str:
    """Generate low-quality text with excess symbols, all caps or repeated words, depending on the seed."""
    if seed % 3 == 0:
        return re.sub(
            r"\S+",
            lambda match: match[0] + "#$%&"[len(match[0]) % 4] * 3,
            generate_prose(seed),
        )
    if seed % 3 == 1:
        return re.sub(
            r"\S+", lambda match: match[0].upper() + "!!", generate_prose(seed)
        )
    return re.sub(
        r"\S+", lambda match: " ".join([match[0]] * 4), generate_prose(seed, 20)
    )


def table(
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> pa.Table:
    columns = {
        "doc_id": list(range(len(texts)) if ids is None else ids),
        "text": texts,
        "lang": [None if i % 7 == 0 else "xx" for i in range(len(texts))],
        "source": ["web"] * len(texts) if sources is None else list(sources),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(columns, DOCUMENTS_SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    return spark.createDataFrame(table(texts, **columns))


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in labels]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, LABELS_SCHEMA)
    ).withColumnRenamed("quality", "label")


def write_corpus(
    corpus_dir: Path,
    docs: pa.Table,
    labels: Iterable[tuple[int | None, int | None]] = (),
) -> str:
    pq.write_table(docs, corpus_dir / "documents.parquet")
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in labels]
    pq.write_table(
        pa.Table.from_pylist(rows, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
