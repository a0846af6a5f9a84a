"""An index of lines shared across documents, stored as sharded perfect hashes over compact arrays.

A line's key is the line after trimming whitespace and ASCII lowercasing. Spark counts the documents
per 128-bit hash of the key. Each shard of these hashes then gets a minimal perfect hash, whose slots
index three arrays: a 64-bit fingerprint that rejects unindexed lines, the document count, and the
largest ``doc_id`` containing the line (its owner). This takes 21 bytes per line, regardless of length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wattshed.llm.documents import doc_id, sanitized_text
from wattshed.llm.perfect_hash import PerfectHash
from wattshed.llm.words import iter_chunks
from wattshed.session import settled

MAX_SHARDS = 65_536

# The dtype of each shard array. Each array is stored as one binary column.
_ARRAY_DTYPES = {
    "bitmap": "<u8",
    "levels": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "owners": "<i8",
}
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class LineHashes:
    """The text index, line number and high and low hash halves of each line whose key meets the minimum length."""

    text: np.ndarray
    line: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, min_chars: int, once_per_text: bool = False
    ) -> "LineHashes":
        positions, digests = [], []
        for text_index, text in enumerate(texts.cast(pa.large_binary())):
            seen = set()
            for line_number, line in enumerate(text.as_py().lower().split(b"\n")):
                key = line.strip()
                if (
                    len(key) >= min_chars
                    and key not in seen
                    and len(key.decode()) >= min_chars
                ):
                    positions.append((text_index, line_number))
                    digests.append(xxh3_128_digest(key))
                    if once_per_text:
                        seen.add(key)
        hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        return cls(*np.array(positions, np.int32).reshape(-1, 2).T, *hash_halves)


@dataclass(frozen=True)
class Shard:
    """One index shard, deserialized for lookups within a task."""

    hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def load(cls, row: Mapping[str, Any]) -> "Shard":
        bitmap, levels, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(PerfectHash.of(bitmap, levels), *arrays)

    def is_surplus(
        self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines that appear in at least ``min_documents`` documents and have a different owner."""
        slots = self.hash.slots(high.view(np.uint64), low.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == low)
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """An index of lines with at least ``min_chars`` code points that appear in more than one document.

    Attributes:
        shards: one materialized row per non-empty shard. A line's shard is the high half of its
            hash modulo ``shard_count``.
        size: measured total size of all arrays, in bytes.
    """

    shards: DataFrame
    shard_count: int
    size: int
    min_chars: int


def owner_id() -> Column:
    """Return ``doc_id`` for ownership comparisons, with null mapped to the minimum long value."""
    return F.coalesce(doc_id(), F.lit(-(2**63))).alias("holder")


def build_line_index(
    docs: DataFrame, min_chars: int, shard_lines: int = 50_000
) -> LineIndex:
    """Count the documents per line, and index the shared lines in shards of about ``shard_lines``.

    Counts are aggregated map-side, so a line in every document shuffles only one row per task. Lines
    found in a single document are not stored: an index miss implies a count of 1.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["holder"].to_numpy()
            for chunk in iter_chunks(batch["text"]):
                lines = LineHashes.of(chunk, min_chars, once_per_text=True)
                yield pa.record_batch(
                    {
                        "high": lines.high,
                        "low": lines.low,
                        "holder": doc_ids[lines.text],
                    }
                )
                doc_ids = doc_ids[len(chunk) :]

    line_hashes = docs.select(owner_id(), sanitized_text()).mapInArrow(
        hash_lines, "high long, low long, holder long"
    )
    line_counts = line_hashes.groupBy("high", "low").agg(
        F.count("*").alias("count"), F.max("holder").alias("owner")
    )
    shared_lines = settled(line_counts.filter("count > 1"))

    shard_count = min(shared_lines.count() // shard_lines + 1, MAX_SHARDS)
    by_shard = shared_lines.withColumn(
        "shard", F.pmod("high", F.lit(shard_count))
    ).groupBy("shard")
    schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in _ARRAY_DTYPES), "size long"]
    )
    shards = settled(by_shard.applyInArrow(_build_shard, schema))
    return LineIndex(
        shards, shard_count, shards.agg(F.sum("size")).first()[0] or 0, min_chars
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low, counts, owners = (
        lines[name].to_numpy() for name in ("high", "low", "count", "owner")
    )
    hash_halves = high.view(np.uint64), low.view(np.uint64)
    perfect_hash = PerfectHash.build(*hash_halves)
    order = np.argsort(perfect_hash.slots(*hash_halves))
    arrays = (
        perfect_hash.bitmap,
        perfect_hash.levels,
        low[order],
        np.minimum(counts, _MAX_COUNT)[order],
        owners[order],
    )
    serialized = {
        name: array.astype(dtype).tobytes()
        for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
    }
    size_bytes = sum(map(len, serialized.values()))
    return pa.Table.from_pylist(
        [{"shard": lines["shard"][0].as_py(), **serialized, "size": size_bytes}]
    )
