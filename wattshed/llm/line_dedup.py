"""Deduplicate lines across documents by probing a :mod:`~wattshed.llm.line_index`.

Lines are never joined. If the index's measured size is within the broadcast threshold, it is
broadcast and probed locally. Otherwise it stays sharded, and line hashes are shuffled to their
shards. Both strategies probe the same arrays and give the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.documents import doc_id, document_key, sanitized_text, replace_text
from wattshed.llm.line_index import LineHashes, LineIndex, Shard, owner_id
from wattshed.llm.words import lengths_to_offsets, iter_chunks
from wattshed.session import settled

MAX_BROADCAST_BYTES = 32 << 20

_PROBES_PER_TASK = 500_000
_DOCUMENT_KEY_DDL = "document struct<doc_id: long, text_hash: long>"


def drop_shared_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop indexed lines found in at least ``min_documents`` documents, except from their owner.

    A line's owner is the largest ``doc_id`` that contains it, and keeps every occurrence of it.
    Lines end at ``\\n``; a null or empty text is one empty line. Duplicate rows each count as a
    document, and all rows with the owner's id keep the line.

    Returns:
        One row per document: ``doc_id``, the remaining ``text``, the original ``n_lines``, and ``n_dropped``.
    """
    deduplicated = _deduplicate_lines(
        docs.select(doc_id(), sanitized_text()),
        index,
        min_documents,
        max_broadcast_bytes,
    )
    counts = F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast(
        "long"
    ).alias("n_dropped")
    return deduplicated.select("doc_id", "text", *counts)


def strip_shared_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop lines as in :func:`drop_shared_lines`, preserving all rows and columns and updating ``n_chars``."""
    texts = docs.select(doc_id(), sanitized_text(), F.struct("*").alias("row"))
    deduplicated = _deduplicate_lines(texts, index, min_documents, max_broadcast_bytes)
    return deduplicated.select(
        replace_text(docs, F.col("row"), F.col("text")).alias("row")
    ).select("row.*")


def _deduplicate_lines(
    texts: DataFrame, index: LineIndex, min_documents: int, max_broadcast_bytes: int
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding the original ``lines`` and the ``dropped`` line numbers."""
    if min_documents < 2:
        raise ValueError("a shared line is in at least 2 documents")
    probe_fn = (
        _probe_broadcast_index
        if index.size <= max_broadcast_bytes
        else _probe_sharded_index
    )
    probed = probe_fn(texts, index, min_documents).withColumn(
        "lines", F.split("text", "\n")
    )

    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    return probed.withColumn(
        "text", F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    )


def _probe_broadcast_index(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the ``dropped`` line numbers, broadcasting the index to avoid a shuffle."""
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    min_chars = index.min_chars
    shard_count = index.shard_count

    def find_duplicate_lines(
        shards: dict[int, Shard], texts: pa.Array, doc_ids: np.ndarray
    ) -> pa.Array:
        lines = LineHashes.of(texts, min_chars)
        shard_ids = lines.high % shard_count
        is_duplicate = np.zeros(len(lines.high), bool)
        for shard_id, shard in shards.items():
            idx = np.flatnonzero(shard_ids == shard_id)
            is_duplicate[idx] = shard.is_surplus(
                lines.high[idx], lines.low[idx], doc_ids[lines.text[idx]], min_documents
            )
        offsets = lengths_to_offsets(
            np.bincount(lines.text[is_duplicate], minlength=len(texts))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), lines.line[is_duplicate]
        )

    @F.arrow_udf("array<int>")
    def find_duplicate_lines_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shards = {row["shard"]: Shard.load(row) for row in broadcast_shards.value}
        for doc_ids, batch in batches:
            results = []
            for chunk in iter_chunks(batch):
                results.append(find_duplicate_lines(shards, chunk, doc_ids.to_numpy()))
                doc_ids = doc_ids[len(chunk) :]
            yield pa.concat_arrays(results)

    return texts.withColumn("dropped", find_duplicate_lines_udf(owner_id(), "text"))


def _probe_sharded_index(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the ``dropped`` line numbers, holding one shard and a bounded number of probes per task.

    Probes are salted, and each shard is replicated across as many salt buckets (``lanes``) as its
    probe count requires, so a line that appears in every document does not become a hot key.
    """
    min_chars = index.min_chars

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys = batch.select(["document", "holder"])
            for chunk in iter_chunks(batch["text"]):
                lines = LineHashes.of(chunk, min_chars)
                columns = [
                    *doc_keys.take(lines.text).columns,
                    lines.line,
                    lines.high,
                    lines.low,
                ]
                yield pa.record_batch(
                    columns, ["document", "holder", "line", "high", "low"]
                )
                doc_keys = doc_keys[len(chunk) :]

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_duplicate = np.zeros(len(probes), bool)
        for row in shard.to_pylist():
            probe_arrays = (
                probes[name].to_numpy() for name in ("high", "low", "holder")
            )
            is_duplicate = Shard.load(row).is_surplus(*probe_arrays, min_documents)
        return probes.select(["document", "line"]).filter(is_duplicate)

    schema = f"{_DOCUMENT_KEY_DDL}, holder long, line int, high long, low long"
    line_hashes = texts.select(document_key(), owner_id(), "text").mapInArrow(
        hash_lines, schema
    )
    probes = settled(
        line_hashes.withColumn("shard", F.pmod("high", F.lit(index.shard_count)))
    )
    # Safe to broadcast: there is one row per shard, and the index caps the shard count.
    salt_counts = settled(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / _PROBES_PER_TASK).alias("lanes")
        )
    )

    salted_probes = probes.join(F.broadcast(salt_counts), "shard")
    salted_probes = salted_probes.withColumn(
        "lane", F.pmod(F.xxhash64("document", "line"), "lanes")
    ).drop("lanes")
    replicas = index.shards.join(F.broadcast(salt_counts), "shard")
    replicas = replicas.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    ).drop("lanes")
    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    duplicate_lines = cogrouped.applyInArrow(
        probe_shard, f"{_DOCUMENT_KEY_DDL}, line int"
    )

    dropped_by_document = duplicate_lines.groupBy("document").agg(
        F.collect_set("line").alias("dropped")
    )
    joined = texts.select("*", document_key()).join(
        dropped_by_document, "document", "left"
    )
    return joined.withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>"))
    )
