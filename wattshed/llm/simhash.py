"""Near-duplicate detection using SimHash and exact search in vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top levels of a
vantage-point tree then partition the distinct fingerprints into shards. A fingerprint near a boundary
also queries the shards that the triangle inequality can't rule out. Each shard builds a subtree over
its own fingerprints, finds all close pairs, and emits only enough edges to preserve their connected
components. Only 8-byte fingerprints are shuffled, never texts.

The top-level tree is built from a small sample. It affects only partitioning; the pairs are exact
for any sample. Doubling the number of shards increases boundary queries by about a third.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattshed.functions.skew import salted_lookup_join
from wattshed.llm.components import find_component_roots, build_star_edges
from wattshed.llm.documents import document_key, select_documents_by_key, sanitized_text
from wattshed.llm.vantage_tree import (
    EMPTY_POINTS,
    find_close_pairs,
    build_tree,
    route_to_leaves,
)
from wattshed.session import settled

SHINGLE_SEED = 42

_MAX_SHARDS = 16_384
_SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 192
# Number of shingle hashes, fingerprints or pairs that a task processes per block.
_BLOCK = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 8192,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within ``max_distance`` bits.

    Texts without words have fingerprint 0 and are clustered like any other. Duplicate rows get the
    same result. A null id is kept only if its component has no other id; the component id is then null.

    Args:
        shard_size: see :func:`build_hamming_edges`.

    Returns:
        One row per document: ``doc_id``, ``fingerprint`` (signed), ``component_id`` (the smallest id in
        its component), ``kept`` (whether it is that representative), and the join key ``document``.
    """
    fingerprints_df = settled(
        docs.select(
            document_key(),
            simhash(sanitized_text(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct_df = settled(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots_df = find_component_roots(
        build_hamming_edges(distinct_df, max_distance, shard_size)
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = settled(
        components_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_df = components_df.groupBy("root").agg(
        F.min("first")["document"].alias("keeper")
    )
    lookup_df = salted_lookup_join(
        components_df.drop("first"), canonical_df, ["root"], spread_by="fingerprint"
    ).drop("root")
    return salted_lookup_join(
        fingerprints_df, lookup_df, ["fingerprint"], spread_by="document"
    ).select(
        "document.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper") == F.col("document")).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component found by :func:`find_near_duplicates`, with all its columns."""
    canonical_df = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "kept"
    )
    return select_documents_by_key(docs, canonical_df.select("document").distinct())


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time. A text with fewer words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash_udf(text)


def build_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build edges (``a``, ``b``) that put any two fingerprints within ``max_distance`` bits in one component.

    Args:
        fingerprints_df: rows with distinct ``fingerprint`` values.
        shard_size: approximate maximum number of fingerprints per shard. Shards exceed it once there are
            about 20,000 of them, which bounds the size of the sample and of the tree sent to every task.
    """
    points_df = fingerprints_df.select("fingerprint")
    num_points = points_df.count()
    sample_size = min(num_points // shard_size, _MAX_SHARDS) * _SAMPLES_PER_SHARD
    sample_df = points_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(max(num_points, 1))) < sample_size
    ).limit(2 * sample_size)
    routing_tree = build_tree(
        _to_uint64(sample_df.toArrow()["fingerprint"]),
        _SAMPLES_PER_SHARD,
        keep_points=False,
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(_to_uint64(batch["fingerprint"]) for batch in batches):
            for leaf, *point_arrays in route_to_leaves(
                routing_tree, block, EMPTY_POINTS, max_distance
            ):
                payloads = [points.tobytes() for points in point_arrays]
                yield pa.record_batch(
                    {
                        "shard": [leaf.number] * 2,
                        "visiting": [False, True],
                        "points": payloads,
                    }
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(rows, lambda row: row["shard"]):
            for pairs in _blocks(_find_pairs_in_shard(shard_rows, max_distance)):
                a, b = build_star_edges(pairs.view(np.int64)).T
                yield pa.record_batch({"a": a, "b": b})

    routed_df = points_df.mapInArrow(
        route_to_shards, "shard long, visiting boolean, points binary"
    )
    # The edges emitted for a dense component depend on row order. A retried task must emit the same
    # edges, or a downstream stage that reads part of each attempt would see a disconnected component.
    sorted_df = routed_df.repartition("shard").sortWithinPartitions(
        "shard", "visiting", "points"
    )
    return sorted_df.mapInArrow(search_shards, "a long, b long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), np.uint64)):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(block)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]


def _find_pairs_in_shard(
    rows: Iterable[dict], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a shard's close pairs, holding its local points in memory and streaming the boundary queries."""
    for is_boundary_query, group in groupby(rows, lambda row: row["visiting"]):
        arrays = (np.frombuffer(row["points"], np.uint64) for row in group)
        if not is_boundary_query:
            local_points = np.concatenate(list(arrays))
            tree = build_tree(local_points, _LEAF_SIZE)
            yield from find_close_pairs(tree, local_points, EMPTY_POINTS, max_distance)
        else:
            for boundary_queries in _blocks(arrays):
                yield from find_close_pairs(
                    tree, EMPTY_POINTS, boundary_queries, max_distance
                )


def _blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into blocks large enough for efficient vectorized processing."""
    buffer, num_rows = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= _BLOCK:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
