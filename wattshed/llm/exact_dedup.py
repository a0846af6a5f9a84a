"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition yields one sorted run of distinct digests, each with its preferred id and its
number of copies. The runs are then merged along a binomial tree. Run ``r`` is merged into run
``r >> 1``, and one shuffle performs several such rounds, so that up to ``fan_in`` runs merge at
once. Each merge keeps one entry per digest, so even a text with billions of copies costs a task
no more than ``fan_in`` entries.

A run is stored as sorted segments, partitioned by digest prefix. Before a shuffle each segment is
split ``fan_in`` ways, which keeps the number and size of segments constant as runs are merged, so
the root of the tree has the same parallelism as its leaves. Texts are never shuffled.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.skew import salted_lookup_join
from wattshed.llm.documents import (
    ascii_lower,
    document_key,
    select_documents_by_key,
    sanitized_text,
)
from wattshed.session import settled

KeepStrategy = Literal["smallest", "largest"]

_PREFIX_BITS = 60


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "largest",
    fan_in: int = 8,
    segment_entries: int = 2048,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    At every level, entries with the same SHA-256 are merged only if their lengths and a second,
    independent hash of the text also match.

    Null and empty texts form one group. Duplicate rows count as copies and get the same ``kept`` flag.
    A null id is kept only if its group has no other id, in which case ``keep_id`` is null.

    Args:
        keep: which ``doc_id`` to keep in each group.
        fan_in: number of runs to merge at once; must be a power of two.
        segment_entries: approximate maximum number of entries per segment row.

    Returns:
        One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        the join key ``document``.
    """
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, and at least 2")
    # The merge keeps the smallest rank. Bitwise NOT reverses the order and is its own inverse.
    rank_fn = {"smallest": F.col, "largest": F.bitwise_not}[keep]

    digests = settled(
        _compute_digests(docs).withColumn("rank", rank_fn("document.doc_id"))
    )
    groups = _merge_tree(digests, fan_in.bit_length() - 1, segment_entries)
    duplicate_groups = groups.filter("copies > 1").select(
        "key", rank_fn("rank").alias("winner"), "copies"
    )

    doc_id = F.col("document.doc_id")
    keep_id = F.coalesce("winner", doc_id)
    return salted_lookup_join(
        digests, duplicate_groups, ["key"], spread_by="run", how="left"
    ).select(
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(doc_id).alias("kept"),
        F.lower(F.hex("key.digest")).alias("text_sha256"),
        "document",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepStrategy = "largest") -> DataFrame:
    """Return exactly one row, with all its columns, per group found by :func:`find_exact_duplicates`."""
    retained_docs = find_exact_duplicates(docs, keep).filter("kept")
    return select_documents_by_key(
        docs,
        retained_docs.groupBy("text_sha256").agg(F.min("document").alias("document")),
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        document_key(), ascii_lower(sanitized_text()).alias("text")
    )
    hashed = normalized.select(
        "document",
        F.sha2("text", 256).alias("sha256"),
        F.octet_length("text").alias("size"),
        F.xxhash64("text").alias("witness"),
    )
    prefix = F.conv(F.substring("sha256", 1, _PREFIX_BITS // 4), 16, 10).cast("long")
    key = F.struct(
        prefix.alias("prefix"), F.unhex("sha256").alias("digest"), "size", "witness"
    )
    return hashed.select(
        "document", key.alias("key"), F.spark_partition_id().alias("run")
    )


def _merge_tree(
    digests: DataFrame, rounds_per_shuffle: int, segment_entries: int
) -> DataFrame:
    """Return the ``key``, minimum ``rank`` and number of ``copies`` for each distinct text."""
    run_sizes = digests.groupBy("run").count()
    max_run_id, max_run_size = (
        value or 0 for value in run_sizes.agg(F.max("run"), F.max("count")).first()
    )
    segment_bits = (max_run_size // segment_entries).bit_length()

    runs = (
        digests.groupBy("run", "key")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("copies"))
        .groupBy("run", _segment_id(F.col("key"), segment_bits).alias("segment"))
        .agg(
            F.sort_array(F.collect_list(F.struct("key", "rank", "copies"))).alias(
                "entries"
            )
        )
    )
    for remaining_rounds in range(max_run_id.bit_length(), 0, -rounds_per_shuffle):
        rounds = min(remaining_rounds, rounds_per_shuffle)
        segment_bits += rounds
        runs = _reduce_by_key(_shuffle_and_merge(runs, rounds, segment_bits))
    # With a plain ``inline``, Catalyst infers a filter that re-evaluates the last merge for every entry.
    return runs.select(F.inline_outer("entries")).filter("key IS NOT NULL")


def _segment_id(key: Column, segment_bits: int) -> Column:
    return F.shiftright(key["prefix"], _PREFIX_BITS - segment_bits)


def _shuffle_and_merge(runs: DataFrame, rounds: int, segment_bits: int) -> DataFrame:
    """Shuffle and merge the runs that share an ancestor ``rounds`` levels up the tree.

    Spark sorts arrays of structs by merging their already sorted subarrays, so sorting the
    concatenated segments is a k-way merge.
    """
    first_subsegment = F.shiftleft("segment", rounds)
    subsegments = runs.withColumn(
        "part",
        F.explode(F.sequence(first_subsegment, first_subsegment + (2**rounds - 1))),
    )
    rekeyed = subsegments.select(
        F.shiftright("run", rounds).alias("run"),
        F.col("part").alias("segment"),
        F.filter(
            "entries",
            lambda entry: _segment_id(entry["key"], segment_bits) == F.col("part"),
        ).alias("entries"),
    )
    merged_entries = F.sort_array(F.flatten(F.collect_list("entries")))
    return rekeyed.groupBy("run", "segment").agg(merged_entries.alias("entries"))


def _reduce_by_key(runs: DataFrame) -> DataFrame:
    """Aggregate consecutive entries with the same key into a single entry."""
    entries = F.col("entries")
    group_starts = F.col("heads")

    def index_if_group_start(entry: Column, index: Column) -> Column:
        return F.when(~entry["key"].eqNullSafe(F.get(entries, index - 1)["key"]), index)

    def slice_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(entries))
        return F.slice(entries, start + 1, end - start)

    def reduce_group(group: Column) -> Column:
        return F.struct(
            group[0]["key"].alias("key"),
            F.array_min(group["rank"]).alias("rank"),
            F.aggregate(
                group["copies"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("copies"),
        )

    indexed = runs.withColumn(
        "heads", F.array_compact(F.transform(entries, index_if_group_start))
    )
    return indexed.select(
        "run",
        "segment",
        F.transform(F.transform(group_starts, slice_group), reduce_group).alias(
            "entries"
        ),
    )
