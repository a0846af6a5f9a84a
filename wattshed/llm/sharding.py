"""Split a corpus into shards of near-equal byte size using sampled split points and only DataFrame functions.

Documents are sorted by text hash and then by id hash, which shuffles the corpus while keeping
duplicate texts adjacent. Quantiles of a size-weighted sample of these keys split the key space into
ranges much smaller than a shard. Exact statistics are then computed for each range, and oversized
ranges are sampled and split again. A shard is a run of consecutive ranges.

Each task also processes a run of consecutive ranges, so row numbering and writing use the whole
cluster even with few shards, producing about one file per task. Regardless of corpus size, the
driver collects only one row and a few samples per range.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wattshed.llm.documents import doc_id, sanitized_text
from wattshed.session import settled, get_shuffle_partitions

SortKey = tuple[int, int]

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SAMPLES_PER_SUBRANGE = 8
# Split oversized ranges into subranges of a third of the limit, so that few need to be split again.
_SUBRANGES_PER_LIMIT = 3


@dataclass(frozen=True)
class ShardingConfig:
    """Shard balancing settings. A shard's byte size deviates from the mean by at most that of the largest range.

    Attributes:
        shards: number of output shards.
        range_share: maximum size of a range with multiple distinct texts, as a fraction of a shard's bytes.
        group_share: the same limit for duplicates of a single text. They stay in one range up to this
            size or the size of the largest document, whichever is greater.
        tasks: limits a range to ``1 / tasks`` of all rows, so that large numbers of tiny texts
            don't skew a single task.
        min_task_rows: lower bound on the per-range row limit.
    """

    shards: int
    range_share: float = 0.02
    group_share: float = 0.05
    tasks: int = 4096
    min_task_rows: int = 4096

    def fullness(self, range_stats: Row, corpus_stats: Row) -> float:
        """Return a range's size as a multiple of its byte or row limit, or 0 if it can't be split."""
        if range_stats.low == range_stats.high:
            return 0.0
        shard_bytes = corpus_stats.bytes / self.shards
        max_bytes = shard_bytes * self.range_share
        if range_stats.low[0] == range_stats.high[0]:
            max_bytes = max(shard_bytes * self.group_share, corpus_stats.largest)
        return max(
            range_stats.bytes / max_bytes,
            range_stats.rows / max(corpus_stats.rows / self.tasks, self.min_task_rows),
        )


def assign_shards(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Range-partition the documents into shards and number the rows within each shard.

    A document's size is the UTF-8 byte length of its text plus one, so null and empty texts have size 1.
    Rows with the same id and text get consecutive slots in one shard. With very few documents,
    some shards stay empty. The result doesn't depend on how ``docs`` is partitioned.

    Returns:
        One row per document: ``shard``, ``slot`` (contiguous from 0), ``size``, and the original
        columns in the struct ``row``.
    """
    keyed_df = docs.select(
        F.array(F.xxhash64(sanitized_text()), F.xxhash64(doc_id())).alias("key"),
        (F.octet_length(sanitized_text()).cast("long") + 1).alias("size"),
        F.struct("*").alias("row"),
    )
    split_points, ranges = _compute_range_bounds(settled(keyed_df.drop("row")), config)
    assignment = F.get(
        _array_literal(
            _assign_ranges_to_shards(ranges, len(split_points) + 1, config.shards),
            "long",
        ),
        "range",
    )
    range_window = Window.partitionBy("task", "range").orderBy(
        "key", F.col("row").dropFields("text").cast("string")
    )
    return _repartition_by_range(keyed_df, split_points).select(
        assignment[0].cast("int").alias("shard"),
        (assignment[1] + F.row_number().over(range_window) - 1).alias("slot"),
        "size",
        "row",
    )


def write_shards(docs: DataFrame, path: str, config: ShardingConfig) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Reading a shard's files in part-number order returns its rows in slot order.
    """
    assign_shards(docs, config).sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _compute_range_bounds(
    keys_df: DataFrame, config: ShardingConfig
) -> tuple[list[SortKey], list[Row]]:
    """Split the key space until no range is oversized, and return the split points and range statistics."""
    split_points: list[SortKey] = []
    ranges = corpus_stats = _collect_range_stats(_with_range_id(keys_df, split_points))
    while True:
        load_factors = {
            stats.range: config.fullness(stats, corpus_stats[0]) for stats in ranges
        }
        oversized = {
            stats.range: stats for stats in ranges if load_factors[stats.range] > 1
        }
        if not oversized:
            return split_points, ranges
        subrange_counts = {
            range_id: math.ceil(load_factors[range_id] * _SUBRANGES_PER_LIMIT)
            for range_id in oversized
        }
        samples = _sample_oversized_ranges(
            _with_range_id(keys_df, split_points), oversized, subrange_counts
        )
        new_splits = (
            _compute_split_points(
                stats, samples.get(range_id, []), subrange_counts[range_id]
            )
            for range_id, stats in oversized.items()
        )
        split_points = sorted(set(split_points).union(*new_splits))
        ranges = _collect_range_stats(_with_range_id(keys_df, split_points))


def _array_literal(rows: Sequence[Sequence[float] | None], element_type: str) -> Column:
    """Encode a small lookup table as a nested array, which Catalyst constant-folds into one literal."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<array<{element_type}>>")


def _with_range_id(df: DataFrame, split_points: Sequence[SortKey]) -> DataFrame:
    """Add ``range``, the number of split points at or below the key, using binary search."""
    bounds = _array_literal(split_points, "long")
    steps = F.lit([2**bit for bit in range(len(split_points).bit_length(), -1, -1)])

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("key"), index + step
        ).otherwise(index)

    return df.withColumn("range", F.aggregate(steps, F.lit(0), search_step))


def _repartition_by_range(df: DataFrame, split_points: Sequence[SortKey]) -> DataFrame:
    """Add ``range`` and repartition so that each ``task`` gets an equal share of consecutive ranges.

    Hash partitioning would give some tasks several times more ranges than others, and spread every
    shard across all tasks.
    """
    num_ranges = len(split_points) + 1
    num_tasks = min(get_shuffle_partitions(df.sparkSession), num_ranges)
    task_id = F.expr(f"CAST(range * {num_tasks}L DIV {num_ranges} AS INT)")
    return (
        _with_range_id(df, split_points)
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )


def _collect_range_stats(df: DataFrame) -> list[Row]:
    stats_df = df.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(stats_df.collect())


def _sample_oversized_ranges(
    df: DataFrame, oversized: dict[int, Row], subrange_counts: dict[int, int]
) -> dict[int, list[Row]]:
    """Return a sorted sample of each oversized range's keys, drawn with probability proportional to size.

    A key that is certain to be sampled gets its expected number of draws as its ``weight``.
    """
    rates = [None] * (max(oversized) + 1)
    for range_id, stats in oversized.items():
        rates[range_id] = [
            subrange_counts[range_id] * _SAMPLES_PER_SUBRANGE / stats.bytes
        ]
    expected_draws = F.col("size") * F.get(_array_literal(rates, "double"), "range")[0]
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(len(rates))), 11) / float(
        2**53
    )
    samples_by_key = df.filter(uniform < expected_draws).groupBy("range", "key")
    rows = samples_by_key.agg(
        (F.count("*") * F.max(F.greatest(expected_draws, F.lit(1.0)))).alias("weight")
    ).collect()
    return {
        range_id: list(sample)
        for range_id, sample in groupby(sorted(rows), lambda row: row.range)
    }


def _compute_split_points(
    range_stats: Row, sample: Sequence[Row], num_subranges: int
) -> set[SortKey]:
    """Return at least one split point within a range, based on the weighted quantiles of its sample.

    A range with multiple distinct texts is split only between texts. A text that spans more than one
    quantile gets its own range, which is split in the next iteration if needed.
    """
    cum_weights = list(accumulate(row.weight for row in sample))
    targets = (
        [cum_weights[-1] * i / num_subranges for i in range(1, num_subranges)]
        if sample
        else []
    )
    quantiles = [
        tuple(sample[bisect_left(cum_weights, target)].key) for target in targets
    ]
    low, high = tuple(range_stats.low), tuple(range_stats.high)
    if low[0] != high[0]:
        text_hashes = [text_hash for text_hash, _ in quantiles]
        hot_key_ends = [
            min(a + 1, _HIGHEST) for a, b in zip(text_hashes, text_hashes[1:]) if a == b
        ]
        quantiles, high = [
            (text_hash, _LOWEST) for text_hash in text_hashes + hot_key_ends
        ], (high[0], _LOWEST)
    return {key for key in quantiles if low < key <= high} or {high}


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_ranges: int, num_shards: int
) -> list[tuple[int, int] | None]:
    """Return each range's (shard, first slot), assigning it to the shard that contains its middle byte."""
    total_bytes = sum(stats.bytes for stats in ranges)
    assignments = [None] * num_ranges
    next_slots = [0] * num_shards
    byte_offset = 0
    for stats in ranges:
        shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        assignments[stats.range] = shard, next_slots[shard]
        next_slots[shard] += stats.rows
        byte_offset += stats.bytes
    return assignments
