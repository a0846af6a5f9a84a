"""Pack pieces into as few sequences as possible using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the whole corpus is one bin packing problem over a
histogram with at most ``capacity`` entries. Each bin starts with the longest remaining piece. A
subset-sum search over the available lengths, tracking reachable sums in an integer bitset, finds the
combination that leaves the least slack. That pattern is repeated as often as the histogram allows,
so the size of the plan depends on the capacity and not on the corpus.

Spark builds the histogram, ranks the pieces of each length, and uses each piece's rank to look up
its position in the plan. No task sees more than a range of one length's pieces.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.prefix_sums import (
    compute_range_offsets,
    with_hash_ranges,
    with_prefix_sums,
)
from wattshed.llm.words import lengths_to_offsets
from wattshed.session import settled


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through, but
    any existing ``sequence_id`` and ``offset`` are replaced. Duplicate rows each get their own
    position. Positions don't depend on partitioning.

    Raises:
        ValueError: if a length is null or not between 1 and ``capacity``.
    """
    keyed = pieces.drop("sequence_id", "offset").select(
        F.when(F.col("length").between(1, capacity), F.col("length")).alias("length"),
        F.xxhash64("doc_id", "piece").alias("key"),
        F.monotonically_increasing_id().alias("tie_break"),
        F.struct("*").alias("row"),
    )
    one = F.lit(1)
    bucketed = settled(with_hash_ranges(keyed, "key"))
    range_offsets = settled(compute_range_offsets(bucketed, ["length"], one))
    histogram = dict(range_offsets.select("length", "group_total").distinct().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Force a shuffle join: the offsets grow with the corpus, but compress so well in Parquet that
    # Spark would broadcast them.
    ranked = with_prefix_sums(
        bucketed,
        range_offsets.hint("shuffle_hash"),
        ["length"],
        ["key", "tie_break"],
        one,
    )
    position = _locate_piece(
        minimum_slack_bins(histogram, capacity), F.col("length"), F.col("before")
    )
    return ranked.select("row", position.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.col("parts")
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) with the number of bins that use it."""
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        max_length = lengths[-1]
        available[max_length] -= 1
        pattern = _solve_subset_sum(lengths, available, capacity - max_length)
        available[max_length] += 1
        pattern[max_length] += 1

        bin_count = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= bin_count * count
            if not available[length]:
                del lengths[bisect_left(lengths, length)]
        yield pattern, bin_count


def _solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Select the available pieces with the largest total length that fits within ``capacity``.

    Long pieces are tried first, which saves the short ones for the bins that need them.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, count in _binary_split_counts(lengths, available, capacity):
        next_reachable = reachable | (reachable << length * count) & capacity_mask
        if next_reachable != reachable:
            steps.append((length, count, reachable))
            reachable = next_reachable
            if reachable >> capacity:
                break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, count)`` for the pieces that could fit, longest first.

    Counts are split into 1, 2, 4, ... plus a remainder, so that a subset can sum to any feasible count.
    """
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        remaining = min(available[length], capacity // length)
        count = 1
        while remaining > 0:
            yield length, min(count, remaining)
            remaining, count = remaining - count, 2 * count


def _locate_piece(
    plan: Iterator[tuple[Counter[int], int]], length: Column, rank: Column
) -> Column:
    """Return a piece's ``sequence_id`` and ``offset``, given its rank among pieces of the same length."""
    blocks, first_sequence_id = [], 0
    for pattern, bin_count in plan:
        offset = 0
        for size, count in sorted(pattern.items(), reverse=True):
            blocks.append((size, first_sequence_id, offset, count, bin_count))
            offset += size * count
        first_sequence_id += bin_count
    sizes, sequence_ids, offsets, pieces_per_bin, bin_count = (
        np.array(sorted(blocks), np.int64).reshape(-1, 5).T
    )
    block_starts = lengths_to_offsets(pieces_per_bin * bin_count)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_position_udf(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        global_rank = (
            block_starts[np.searchsorted(sizes, lengths.to_numpy())] + ranks.to_numpy()
        )
        block_index = np.searchsorted(block_starts, global_rank, side="right") - 1
        bin_index, slot = np.divmod(
            global_rank - block_starts[block_index], pieces_per_bin[block_index]
        )
        columns = [
            sequence_ids[block_index] + bin_index,
            offsets[block_index] + slot * sizes[block_index],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_position_udf(length, rank)
