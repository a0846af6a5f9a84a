"""Prefix sums within arbitrarily large groups, without sorting a whole group in a single task.

The ``key_range`` column splits each group's sort order into many contiguous ranges. Per-range totals
give each range's starting offset, and a window function computes the running total within each range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.session import get_shuffle_partitions


def with_hash_ranges(df: DataFrame, hash_col: str) -> DataFrame:
    """Add ``key_range`` by bucketing a 64-bit hash into equal ranges, one or two per shuffle partition."""
    range_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    return df.withColumn("key_range", F.shiftright(hash_col, 64 - range_bits))


def compute_range_offsets(
    df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Return one row per group and range, with the total weight of the preceding ranges and of the group."""
    totals_df = df.groupBy(*group_cols, "key_range").agg(F.sum(weight).alias("total"))
    group_window = Window.partitionBy(*group_cols)
    return totals_df.select(
        *group_cols,
        "key_range",
        (F.sum("total").over(group_window.orderBy("key_range")) - F.col("total")).alias(
            "range_start"
        ),
        F.sum("total").over(group_window).alias("group_total"),
    )


def with_prefix_sums(
    df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Join the range offsets and add ``before``, the total weight of the preceding rows in the group."""
    range_window = Window.partitionBy(*group_cols, "key_range").orderBy(*order_cols)
    running_total = F.sum(weight).over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = df.join(offsets_df, [*group_cols, "key_range"])
    return joined_df.withColumn("before", F.col("range_start") + running_total - weight)
