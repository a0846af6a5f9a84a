"""Exact distinct counts of timestamps and sequential IDs, using bitmaps to reduce shuffle size.

These values are nearly all unique, so ``count(DISTINCT ...)`` gains nothing from partial
aggregation. But they are also consecutive, so each task can pack 64 adjacent values into one
integer bitmap before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import MICROS_PER_HOUR, epoch_micros
from wattshed.operators.sequences import Aggregate


def count_distinct_timestamps(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    extra_aggs: Mapping[str, tuple[Column, Aggregate]] | None = None,
) -> DataFrame:
    """Count distinct non-null timestamps per key as ``output_col``, whether hour-aligned or not.

    ``extra_aggs`` adds aggregates in the same pass, as (partial aggregate, merge function) pairs.
    """
    return _count_distinct_with_bitmap(
        df, keys, output_col, epoch_micros(), MICROS_PER_HOUR, extra_aggs or {}
    )


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], output_col: str, id_col: str
) -> DataFrame:
    """Count distinct non-null integers in ``id_col`` per key as ``output_col``."""
    return _count_distinct_with_bitmap(df, keys, output_col, F.col(id_col), 1, {})


def _count_distinct_with_bitmap(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    step: int,
    extra_aggs: Mapping[str, tuple[Column, Aggregate]],
) -> DataFrame:
    bit_index = f"(_number div {step})"
    bitmaps = (
        df.withColumn("_number", value)
        .groupBy(
            *keys, F.expr(f"_number % {step}"), F.expr(f"shiftright({bit_index}, 6)")
        )
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int({bit_index} & 63))) AS _seen"),
            *(partial_agg.alias(name) for name, (partial_agg, _) in extra_aggs.items()),
        )
    )
    return bitmaps.groupBy(*keys).agg(
        F.expr("coalesce(sum(bit_count(_seen)), 0)").alias(output_col),
        *(
            merge_fn(F.col(name)).alias(name)
            for name, (_, merge_fn) in extra_aggs.items()
        ),
    )
