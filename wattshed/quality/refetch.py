"""Find the available chunks that would backfill gaps in the stored history.

Hourly coverage is encoded as bitmaps: a filter's readings in each block of hours are aggregated into
one integer before any shuffle, so chunks are compared block by block instead of hour by hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    from_epoch_hours,
    epoch_hours,
    timestamp_literal,
    filter_whole_hours,
    to_epoch_ms,
)
from wattshed.schemas import GRID_TABLES

_BLOCK_HOURS = 56
_CHUNK_KEY = ["filter_id", "region", "chunk_ms"]
_BLOCK = ["category", "filter_id", "block"]


def find_chunks_with_gaps(
    chunks_df: DataFrame,
    filters_df: DataFrame,
    stored_df: DataFrame,
    landed_df: DataFrame,
    cutoff: datetime,
    as_of: datetime,
) -> DataFrame:
    """Return the chunks from ``cutoff`` onward that have whole hours before ``as_of`` with no stored value.

    ``landed_hours`` counts the missing hours that ``landed_df`` could fill without another request;
    ``needs_fetch`` is true if any would still be missing. ``stored_df`` and ``landed_df`` contain
    grid rows with a ``category`` column.
    """
    candidates_df = (
        chunks_df.filter(F.col("chunk_start") >= timestamp_literal(cutoff))
        .select(*_CHUNK_KEY, "chunk_start")
        .distinct()
    )
    grid_filters_df = filters_df.filter(
        F.col("category").isin([table.target for table in GRID_TABLES])
    )
    as_of_hour = -(-to_epoch_ms(as_of) // (1000 * SECONDS_PER_HOUR))
    blocks_df = (
        candidates_df.join(grid_filters_df.select("filter_id", "category"), "filter_id")
        .withColumn(
            "first",
            epoch_hours("chunk_start + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND"),
        )
        .withColumn("end", F.least(F.col("first") + HOURS_PER_WEEK, F.lit(as_of_hour)))
        .filter("first < end")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(first - pmod(first, {_BLOCK_HOURS}), end - 1, {_BLOCK_HOURS}))"
            ),
        )
        .withColumn("expected", _bitmask_before("end") - _bitmask_before("first"))
    )
    coverage_df = (
        blocks_df.join(
            _build_hour_bitmaps(stored_df, "held", cutoff, as_of), _BLOCK, "left"
        )
        .join(_build_hour_bitmaps(landed_df, "landed", cutoff, as_of), _BLOCK, "left")
        .withColumn("missing", F.expr("nullif(expected & ~coalesce(held, 0), 0)"))
    )
    totals_df = coverage_df.groupBy(*_CHUNK_KEY).agg(
        F.expr("sum(bit_count(expected)) AS expected_hours"),
        F.expr("sum(bit_count(missing)) AS missing_hours"),
        F.min(from_epoch_hours("block + bit_count(~missing & (missing - 1))")).alias(
            "first_missing"
        ),
        F.max(from_epoch_hours("block + length(bin(missing)) - 1")).alias(
            "last_missing"
        ),
        F.expr("coalesce(sum(bit_count(missing & landed)), 0) AS landed_hours"),
    )
    return totals_df.filter("missing_hours > 0").withColumn(
        "needs_fetch", F.expr("landed_hours < missing_hours")
    )


def _bitmask_before(hour_col: str) -> Column:
    """Return a bitmask of the hours in the block that precede ``hour_col``."""
    return F.expr(
        f"(1L << int(least(greatest({hour_col} - block, 0), {_BLOCK_HOURS}))) - 1"
    )


def _build_hour_bitmaps(
    df: DataFrame, output_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Build a bitmap of the whole hours with a non-null value per filter and block, as ``output_col``."""
    in_range = (F.col("timestamp_utc") >= timestamp_literal(start)) & (
        F.col("timestamp_utc") < timestamp_literal(end)
    )
    non_null_df = filter_whole_hours(
        df.filter(in_range & F.col("value_mwh").isNotNull())
    )
    offsets_df = non_null_df.withColumn(
        "place", F.pmod(epoch_hours(), F.lit(_BLOCK_HOURS))
    )
    grouped_by_block = offsets_df.withColumn(
        "block", epoch_hours() - F.col("place")
    ).groupBy(*_BLOCK)
    return grouped_by_block.agg(F.expr("bit_or(1L << int(place))").alias(output_col))
