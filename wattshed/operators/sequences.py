"""Window operations on hourly time series that avoid processing a whole series in one task.

Partitioning only by region would send a region's entire history to a single task, so windows are
partitioned by key and time block. Lookbacks stay exact because each block's trailing rows are
replicated into the next. Runs and gaps that span blocks are merged using each block's first and
last rows.

Inputs have one row per key and ``timestamp_utc``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.clock import (
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_hours,
    epoch_hours,
)

BLOCK_HOURS = 13 * HOURS_PER_WEEK

Aggregate = Callable[[Column], Column]


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    hours: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    reverse: bool = False,
) -> DataFrame:
    """Add window columns with a lookback of at most ``hours``.

    ``columns`` receives a time-ordered window over one key. The window may or may not include rows
    older than ``hours``, so bound frames with :func:`lookback_frame` or check row age as
    :func:`previous` does. With ``reverse``, the order is descending and the columns look ahead.
    """
    block_micros = BLOCK_HOURS * MICROS_PER_HOUR
    lookback_micros = hours * MICROS_PER_HOUR

    def block_id_expr(micros: str) -> str:
        return f"({micros} - pmod({micros}, {block_micros})) div {block_micros}"

    source_block = block_id_expr("_micros")
    last_block = block_id_expr(f"(_micros + {lookback_micros})")
    exploded_df = rows.withColumn(
        "_micros", -epoch_micros() if reverse else epoch_micros()
    ).withColumn("_block", F.expr(f"explode(sequence({source_block}, {last_block}))"))
    window = Window.partitionBy(*keys, "_block").orderBy("_micros")
    return (
        exploded_df.withColumns(columns(window))
        .filter(f"_block = {source_block}")
        .drop("_micros", "_block")
    )


def lookback_frame(window: WindowSpec, oldest: int, newest: int) -> WindowSpec:
    """Return a range frame from ``oldest`` to ``newest`` hours ago, inclusive.

    For use within :func:`with_lookback_columns`.
    """
    return window.rangeBetween(-oldest * MICROS_PER_HOUR, -newest * MICROS_PER_HOUR)


def previous(value: Column | str, window: WindowSpec, within: int = 1) -> Column:
    """Return the previous row's value if it is at most ``within`` hours old, otherwise null.

    For use within :func:`with_lookback_columns`.
    """
    age_micros = F.col("_micros") - F.lag("_micros").over(window)
    return F.when(age_micros <= within * MICROS_PER_HOUR, F.lag(value).over(window))


def trailing_sum(value: Column, window: WindowSpec, hours: int) -> Column:
    """Return the rolling sum of an exact numeric column over rows less than ``hours`` old.

    For use within :func:`with_lookback_columns`. Spark re-aggregates a sliding frame for every row,
    whereas subtracting two cumulative sums costs the same for any frame length.
    """

    def cumulative_sum(frame_end: int) -> Column:
        return F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    return cumulative_sum(Window.currentRow) - F.coalesce(
        cumulative_sum(-hours * MICROS_PER_HOUR), F.lit(0)
    )


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Aggregate] | None = None,
    min_hours: int = 1,
) -> DataFrame:
    """Find the maximal runs of at least ``min_hours`` consecutive whole hours per key.

    Each run has a ``first_hour``, ``last_hour`` and ``hour_count``, plus each column named in
    ``aggregates`` aggregated with its function, which must be sum, min or max.
    """
    agg_exprs = [
        agg_fn(F.col(name)).alias(name) for name, agg_fn in (aggregates or {}).items()
    ]
    block_window = Window.partitionBy(*keys, "block").orderBy("hour")
    block_runs = (
        _with_time_block(rows)
        .withColumn("run", F.col("hour") - F.row_number().over(block_window))
        .groupBy(*keys, "block", "run")
        .agg(F.min("hour").alias("hour"), F.count("*").alias("hour_count"), *agg_exprs)
    )

    is_boundary = F.expr(
        f"hour % {BLOCK_HOURS} = 0 OR (hour + hour_count) % {BLOCK_HOURS} = 0"
    )
    meets_min_hours = F.col("hour_count") >= min_hours
    # A run that touches no block boundary is already complete, so it gets its own window partition.
    merge_window = Window.partitionBy(*keys, "inner_piece").orderBy("hour")
    merged_runs = (
        block_runs.filter(is_boundary | meets_min_hours)
        .withColumn("inner_piece", F.when(~is_boundary, F.col("hour")))
        .withColumn(
            "run", F.expr("hour + hour_count") - F.sum("hour_count").over(merge_window)
        )
        .groupBy(*keys, "inner_piece", "run")
        .agg(
            F.min("hour").alias("hour"),
            F.sum("hour_count").alias("hour_count"),
            *agg_exprs,
        )
    )
    return merged_runs.filter(meets_min_hours).select(
        *keys,
        from_epoch_hours("hour").alias("first_hour"),
        from_epoch_hours("hour + hour_count - 1").alias("last_hour"),
        "hour_count",
        *(aggregates or ()),
    )


def find_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the maximal runs of missing whole hours between each key's first and last hour."""
    block_window = Window.partitionBy(*keys, "block").orderBy("hour")
    next_hour_df = _with_time_block(rows).withColumns(
        {
            "next_hour": F.lead("hour").over(block_window),
            "place": F.row_number().over(block_window),
        }
    )
    is_boundary = F.expr("place = 1 OR next_hour IS NULL")
    precedes_gap = F.expr("next_hour > hour + 1")
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("hour"))
    ).orderBy("hour")
    return (
        next_hour_df.filter(is_boundary | precedes_gap)
        .withColumn(
            "next_hour", F.coalesce("next_hour", F.lead("hour").over(boundary_window))
        )
        .filter(precedes_gap)
        .select(
            *keys,
            from_epoch_hours("hour + 1").alias("gap_start"),
            from_epoch_hours("next_hour - 1").alias("gap_end"),
            F.expr("next_hour - hour - 1 AS missing_hours"),
        )
    )


def _with_time_block(rows: DataFrame) -> DataFrame:
    indexed_df = rows.withColumn("hour", epoch_hours())
    return indexed_df.withColumn("block", F.expr(f"hour - pmod(hour, {BLOCK_HOURS})"))
