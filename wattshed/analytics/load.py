"""Regional load curve analysis. Inputs have one total load per region and whole hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import utc_date, from_epoch_hours, epoch_hours
from wattshed.functions.numbers import safe_divide
from wattshed.operators.gold import join_hourly_tables
from wattshed.operators.sequences import with_lookback_columns, previous

MAX_INTERPOLATION_GAP_HOURS = 3


def find_daily_peaks(load_df: DataFrame, generation_df: DataFrame) -> DataFrame:
    """Return each region's daily peak load, the first hour it occurs and the generation in that hour."""
    daily_df = load_df.groupBy("region", utc_date().alias("day_utc")).agg(
        F.count("*").alias("hour_count"),
        F.expr(
            "min(struct(-total_load_mwh, timestamp_utc)).timestamp_utc AS timestamp_utc"
        ),
        F.max("total_load_mwh").alias("peak_load_mwh"),
        safe_divide(F.sum("total_load_mwh"), F.count("*")).alias("mean_load_mwh"),
    )
    return join_hourly_tables(daily_df, generation_df).selectExpr(
        "region",
        "day_utc",
        "hour_count",
        "timestamp_utc AS peak_hour",
        "peak_load_mwh",
        "mean_load_mwh / peak_load_mwh AS load_factor",
        "total_generation_mwh AS generation_at_peak_mwh",
        "total_generation_mwh - peak_load_mwh AS margin_mwh",
    )


def interpolate_short_gaps(
    load_df: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_GAP_HOURS
) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in the load series by linear interpolation.

    Each row is exploded into itself and the missing hours just before it, which avoids a calendar join.
    """
    points_df = load_df.withColumns(
        {"hour": epoch_hours(), "load": F.col("total_load_mwh").cast("double")}
    )
    lagged_df = with_lookback_columns(
        points_df,
        ["region"],
        max_gap_hours + 1,
        lambda window: {
            "step": F.col("hour") - previous("hour", window, within=max_gap_hours + 1),
            "load_before": F.lag("load").over(window),
        },
    )
    return lagged_df.withColumn(
        "back", F.expr("explode(sequence(0, coalesce(step, 1) - 1))")
    ).select(
        "region",
        from_epoch_hours("hour - back").alias("timestamp_utc"),
        F.expr(
            "IF(back = 0, load, load + (load_before - load) * back / step) AS total_load_mwh"
        ),
        F.expr("back > 0 AS is_filled"),
    )
