"""Generation mix by energy source and rolling renewable share."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, month_start
from wattshed.functions.energy import energy_class
from wattshed.functions.numbers import percent, sum_readings
from wattshed.operators.sequences import with_lookback_columns, trailing_sum
from wattshed.schemas import HOUR_KEY

UNKNOWN_SOURCE = "Unknown"
TRAILING_WINDOWS = {"24h": HOURS_PER_DAY, "7d": HOURS_PER_WEEK}


def compute_monthly_mix(generation_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute each source's share of a region's monthly generation, using names from the filter registry.

    Cleaned readings are pre-aggregated per region, filter and month before the join to the registry.
    """
    filter_totals_df = generation_df.groupBy("region", month_start(), "filter_id").agg(
        sum_readings().alias("mwh")
    )
    source_totals_df = (
        filter_totals_df.join(filters_df, "filter_id", "left")
        .withColumn("source_name", F.coalesce("filter_name", F.lit(UNKNOWN_SOURCE)))
        .withColumn("energy_class", energy_class("source_name"))
        .groupBy("region", "month_start", "source_name", "energy_class")
        .agg(F.count("*").alias("filter_count"), F.sum("mwh").alias("energy_mwh"))
    )
    month_total = F.sum("energy_mwh").over(Window.partitionBy("region", "month_start"))
    return source_totals_df.withColumn(
        "mix_pct", percent(F.col("energy_mwh"), month_total)
    )


def compute_rolling_share(hourly_df: DataFrame) -> DataFrame:
    """Compute the renewable share over the trailing day and week for each region and hour.

    Windows are time-based, so one that spans a gap has fewer rows. Each window's hour count is also returned.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for label, window_hours in TRAILING_WINDOWS.items():
            columns[f"hours_{label}"] = trailing_sum(F.lit(1), window, window_hours)
            columns[f"share_{label}_pct"] = percent(
                trailing_sum(F.col("renewable_mwh"), window, window_hours),
                trailing_sum(F.col("total_generation_mwh"), window, window_hours),
            )
        return columns

    input_cols = ["renewable_mwh", "total_generation_mwh"]
    lookback_hours = max(TRAILING_WINDOWS.values())
    return with_lookback_columns(
        hourly_df.select(*HOUR_KEY, *input_cols),
        ["region"],
        lookback_hours,
        build_rolling_columns,
    ).drop(*input_cols)
