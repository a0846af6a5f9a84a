"""Supply and demand balance over time. Inputs are gold rows, with or without weather columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import filter_whole_hours
from wattshed.functions.energy import is_critical, wind_mwh
from wattshed.functions.numbers import safe_divide
from wattshed.operators.sequences import (
    with_lookback_columns,
    previous,
    find_consecutive_runs,
)
from wattshed.schemas import HOUR_KEY
from wattshed.semantic.model import ENERGY_MODEL


def find_shortfall_episodes(hourly_df: DataFrame) -> DataFrame:
    """Group consecutive Critical hours into episodes, each with its total shortfall and worst hour."""
    delta = F.col("generation_load_delta_mwh")
    critical_df = (
        filter_whole_hours(hourly_df)
        .filter(is_critical())
        .select(
            *HOUR_KEY,
            (-delta).alias("shortfall_mwh"),
            F.struct(delta.alias("delta"), "timestamp_utc").alias("worst"),
        )
    )
    episodes_df = find_consecutive_runs(
        critical_df, ["region"], {"shortfall_mwh": F.sum, "worst": F.min}
    )
    return episodes_df.withColumns(
        {
            "worst_shortfall_mwh": -F.col("worst.delta"),
            "worst_hour": F.col("worst.timestamp_utc"),
        }
    ).drop("worst")


def compute_transition_matrix(hourly_df: DataFrame) -> DataFrame:
    """Compute per-region counts and probabilities of status transitions between consecutive hours."""
    status_df = filter_whole_hours(hourly_df).selectExpr(
        *HOUR_KEY, "grid_status AS to_status"
    )
    transitions_df = with_lookback_columns(
        status_df,
        ["region"],
        1,
        lambda window: {"from_status": previous("to_status", window)},
    )
    counts_df = (
        transitions_df.filter("from_status IS NOT NULL")
        .groupBy("region", "from_status", "to_status")
        .agg(F.count("*").alias("transition_count"))
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("region", "from_status")
    )
    return counts_df.withColumn(
        "probability", safe_divide(F.col("transition_count"), from_status_total)
    )


def find_steepest_ramps(hourly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's largest hourly changes in residual load (load minus wind and solar).

    Dispatchable plants have to follow the residual load. Spark keeps only the ``top_n`` rows per
    region in each task before it shuffles for the ranking.
    """
    residual_load = F.col("total_load_mwh") - wind_mwh() - F.col("solar_mwh")
    residual_df = (
        filter_whole_hours(hourly_df)
        .filter(F.col("total_load_mwh").isNotNull())
        .select(*HOUR_KEY, residual_load.alias("residual_mwh"))
    )
    ramps_df = with_lookback_columns(
        residual_df,
        ["region"],
        1,
        lambda window: {
            "ramp_mwh": F.col("residual_mwh") - previous("residual_mwh", window)
        },
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.abs("ramp_mwh").desc(), "timestamp_utc"
    )
    return (
        ramps_df.filter("ramp_mwh IS NOT NULL")
        .withColumn("ramp_rank", F.row_number().over(rank_window))
        .filter(F.col("ramp_rank") <= top_n)
        .select("region", "ramp_rank", "timestamp_utc", "residual_mwh", "ramp_mwh")
    )


def compute_weekly_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute mean load, renewable share and Critical hours by region, UTC weekday (1 is Monday) and hour."""
    return (
        filter_whole_hours(hourly_df)
        .groupBy(
            "region",
            F.expr("weekday(timestamp_utc) + 1 AS day_of_week"),
            F.expr("hour(timestamp_utc) AS hour_of_day"),
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.count_if(is_critical()).alias("critical_hours"),
            safe_divide(F.sum("total_load_mwh"), F.count("total_load_mwh")).alias(
                "avg_load_mwh"
            ),
            ENERGY_MODEL.metrics["renewable_share_pct"]
            .aggregate()
            .alias("renewable_share_pct"),
        )
    )
