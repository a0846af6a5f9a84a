"""The gold layer: generation, load and weather joined, with renewable share, balance and status.

All inputs are hourly silver tables. They are already grouped by the join key, so the joins need
no additional shuffle when the inputs are computed in the same plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.energy import SOURCE_COLUMNS, grid_status
from wattshed.functions.frames import union_with_label
from wattshed.functions.numbers import percent
from wattshed.operators.silver import WEATHER_MEANS
from wattshed.schemas import HOUR_KEY

GOLD_COLUMNS = [
    *HOUR_KEY,
    "total_generation_mwh",
    "renewable_mwh",
    "conventional_mwh",
    *SOURCE_COLUMNS,
    "total_load_mwh",
    "renewable_share_pct",
    "generation_load_delta_mwh",
    *WEATHER_MEANS,
    "grid_status",
]


def join_hourly_tables(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two hourly tables with a sort-merge join.

    Hourly data compresses so well in Parquet that Spark would otherwise broadcast millions of rows.
    """
    return left.join(right.hint("merge"), HOUR_KEY, how)


def with_balance(hourly_df: DataFrame) -> DataFrame:
    """Add renewable share, generation minus load, and the grid status derived from that delta."""
    delta = "total_generation_mwh - total_load_mwh"
    return hourly_df.withColumns(
        {
            "renewable_share_pct": percent(
                F.col("renewable_mwh"), F.col("total_generation_mwh")
            ),
            "generation_load_delta_mwh": F.expr(delta),
            "grid_status": grid_status(delta),
        }
    )


def build_hourly_balance(
    generation: DataFrame, load: DataFrame, how: str = "left"
) -> DataFrame:
    """Build the gold rows without the weather columns."""
    return with_balance(join_hourly_tables(generation, load, how))


def gold_hours(
    generation: DataFrame, load: DataFrame, weather: DataFrame, how: str = "left"
) -> DataFrame:
    """Build one gold row per region and hour with generation data.

    With ``how="inner"``, keep only the hours present in all three sources.
    """
    return join_hourly_tables(
        build_hourly_balance(generation, load, how), weather, how
    ).selectExpr(*GOLD_COLUMNS)


def source_presence(
    generation: DataFrame, load: DataFrame, weather: DataFrame
) -> DataFrame:
    """For each region and hour found in any source, flag which sources contain it."""
    sources = {"has_generation": generation, "has_load": load, "has_weather": weather}
    keys_df = union_with_label(
        "source", {flag: df.select(*HOUR_KEY) for flag, df in sources.items()}
    )
    return keys_df.groupBy(*HOUR_KEY).agg(
        *(F.bool_or(F.col("source") == flag).alias(flag) for flag in sources)
    )


def find_unmatched_hours(presence_df: DataFrame) -> DataFrame:
    """Return the hours from :func:`source_presence` that are missing from at least one source."""
    return presence_df.filter("NOT (has_generation AND has_load AND has_weather)")


def lost_hours(presence_df: DataFrame) -> DataFrame:
    """Return one row counting the generation hours an inner join drops, by missing source."""
    return presence_df.filter("has_generation").selectExpr(
        "count(*) AS generation_hours",
        "count_if(NOT has_load) AS without_load",
        "count_if(NOT has_weather) AS without_weather",
        "count_if(NOT (has_load AND has_weather)) AS lost_hours",
    )


def aggregate_all_regions(hourly_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Sum all regions per timestamp and add the mean wind speed across all clean weather rows."""
    totals = hourly_df.groupBy("timestamp_utc").agg(
        F.count("*").alias("region_count"),
        F.count("total_load_mwh").alias("regions_with_load"),
        F.sum("total_generation_mwh").alias("total_generation_mwh"),
        F.sum("renewable_mwh").alias("renewable_mwh"),
        F.sum("total_load_mwh").alias("total_load_mwh"),
    )
    avg_wind = weather.groupBy("timestamp_utc").agg(
        F.avg("wind_speed_10m").alias("avg_wind_speed")
    )
    return (
        with_balance(totals)
        .drop("generation_load_delta_mwh")
        .join(avg_wind, "timestamp_utc", "left")
    )
