"""Effects of weather on generation and load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.energy import wind_mwh
from wattshed.functions.numbers import EPSILON
from wattshed.operators.median import compute_exact_summary

# Approximate turbine cut-out speed in m/s, so all higher speeds share one bin.
MAX_WIND_SPEED_BIN = 25

_MIN_HOURS_FOR_FIT = 3


def compute_correlations(hourly_df: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of three weather and energy pairs per region.

    Correlation, slope and intercept are null with fewer than three hours or if either variable is constant.
    """
    variable_pairs = {
        "wind": (F.col("avg_wind_speed"), wind_mwh()),
        "solar": (F.col("avg_solar_radiation"), F.col("solar_mwh")),
        "load": (F.col("avg_temperature"), F.col("total_load_mwh")),
    }
    pair_stats = [
        _regression_stats(name, x, y.cast("double"))
        for name, (x, y) in variable_pairs.items()
    ]
    stats_df = hourly_df.groupBy("region").agg(F.array(*pair_stats).alias("pairs"))
    return stats_df.select("region", F.inline("pairs")).selectExpr(
        "region",
        "pair_name",
        "hour_count",
        "IF(can_fit, greatest(-1D, least(1D, sxy / sqrt(sxx * syy))), NULL) AS correlation",
        "IF(can_fit, sxy / sxx, NULL) AS slope",
        "IF(can_fit, mean_y - mean_x * sxy / sxx, NULL) AS intercept",
    )


def _regression_stats(pair_name: str, x: Column, y: Column) -> Column:
    def is_non_constant(column: Column) -> Column:
        paired_values = F.when(x.isNotNull() & y.isNotNull(), column)
        return F.max(paired_values) - F.min(paired_values) >= EPSILON

    sample_count = F.regr_count(y, x)
    return F.struct(
        F.lit(pair_name).alias("pair_name"),
        sample_count.alias("hour_count"),
        (
            (sample_count >= _MIN_HOURS_FOR_FIT)
            & is_non_constant(x)
            & is_non_constant(y)
        ).alias("can_fit"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )


def compute_power_curve(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum wind output per region and 1 m/s wind speed bin."""
    capped_speed = F.least(F.col("avg_wind_speed"), F.lit(MAX_WIND_SPEED_BIN))
    # Round before flooring, so that a mean of 4.9999999999 from 4.9 and 5.1 falls in bin 5.
    speed_bin = F.floor(F.round(capped_speed, 6)).cast("int")
    binned_df = hourly_df.filter("avg_wind_speed IS NOT NULL").select(
        "region", speed_bin.alias("speed_band"), wind_mwh().alias("wind_mwh")
    )
    return compute_exact_summary(
        binned_df, ["region", "speed_band"], "wind_mwh"
    ).withColumnsRenamed(
        {
            "count": "hour_count",
            "mean": "avg_wind_mwh",
            "median": "median_wind_mwh",
            "max": "max_wind_mwh",
        }
    )
