"""Day-ahead load forecast per region.

The forecast is the region's typical load for the day type and hour, adjusted by recent deviations
from that profile. The model works in log space to keep forecasts positive, and uses medians and
clipped deviations so that an outlier reading doesn't propagate to the next day.

Inputs have one total load per region and whole hour.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattshed.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, timestamp_literal
from wattshed.models.ridge import RegionalRidge
from wattshed.operators.sequences import lookback_frame, with_lookback_columns
from wattshed.schemas import HOUR_KEY

HORIZON_HOURS = HOURS_PER_DAY
MIN_HISTORY_HOURS = HOURS_PER_WEEK

# Each feature is the mean deviation over a window of this many hours, lagged by the horizon.
_LOOKBACK_HOURS = {
    "last_hour": 1,
    "last_day": HOURS_PER_DAY,
    "last_week": HOURS_PER_WEEK,
}
_MAX_DEVIATION = 0.2

_REGRESSION = RegionalRidge(
    {name: f"coalesce({name}, 0)" for name in _LOOKBACK_HOURS},
    "deviation",
    penalty=0.02,
)

# Weekdays share 24 hourly slots; Saturday and Sunday each have their own.
_PROFILE_SLOT_EXPR = (
    "greatest(weekday(timestamp_utc) - 4, 0) * 24 + hour(timestamp_utc)"
)


def train(load_df: DataFrame, forecast_start: datetime, model_path: str) -> None:
    """Fit and save a model for forecasting from ``forecast_start`` onwards.

    Only regions with at least a week of load history before that hour are included. The model is
    fitted only on loads at least one forecast horizon older than ``forecast_start``.
    """
    timestamp = F.col("timestamp_utc")
    is_training_row = timestamp <= timestamp_literal(
        forecast_start - timedelta(hours=HORIZON_HOURS)
    )
    slot_stats = (
        load_df.filter(timestamp < timestamp_literal(forecast_start))
        .groupBy("region", F.expr(_PROFILE_SLOT_EXPR).alias("slot"))
        .agg(
            F.count("*").alias("hours"),
            F.percentile_approx(
                F.when(is_training_row, F.log("total_load_mwh")), 0.5
            ).alias("typical"),
        )
    )
    profiles = slot_stats.groupBy("region").agg(
        F.sum("hours").alias("hours"),
        F.map_from_entries(F.collect_list(F.struct("slot", "typical"))).alias(
            "by_slot"
        ),
        F.avg("typical").alias("overall"),
    )
    profiles.filter(F.col("hours") >= MIN_HISTORY_HOURS).write.parquet(
        f"{model_path}/profiles"
    )
    training_df = _with_features(load_df.filter(is_training_row), model_path)
    _REGRESSION.fit(training_df).write.parquet(f"{model_path}/weights")


def forecast(load_df: DataFrame, start: datetime, model_path: str) -> DataFrame:
    """Return the actual, previous-day and forecast load for each hour from ``start`` onwards.

    To forecast a future hour, include a row for it with a null load.
    """
    timestamp = F.col("timestamp_utc")
    lookback_start = start - timedelta(
        hours=HORIZON_HOURS + max(_LOOKBACK_HOURS.values())
    )
    features_df = _with_features(
        load_df.filter(timestamp >= timestamp_literal(lookback_start)), model_path
    )
    weights = load_df.sparkSession.read.parquet(f"{model_path}/weights")
    return (
        features_df.filter(timestamp >= timestamp_literal(start))
        .join(weights, "region")
        .select(
            *HOUR_KEY,
            F.col("total_load_mwh").alias("actual_mwh"),
            "baseline_mwh",
            F.exp(F.col("typical") + _clip_deviation(_REGRESSION.predict())).alias(
                "predicted_mwh"
            ),
        )
    )


def _clip_deviation(deviation: Column) -> Column:
    limit = F.signum(deviation) * _MAX_DEVIATION
    return F.when(F.abs(deviation) > _MAX_DEVIATION, limit).otherwise(deviation)


def _with_features(load_df: DataFrame, model_path: str) -> DataFrame:
    profiles = load_df.sparkSession.read.parquet(f"{model_path}/profiles")
    typical_log_load = F.expr(
        f"coalesce(by_slot[{_PROFILE_SLOT_EXPR}], by_slot[hour(timestamp_utc)], overall)"
    )
    deviations_df = (
        load_df.join(profiles, "region")
        .select(*HOUR_KEY, "total_load_mwh", typical_log_load.alias("typical"))
        .withColumn(
            "deviation", _clip_deviation(F.log("total_load_mwh") - F.col("typical"))
        )
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def lagged_frame(hours: int) -> WindowSpec:
            return lookback_frame(window, HORIZON_HOURS + hours - 1, HORIZON_HOURS)

        means = {
            name: F.avg("deviation").over(lagged_frame(hours))
            for name, hours in _LOOKBACK_HOURS.items()
        }
        return {**means, "baseline_mwh": F.max("total_load_mwh").over(lagged_frame(1))}

    return with_lookback_columns(
        deviations_df,
        ["region"],
        HORIZON_HOURS + max(_LOOKBACK_HOURS.values()),
        build_lag_features,
    )
