"""Predict a region's renewable generation from its weather.

Output is modelled as a steady part, plus solar in proportion to radiation, plus a wind power
curve that is linear between a few speeds. Each region gets its own weights, as each has its own
mix of plants.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.models.ridge import RegionalRidge
from wattshed.schemas import HOUR_KEY

MIN_TRAINING_HOURS = 100

# Knots of the piecewise linear power curve, as wind speeds in m/s.
_WIND_KNOTS = (0, 3, 6, 9, 12, 16)


def _ramp_expr(column: str, low: int, high: int) -> str:
    """Return SQL for a clipped linear ramp from 0 at ``low`` to 1 at ``high``. Nulls map to 0."""
    return f"least(1D, greatest(0D, ({column} - {low}) / {high - low}))"


WEATHER_FEATURES = {
    "sun": _ramp_expr("avg_solar_radiation", 0, 1200) + " * 3",
    **{
        f"wind_{low}": _ramp_expr("avg_wind_speed", low, high)
        for low, high in pairwise(_WIND_KNOTS)
    },
}

_REGRESSION = RegionalRidge(WEATHER_FEATURES, "renewable_mwh", penalty=0.05)


def train(hourly_df: DataFrame, model_path: str) -> None:
    """Fit and save weights for each region with enough hours of generation and weather data."""
    model_df = _REGRESSION.fit(hourly_df)
    model_df.filter(F.col("training_rows") >= MIN_TRAINING_HOURS).write.parquet(
        model_path
    )


def predict(hourly_df: DataFrame, model_path: str) -> DataFrame:
    """Return hourly actual, baseline (training mean) and predicted output for modelled regions."""
    model_df = hourly_df.sparkSession.read.parquet(model_path)
    return hourly_df.join(model_df, "region").select(
        *HOUR_KEY,
        F.col("renewable_mwh").alias("actual_mwh"),
        F.col("mean_label").alias("baseline_mwh"),
        F.greatest(_REGRESSION.predict(), F.lit(0.0)).alias("predicted_mwh"),
    )
