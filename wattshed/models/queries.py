"""Train each model on a data directory, save it to a scratch lake, and score the holdout set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import timestamp_literal, filter_whole_hours
from wattshed.functions.numbers import decimals_to_doubles
from wattshed.models import (
    critical_warning,
    load_forecast,
    load_shapes,
    renewable_output,
)
from wattshed.storage.lake import Lake
from wattshed.views import open_views

# The first hour that is held out from training.
HOLDOUT_START = datetime(2026, 3, 2)


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete days of all regions into four typical daily load shapes."""
    shapes_df = load_shapes.compute_daily_shapes(
        open_views(spark, data_dir).load_series()
    )
    return load_shapes.cluster_shapes(
        shapes_df, Lake.scratch(spark).model_path("load_shapes")
    )


def renewable_output_model(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Learn each region's renewable generation from its weather, and predict the held-out hours."""
    hourly_df = open_views(spark, data_dir).generation_with_weather()
    model_path = Lake.scratch(spark).model_path("renewable_output")
    is_holdout = F.col("timestamp_utc") >= timestamp_literal(holdout)
    renewable_output.train(hourly_df.filter(~is_holdout), model_path)
    return decimals_to_doubles(
        renewable_output.predict(hourly_df.filter(is_holdout), model_path)
    )


def load_forecast_day_ahead(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast each region's holdout load a day ahead, with the previous day's load as baseline."""
    load_df = open_views(spark, data_dir).load_series()
    model_path = Lake.scratch(spark).model_path("load_forecast")
    load_forecast.train(load_df, holdout, model_path)
    return decimals_to_doubles(load_forecast.forecast(load_df, holdout, model_path))


def critical_hour_warning(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout hour is Critical from weather and earlier hours."""
    hourly_df = filter_whole_hours(open_views(spark, data_dir).gold()).filter(
        "total_load_mwh IS NOT NULL"
    )
    model_path = Lake.scratch(spark).model_path("critical_warning")
    critical_warning.train(
        hourly_df.filter(F.col("timestamp_utc") < timestamp_literal(holdout)),
        model_path,
    )
    return critical_warning.predict_critical_hours(hourly_df, holdout, model_path)
