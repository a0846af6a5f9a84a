"""Flatten parsed series and weather replies into typed readings.

Replies are joined to their reference table before they are flattened, so the join processes one
row per reply instead of one per point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import from_epoch_ms
from wattshed.schemas import WEATHER_MEASURES
from wattshed.sources.replies import is_valid_reply

RESOLUTION = "hour"

# Sort key that puts points in arrival order across replies.
POINT_ORDER = ("run_at", "fetch_id", "point_index")

_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"


def explode_series_points(series: DataFrame) -> DataFrame:
    """Explode valid replies into one row per point with its timestamp and value, dropping null values."""
    points_df = series.filter(is_valid_reply()).selectExpr(
        "*", "posexplode(body) AS (point_index, point)"
    )
    typed_columns = {
        "timestamp_utc": from_epoch_ms("point.epoch_ms"),
        "value_mwh": F.col("point.value_mwh"),
    }
    return (
        points_df.filter("point.value_mwh IS NOT NULL")
        .withColumns(typed_columns)
        .drop("body", "point", "payload", "reason")
    )


def grid_points(series: DataFrame) -> DataFrame:
    """Return one grid row per non-null value from replies already joined to ``filter_ref``."""
    return explode_series_points(series).selectExpr(
        "fetch_id",
        "point_index",
        "run_at",
        "job_kind",
        "category",
        "filter_id",
        "filter_name",
        "region",
        f"'{RESOLUTION}' AS resolution",
        "timestamp_utc",
        "value_mwh",
    )


def get_latest_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid reply for each run and location, discarding earlier attempts."""
    return (
        forecasts.filter(is_valid_reply())
        .groupBy("run_at", "location_name", "reason")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            F.max_by("body", "fetch_id").alias("body"),
        )
    )


def forecast_points(forecasts: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode each valid reply's ``time`` array, pairing each entry with the measures at its index.

    Short or missing measure arrays yield nulls. Coordinates come from the registered location,
    because a reply only identifies the weather model's grid cell.
    """
    exploded_df = (
        forecasts.filter(is_valid_reply())
        .join(locations, "location_name")
        .selectExpr("*", "posexplode(body.time) AS (point_index, entry)")
        .withColumn("timestamp_utc", _parse_iso_minute(F.col("entry")))
    )
    return exploded_df.selectExpr(
        "fetch_id",
        "point_index",
        "run_at",
        "location_name",
        "latitude",
        "longitude",
        "timestamp_utc",
        *(f"get(body.{name}, point_index) AS {name}" for name in WEATHER_MEASURES),
    )


def _parse_iso_minute(text: Column) -> Column:
    return F.when(text.rlike(_ISO_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))
