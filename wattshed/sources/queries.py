"""Queries over the raw replies in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.numbers import decimals_to_doubles
from wattshed.session import settled
from wattshed.sources import chunks, points, skipped
from wattshed.sources.replies import (
    REPLY_FORMATS,
    GRID_PAYLOAD_TABLES,
    union_invalid_replies,
)
from wattshed.sources.tables import read_grid_points, read_replies, read_table
from wattshed.storage.lake import Lake


def chunk_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chunk in the valid index replies, with its list position and start time."""
    return chunks.explode_index_chunks(read_replies(spark, data_dir, "index_payloads"))


def latest_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk to load for each hourly run and registered filter."""
    is_hourly = F.col("job_kind") == chunks.HOURLY
    indexes_df = read_replies(spark, data_dir, "index_payloads").filter(is_hourly)
    return chunks.select_required_chunks(
        indexes_df, read_table(spark, data_dir, "filter_ref")
    ).selectExpr(
        "run_at", "filter_id", "region", "index_fetch_id AS fetch_id", "chunk_ms"
    )


def backfill_chunk_plan(
    spark: SparkSession, data_dir: str, cutoff: datetime = chunks.BACKFILL_START
) -> DataFrame:
    """Return the chunks each backfill requires from the cutoff onward, marked ready, bad or missing."""
    indexes_df, series_df = (
        read_replies(spark, data_dir, name).filter(F.col("job_kind") == chunks.BACKFILL)
        for name in GRID_PAYLOAD_TABLES
    )
    required_df = chunks.select_required_chunks(
        indexes_df, read_table(spark, data_dir, "filter_ref"), cutoff
    )
    return chunks.classify_chunk_status(required_df, series_df).drop("job_kind")


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points from all valid series replies as typed grid rows."""
    return decimals_to_doubles(read_grid_points(spark, data_dir).drop("job_kind"))


def weather_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, location and hour from the latest valid reply to each request."""
    forecasts_df = points.get_latest_valid_forecasts(
        read_replies(spark, data_dir, "weather_payloads")
    )
    return points.forecast_points(
        forecasts_df, read_table(spark, data_dir, "weather_locations")
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid replies with their payloads, and list them with their rejection reasons."""
    quarantine = Lake.scratch(spark).table("quarantine")
    quarantine.append(
        union_invalid_replies(
            {name: read_replies(spark, data_dir, name) for name in REPLY_FORMATS}
        )
    )
    return quarantine.read().selectExpr(
        "source_table",
        "fetch_id",
        "run_at",
        "http_status",
        "reason",
        "CAST(length(payload) AS BIGINT) AS payload_length",
    )


def skipped_requests(
    spark: SparkSession, data_dir: str, cutoff: datetime = chunks.BACKFILL_START
) -> DataFrame:
    """Return the filters, chunks and locations for which a run has no data to load after retries."""
    indexes_df = read_replies(spark, data_dir, "index_payloads")
    required_df = settled(
        chunks.select_required_chunks(
            indexes_df, read_table(spark, data_dir, "filter_ref"), cutoff
        )
    )
    return skipped.report(
        skipped.filters(indexes_df, required_df),
        skipped.find_skipped_chunks(
            required_df, read_replies(spark, data_dir, "series_payloads")
        ),
        skipped.find_skipped_locations(
            read_replies(spark, data_dir, "weather_payloads"),
            read_table(spark, data_dir, "weather_locations"),
        ),
    )
