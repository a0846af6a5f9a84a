"""Health metrics for the raw tables and the loaders that populate them."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import (
    HOURS_PER_WEEK,
    utc_date,
    timestamp_literal,
    seconds_between,
)
from wattshed.functions.frames import union_with_label
from wattshed.schemas import GENERATION, LOAD, WEATHER, RawTable
from wattshed.sources.replies import HTTP_OK

FRESHNESS_TARGET = timedelta(hours=1)

# The column monitored for nulls in each raw table.
MONITORED_COLUMNS = {
    GENERATION: "value_mwh",
    LOAD: "value_mwh",
    WEATHER: "temperature_2m",
}

# Columns that identify responses to the same request within a run.
REQUEST_KEYS = {
    "index_payloads": ("filter_id", "region"),
    "series_payloads": ("filter_id", "region", "chunk_ms"),
    "weather_payloads": ("location_name",),
}

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per day.
_SKETCH_BITS = 14


def count_rows_and_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and the null count of each given column in a single pass."""

    def build_metric(metric: str, column: str | None, count_sql: str):
        return F.struct(
            F.lit(metric).alias("metric"),
            F.lit(column).cast("string").alias("column_name"),
            F.expr(count_sql).alias("metric_value"),
        )

    null_counts = [
        build_metric("null_count", name, f"count_if(`{name}` IS NULL)")
        for name in columns
    ]
    metrics_df = df.agg(
        F.array(build_metric("row_count", None, "count(*)"), *null_counts).alias("all")
    )
    return metrics_df.select(F.inline("all"))


def compute_raw_table_metrics(
    raw_dfs: Mapping[RawTable, DataFrame], measured_at: datetime
) -> DataFrame:
    """Compute each raw table's row count and the null count of its monitored column."""
    count_dfs = {
        table.name: count_rows_and_nulls(df, [MONITORED_COLUMNS[table]])
        for table, df in raw_dfs.items()
    }
    return union_with_label("table_name", count_dfs).withColumn(
        "measured_at", timestamp_literal(measured_at)
    )


def get_latest_writes(df: DataFrame, key_column: str, as_of: datetime) -> DataFrame:
    """Return the maximum ``ingested_at`` and ``timestamp_utc`` per key for rows ingested up to ``as_of``."""
    ingested_df = df.filter(F.col("ingested_at") <= timestamp_literal(as_of))
    return ingested_df.groupBy(key_column).agg(
        *(F.max(name).alias(name) for name in ("ingested_at", "timestamp_utc"))
    )


def check_freshness(
    df: DataFrame, as_of: datetime, max_lag: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Return each region's ingestion lag at ``as_of`` and whether it is within ``max_lag``."""
    lag_seconds = F.floor(
        seconds_between("ingested_at", timestamp_literal(as_of))
    ).cast("long")
    return get_latest_writes(df, "region", as_of).select(
        "region",
        F.col("ingested_at").alias("last_ingested_at"),
        lag_seconds.alias("lag_seconds"),
        (lag_seconds <= max_lag.total_seconds()).alias("is_fresh"),
        F.col("timestamp_utc").alias("newest_timestamp"),
    )


def estimate_daily_series_counts(df: DataFrame, table: RawTable) -> DataFrame:
    """Return the row count and approximate number of distinct series per day.

    Each task shuffles one HyperLogLog sketch per day instead of every distinct series.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(table.series), _SKETCH_BITS)
    # Union the sketch with itself: an unmerged sketch's estimate depends on row order, a merged one's doesn't.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        df.filter("timestamp_utc IS NOT NULL")
        .groupBy(utc_date().alias("day_utc"))
        .agg(F.count("*").alias("row_count"), estimate.alias("series_estimate"))
    )


def summarize_fetch_outcomes(
    responses_df: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Count retried, recovered and failed requests per run, without reading response bodies."""
    is_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    requests_df = responses_df.groupBy("run_at", *request_key).agg(
        F.count_distinct("fetch_id").alias("replies"),
        F.bool_or(is_ok).alias("any_ok"),
        F.bool_and(is_ok).alias("all_ok"),
    )
    return requests_df.groupBy("run_at").agg(
        F.expr("count(*) AS request_count"),
        F.expr("sum(replies) AS reply_count"),
        F.expr("count_if(replies > 1) AS retried_requests"),
        F.expr("count_if(NOT any_ok) AS failed_requests"),
        F.expr("count_if(any_ok AND NOT all_ok) AS recovered_requests"),
        F.expr("bool_and(any_ok) AS run_ok"),
    )


def run_quality(staged_df: DataFrame) -> DataFrame:
    """Count staged grid rows and quality issues per run and category. Supports batch and streaming."""
    is_old = f"timestamp_utc < run_at - INTERVAL {HOURS_PER_WEEK} HOURS"
    return staged_df.groupBy("run_at", "category").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(value_mwh IS NULL) AS null_values"),
        F.expr("count_if(value_mwh < 0) AS negative_values"),
        F.expr("count_if(timestamp_utc IS NULL) AS null_timestamps"),
        F.expr(f"count_if({is_old}) AS old_readings"),
    )


def latest_readings(staged_df: DataFrame) -> DataFrame:
    """Return each filter's latest staged reading and its lag behind the loader. Supports batch and streaming."""
    reading = F.struct("timestamp_utc", "run_at", "arrival_id", "region", "value_mwh")
    latest_df = (
        staged_df.filter("timestamp_utc IS NOT NULL")
        .groupBy("filter_id")
        .agg(F.max(reading).alias("newest"), F.max("run_at").alias("last_run_at"))
    )
    lag_minutes = F.floor(
        seconds_between("newest.timestamp_utc", "last_run_at") / 60
    ).cast("long")
    return latest_df.select(
        "filter_id",
        "newest.region",
        "newest.timestamp_utc",
        "newest.value_mwh",
        "last_run_at",
        lag_minutes.alias("lag_minutes"),
    )
