"""Report the requests in an ingestion run that produced no data, with the reason for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.frames import conform_to_schema, union_all
from wattshed.sources.chunks import (
    CHUNK_REQUEST,
    HOURLY,
    INDEX_REQUEST,
    classify_chunk_status,
)
from wattshed.sources.replies import REQUEST_COLUMNS, is_valid_reply


def filters(indexes_df: DataFrame, required_df: DataFrame) -> DataFrame:
    """Return index requests that produced no chunks to load.

    The reason is ``bad_index`` if no reply is valid, or ``no_chunk`` if the index lists no eligible
    chunks or the filter isn't registered.
    """
    requests_df = indexes_df.groupBy(*INDEX_REQUEST).agg(
        F.bool_or(is_valid_reply()).alias("is_readable")
    )
    reason = F.when(F.col("is_readable"), "no_chunk").otherwise("bad_index")
    return requests_df.join(required_df, INDEX_REQUEST, "left_anti").withColumn(
        "reason", reason
    )


def find_skipped_chunks(required_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return required chunks with no valid reply, marked ``bad_chunk`` or ``missing_chunk``."""
    failed_df = classify_chunk_status(required_df, series_df).filter(
        "outcome != 'ready'"
    )
    return failed_df.selectExpr(*CHUNK_REQUEST, "outcome || '_chunk' AS reason")


def find_skipped_locations(
    forecasts_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return weather requests that failed (``bad_forecast``) or are for an ``unknown_location``."""
    requests_df = forecasts_df.groupBy(
        "run_at", F.lit(HOURLY).alias("job_kind"), "location_name"
    ).agg(F.bool_or(is_valid_reply()).alias("is_readable"))
    reason = F.when(F.col("region").isNull(), "unknown_location").when(
        ~F.col("is_readable"), "bad_forecast"
    )
    classified_df = requests_df.join(locations_df, "location_name", "left").withColumn(
        "reason", reason
    )
    return classified_df.filter("reason IS NOT NULL")


def report(*skipped_dfs: DataFrame) -> DataFrame:
    """Union skipped filters, chunks and locations into a common schema."""
    return conform_to_schema(
        union_all(skipped_dfs), {**REQUEST_COLUMNS, "reason": "string"}
    )
