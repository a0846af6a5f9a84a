"""Completeness checks for hourly series: monthly coverage, gaps and coverage per registered filter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import (
    from_epoch_hours,
    epoch_hours,
    month_start,
    filter_whole_hours,
)
from wattshed.functions.energy import grid_status
from wattshed.functions.numbers import percent, sum_readings
from wattshed.operators import sequences
from wattshed.operators.distinct import count_distinct_timestamps
from wattshed.operators.gold import join_hourly_tables
from wattshed.schemas import ENERGY_SUM_TYPE, GENERATION, HOUR_KEY

# Number of hours after its last reading during which a filter is still expected to report.
FILTER_LOOKBACK_HOURS = 24


def count_rows_by_month(hourly_df: DataFrame) -> DataFrame:
    """Count the hourly rows per region and month."""
    return hourly_df.groupBy("region", month_start()).agg(
        F.count("*").alias("row_count")
    )


def find_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Return each gap of consecutive missing hours between a region's first and last whole hour."""
    return sequences.find_gaps(
        filter_whole_hours(hourly_df).select(*HOUR_KEY), ["region"]
    )


def completeness_by_month(hourly_df: DataFrame) -> DataFrame:
    """Count expected and present whole hours per month in each region's time range, including empty months."""
    region_window = Window.partitionBy("region").orderBy("month_start")
    present_months_df = (
        filter_whole_hours(hourly_df)
        .groupBy("region", month_start())
        .agg(
            F.count("*").alias("hours"),
            F.min("timestamp_utc").alias("first_hour"),
            F.max("timestamp_utc").alias("last_hour"),
        )
        .withColumns(
            {
                "is_first": F.row_number().over(region_window) == 1,
                "next_present": F.lead("month_start").over(region_window),
            }
        )
        .withColumnRenamed("month_start", "present")
    )
    # Fill in empty months by expanding each non-empty month up to the next non-empty one.
    month_range_sql = "sequence(present, coalesce(next_present - INTERVAL 1 MONTH, present), INTERVAL 1 MONTH)"
    all_months_df = present_months_df.withColumn(
        "month_start", F.explode(F.expr(month_range_sql))
    )

    is_present = F.col("month_start") == F.col("present")
    calendar_start = epoch_hours("month_start")
    calendar_end = epoch_hours("month_start + INTERVAL 1 MONTH")
    expected_start = F.when(
        F.col("is_first") & is_present, epoch_hours("first_hour")
    ).otherwise(calendar_start)
    expected_end = F.when(
        F.col("next_present").isNull(), epoch_hours("last_hour") + 1
    ).otherwise(calendar_end)
    present_hours = F.when(is_present, F.col("hours")).otherwise(0)
    return all_months_df.select(
        "region",
        "month_start",
        (calendar_end - calendar_start).alias("calendar_hours"),
        (expected_end - expected_start).alias("expected_hours"),
        present_hours.alias("present_hours"),
        (expected_end - expected_start - present_hours).alias("missing_hours"),
        (present_hours == calendar_end - calendar_start).alias("is_full_month"),
    )


def coverage_by_filter(filters_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return every registered filter with the time range and coverage percentage of its readings.

    ``stored_df`` is the union of both raw grid tables, labeled with each table's ``category``.
    """
    range_aggs = {
        "first_hour": (F.min("timestamp_utc"), F.min),
        "last_hour": (F.max("timestamp_utc"), F.max),
    }
    readings_df = filter_whole_hours(stored_df).filter(F.col("value_mwh").isNotNull())
    ranges_df = count_distinct_timestamps(
        readings_df, ["category", "filter_id"], "hours_present", range_aggs
    )
    expected_hours = epoch_hours("last_hour") - epoch_hours("first_hour") + 1
    return filters_df.join(ranges_df, ["category", "filter_id"], "left").select(
        *filters_df.columns,
        F.coalesce("hours_present", F.lit(0)).alias("hours_present"),
        "first_hour",
        "last_hour",
        percent(F.col("hours_present"), expected_hours).alias("coverage_pct"),
    )


def find_incomplete_hours(
    generation_df: DataFrame,
    load_df: DataFrame,
    filters_df: DataFrame,
    lookback_hours: int = FILTER_LOOKBACK_HOURS,
) -> DataFrame:
    """Return hours missing a registered generation filter that reported in the preceding ``lookback_hours``.

    The filter's last value is forward-filled to compute ``missing_mwh`` and ``estimated_status``. Each
    reading is exploded into the missing hours that follow it, which avoids joining filters to a calendar.

    Args:
        generation_df: clean generation rows.
        load_df: the total load per region and hour.
    """
    # Filter nulls up front. Otherwise the join below adds this predicate to only one of the two
    # branches, which prevents shuffle reuse.
    valid_df = filter_whole_hours(generation_df).filter(
        "filter_id IS NOT NULL AND region IS NOT NULL"
    )
    readings_df = valid_df.groupBy(*HOUR_KEY, "filter_id").agg(
        sum_readings().alias("reported")
    )
    energy_sum = F.sum("reported").cast(ENERGY_SUM_TYPE)
    present_df = readings_df.groupBy(*HOUR_KEY).agg(
        F.count("*").alias("reporting_filters"),
        energy_sum.alias("total_generation_mwh"),
    )

    with_next_hour_df = sequences.with_lookback_columns(
        readings_df.withColumn("hour", epoch_hours()),
        ["region", "filter_id"],
        lookback_hours,
        lambda window: {
            "next_hour": sequences.previous("hour", window, lookback_hours)
        },
        reverse=True,
    )
    missing_df = (
        with_next_hour_df.withColumn(
            "last_silent", F.expr(f"coalesce(next_hour - 1, hour + {lookback_hours})")
        )
        .filter("last_silent > hour")
        .join(
            filters_df.filter(F.col("category") == GENERATION.target).select(
                "filter_id"
            ),
            "filter_id",
        )
        .withColumn("silent", F.expr("explode(sequence(hour + 1, last_silent))"))
        .groupBy("region", from_epoch_hours("silent").alias("timestamp_utc"))
        .agg(F.count("*").alias("absent_filters"), energy_sum.alias("missing_mwh"))
    )
    return join_hourly_tables(
        join_hourly_tables(present_df, missing_df, "inner"), load_df
    ).select(
        *HOUR_KEY,
        "reporting_filters",
        "absent_filters",
        "total_generation_mwh",
        "missing_mwh",
        grid_status("total_generation_mwh - total_load_mwh").alias("grid_status"),
        grid_status("total_generation_mwh + missing_mwh - total_load_mwh").alias(
            "estimated_status"
        ),
    )
