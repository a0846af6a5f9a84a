"""Validate stored readings against the registry, the source data and physical limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import from_epoch_hours, epoch_hours, filter_whole_hours
from wattshed.functions.months import MonthReader, month_key, collect_months
from wattshed.functions.nearby import prefilter_by_keys
from wattshed.functions.numbers import sum_readings
from wattshed.operators import sequences
from wattshed.operators.staging import READING_KEY
from wattshed.schemas import GRID_TABLES, RawTable
from wattshed.session import settled
from wattshed.sources.points import POINT_ORDER

MIN_FLATLINE_HOURS = 6

# Physically possible (min, max) of each measure; None means unbounded.
WEATHER_RANGES = {
    "temperature_2m": (-90, 60),
    "wind_speed_10m": (0, None),
    "wind_direction_10m": (0, 360),
    "shortwave_radiation": (0, None),
    "cloud_cover": (0, 100),
    "precipitation": (0, None),
}


def find_registry_mismatches(
    raw_df: DataFrame, table: RawTable, filters_df: DataFrame
) -> DataFrame:
    """Count rows per filter with an unregistered ID, wrong category or mismatched name.

    Rows are pre-aggregated by ID and name, so the registry is joined to only a few rows per filter.
    """
    totals_df = raw_df.groupBy(
        "filter_id", F.col("filter_name").alias("stored_name")
    ).agg(F.count("*").alias("rows"), sum_readings().alias("mwh"))
    is_registered = F.col("category").isNotNull()
    problems = F.array(
        F.when(~is_registered, "unknown_filter"),
        F.when(F.col("category") != table.target, "wrong_category"),
        F.when(
            is_registered & F.expr("NOT stored_name <=> filter_name"), "name_mismatch"
        ),
    )
    return (
        totals_df.join(filters_df, "filter_id", "left")
        .withColumn("problem", F.explode(problems))
        .filter("problem IS NOT NULL")
        .groupBy("filter_id", "problem")
        .agg(F.sum("rows").alias("row_count"), F.sum("mwh").alias("affected_mwh"))
    )


def check_weather_ranges(raw_df: DataFrame) -> DataFrame:
    """Return the null count, out-of-range count, minimum and maximum per location and measure."""

    def build_summary_sql(
        measure: str, lower_bound: int, upper_bound: int | None
    ) -> str:
        exceeds_upper_bound = (
            "false" if upper_bound is None else f"{measure} > {upper_bound}"
        )
        return f"""struct(
            '{measure}' AS measure_name,
            count(*) AS row_count,
            count_if({measure} IS NULL) AS null_count,
            count_if({measure} < {lower_bound} OR {exceeds_upper_bound}) AS out_of_range_count,
            min({measure}) AS min_value,
            max({measure}) AS max_value)"""

    summaries = [
        F.expr(build_summary_sql(measure, *bounds))
        for measure, bounds in WEATHER_RANGES.items()
    ]
    summary_df = raw_df.groupBy("location_name").agg(
        F.array(*summaries).alias("measures")
    )
    return summary_df.select("location_name", F.inline("measures"))


def get_latest_hourly_values(raw_df: DataFrame) -> DataFrame:
    """Return the most recently ingested value per filter and whole hour."""
    latest_value = F.max(F.struct("ingested_at", "record_id", "value_mwh"))["value_mwh"]
    hourly_df = filter_whole_hours(raw_df)
    return hourly_df.groupBy("filter_id", "timestamp_utc").agg(
        latest_value.alias("value_mwh")
    )


def find_flatlines(raw_df: DataFrame, min_hours: int = MIN_FLATLINE_HOURS) -> DataFrame:
    """Find runs of consecutive hours in which a filter repeats one positive value, indicating a stuck meter.

    Readings are prefiltered so that only candidates for such a run are sorted.
    """
    positive_df = get_latest_hourly_values(
        prefilter_by_keys(raw_df, _find_flatline_candidates(raw_df, min_hours))
    ).filter("value_mwh > 0")
    runs_df = sequences.find_consecutive_runs(
        positive_df, ["filter_id", "value_mwh"], min_hours=min_hours
    )
    return runs_df.select(
        "filter_id", "first_hour", "last_hour", "hour_count", "value_mwh"
    )


def _find_flatline_candidates(raw_df: DataFrame, min_hours: int) -> DataFrame:
    """Return a superset of the (filter, hour) keys that belong to a flatline.

    Hours are grouped into blocks of half the minimum run length, so every flatline fully covers at
    least one block and ends within the blocks adjacent to those it covers. A fully covered block has
    a constant positive value, unless it also contains superseded readings.
    """
    block_hours = max((min_hours + 1) // 2, 1)
    blocks_df = (
        filter_whole_hours(raw_df.filter("value_mwh > 0"))
        .withColumn("hour", epoch_hours())
        .groupBy("filter_id", F.expr(f"hour - pmod(hour, {block_hours}) AS start"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("min(value_mwh) = max(value_mwh) AS is_flat"),
        )
        .filter(f"readings > {block_hours} OR (readings = {block_hours} AND is_flat)")
    )
    hours_df = blocks_df.withColumn(
        "hour",
        F.expr(
            f"explode(sequence(start - {block_hours - 1}, start + {2 * block_hours - 2}))"
        ),
    )
    return hours_df.select("filter_id", from_epoch_hours("hour").alias("timestamp_utc"))


def reconcile_with_source(points_df: DataFrame, read_stored: MonthReader) -> DataFrame:
    """Count the latest source points per filter that match, differ from or are missing from the stored rows.

    ``read_stored`` returns the union of both raw grid tables, labeled with each table's ``category``.
    Only months present in the source are read, and only each filter's source time range is aggregated.
    """
    source_df = settled(
        points_df.filter(
            F.col("category").isin([table.target for table in GRID_TABLES])
        )
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct(*POINT_ORDER, "value_mwh"))["value_mwh"].alias(
                "delivered_mwh"
            )
        )
    )
    series_key = F.struct("category", "filter_id", month_key().alias("month"))
    ranges_df = settled(
        source_df.groupBy(series_key.alias("series")).agg(
            F.min("timestamp_utc").alias("first_point"),
            F.max("timestamp_utc").alias("last_point"),
        )
    )
    is_in_source_range = (series_key == F.col("series")) & F.expr(
        "timestamp_utc BETWEEN first_point AND last_point"
    )
    candidates_df = read_stored(collect_months(source_df)).join(
        ranges_df, is_in_source_range, "left_semi"
    )
    # Use the value shared by all stored rows for a key, or null if they conflict or any is null.
    is_consistent = F.expr(
        "count(value_mwh) = count(*) AND min(value_mwh) = max(value_mwh)"
    )
    stored_df = candidates_df.groupBy(*READING_KEY).agg(
        F.when(is_consistent, F.min("value_mwh")).alias("stored_mwh"),
        F.lit(True).alias("is_stored"),
    )
    return (
        source_df.join(stored_df, READING_KEY, "left")
        .withColumn("is_equal", F.expr("delivered_mwh <=> stored_mwh"))
        .groupBy("filter_id", "category")
        .agg(
            F.expr("count(*) AS source_points"),
            F.expr("count_if(is_equal) AS equal_points"),
            F.expr("count_if(is_stored AND NOT is_equal) AS different_points"),
            F.expr("count_if(is_stored IS NULL) AS missing_points"),
            F.expr(
                "min(timestamp_utc) FILTER (WHERE NOT is_equal) AS first_problem_at"
            ),
        )
    )
