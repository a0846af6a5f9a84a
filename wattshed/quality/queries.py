"""Run quality checks and repairs for a data directory. Inputs are never modified."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.frames import union_with_label
from wattshed.functions.months import in_months
from wattshed.functions.numbers import decimals_to_doubles
from wattshed.operators.silver import with_region
from wattshed.operators.staging import GRID_STAGE, WEATHER_STAGE, union_by_category
from wattshed.plans.bronze import clone_to_scratch_lake
from wattshed.plans.upkeep import deduplicate_raw, record_quality, record_quality_by_run
from wattshed.quality import coverage, keys, metrics, readings, refetch, trend
from wattshed.schemas import GRID_TABLES, RAW_TABLE_NAMES, WEATHER
from wattshed.sources.chunks import BACKFILL_START, explode_index_chunks
from wattshed.sources.tables import read_grid_points, read_replies, read_table
from wattshed.storage.lake import Lake
from wattshed.views import open_views

# Checks take their timestamp as a parameter instead of reading the system clock, so they are reproducible.
CHECK_TIME = datetime(2026, 3, 8, 18)


def quality_monitor(
    spark: SparkSession, data_dir: str, measured_at: datetime = CHECK_TIME
) -> DataFrame:
    """Compute row and null counts for the raw tables and append them to the quality history.

    If ``data_dir`` is a lake, its own history table is used and earlier measurements are preserved.
    """
    lake = Lake(spark, data_dir)
    if not lake.exists:
        lake = clone_to_scratch_lake(spark, data_dir, *RAW_TABLE_NAMES)
    return record_quality(lake, measured_at)


def quality_trend(
    spark: SparkSession, data_dir: str, measured_at: datetime = CHECK_TIME
) -> DataFrame:
    """Return raw table row and null counts after each staged run, flagging stalls and null count spikes."""
    lake = clone_to_scratch_lake(spark, data_dir, *RAW_TABLE_NAMES)
    staged_dfs = {
        stage: read_table(spark, data_dir, stage.name)
        for stage in (GRID_STAGE, WEATHER_STAGE)
    }
    record_quality_by_run(lake, staged_dfs, measured_at)
    return trend.with_metric_changes(
        lake.read("quality_by_run"), order="measurement_no"
    )


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Check whether each raw table received data for each region in the hour before ``as_of``."""
    views = open_views(spark, data_dir)
    raw_dfs = views.raw()
    location_writes_df = metrics.get_latest_writes(
        raw_dfs[WEATHER], WEATHER.series, as_of
    )
    raw_dfs[WEATHER] = with_region(location_writes_df, views.table("weather_locations"))
    return union_with_label(
        "table_name",
        {
            table.name: metrics.check_freshness(df, as_of)
            for table, df in raw_dfs.items()
        },
    )


def approx_reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many filters and locations report each day, to detect feed outages."""
    raw_dfs = open_views(spark, data_dir).raw()
    daily_count_dfs = {
        table.name: metrics.estimate_daily_series_counts(df, table)
        for table, df in raw_dfs.items()
    }
    return union_with_label("table_name", daily_count_dfs)


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests succeeded, were retried or failed in each loader run."""
    summary_dfs = {
        name: metrics.summarize_fetch_outcomes(
            read_table(spark, data_dir, name), request_key
        )
        for name, request_key in metrics.REQUEST_KEYS.items()
    }
    return union_with_label("source_table", summary_dfs)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the primary keys and merge keys of the bronze tables are unique."""
    views = open_views(spark, data_dir)
    filters_df = views.table("filter_ref")
    checks = {
        "filter_ref": {"primary": keys.check_key_uniqueness(filters_df, ["filter_id"])}
    }
    for table, df in views.raw().items():
        checks[table.name] = {
            "primary": keys.check_key_uniqueness(df, ["record_id"]),
            "merge": keys.check_key_uniqueness(df, table.merge_key),
        }
    return union_with_label(
        "table_name",
        {name: union_with_label("key_kind", dfs) for name, dfs in checks.items()},
    )


def raw_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate copies of the raw tables by merge key, and list the removed rows."""
    removed_df = deduplicate_raw(
        clone_to_scratch_lake(spark, data_dir, *RAW_TABLE_NAMES)
    )
    return removed_df.select(
        "table_name", "record_id", "kept_record_id", "values_differ"
    )


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows per region and month."""
    return coverage.count_rows_by_month(open_views(spark, data_dir).hourly_generation())


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each region's hourly series."""
    return coverage.find_missing_hours(open_views(spark, data_dir).hourly_generation())


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected and present hours per region and month, including empty months."""
    return coverage.completeness_by_month(
        open_views(spark, data_dir).hourly_generation()
    )


def partial_hour_audit(
    spark: SparkSession, data_dir: str, within: int = coverage.FILTER_LOOKBACK_HOURS
) -> DataFrame:
    """Find hours where a missing source understates generation, and estimate their grid status."""
    views = open_views(spark, data_dir)
    audit_df = coverage.find_incomplete_hours(
        views.clean_generation(), views.total_load(), views.table("filter_ref"), within
    )
    return decimals_to_doubles(audit_df)


def gap_refetch_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CHECK_TIME,
    cutoff: datetime = BACKFILL_START,
) -> DataFrame:
    """List available chunks with hours missing from storage, and whether landed responses can backfill them."""
    views = open_views(spark, data_dir)
    chunks_df = explode_index_chunks(read_replies(spark, data_dir, "index_payloads"))
    stored_df = union_by_category(views.raw(GRID_TABLES))
    landed_df = read_grid_points(spark, data_dir)
    return refetch.find_chunks_with_gaps(
        chunks_df, views.table("filter_ref"), stored_df, landed_df, cutoff, as_of
    )


def filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered filter with the time range and coverage percentage of its readings."""
    views = open_views(spark, data_dir)
    stored_df = union_by_category(views.raw(GRID_TABLES))
    return coverage.coverage_by_filter(views.table("filter_ref"), stored_df)


def filter_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw grid rows with an unregistered filter, wrong category or mismatched filter name."""
    views = open_views(spark, data_dir)
    filters_df = views.table("filter_ref")
    mismatch_dfs = {
        table.name: readings.find_registry_mismatches(df, table, filters_df)
        for table, df in views.raw(GRID_TABLES).items()
    }
    return decimals_to_doubles(union_with_label("table_name", mismatch_dfs))


def weather_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and physically impossible weather values per location and measure."""
    return readings.check_weather_ranges(
        open_views(spark, data_dir).table(WEATHER.name)
    )


def frozen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flatlines: six or more consecutive hours in which a filter reports the same positive value."""
    raw_dfs = open_views(spark, data_dir).raw(GRID_TABLES)
    flatline_dfs = {
        table.name: readings.find_flatlines(df) for table, df in raw_dfs.items()
    }
    return decimals_to_doubles(union_with_label("table_name", flatline_dfs))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw grid tables against the latest values received from the source."""
    stored_df = union_by_category(open_views(spark, data_dir).raw(GRID_TABLES))
    return readings.reconcile_with_source(
        read_grid_points(spark, data_dir), partial(in_months, stored_df)
    )
