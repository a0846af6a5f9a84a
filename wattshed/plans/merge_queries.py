"""Run setup and merge jobs against a data directory in a scratch lake. The inputs are never modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.frames import union_with_label
from wattshed.functions.numbers import decimals_to_doubles, sum_readings
from wattshed.operators.staging import GRID_STAGE, WEATHER_STAGE, find_validation_issues
from wattshed.plans.bronze import (
    summarize_bronze_tables,
    clone_to_scratch_lake,
    set_up_bronze,
)
from wattshed.plans.merge import (
    merge_staged,
    merged_grid_rows,
    preview_merge,
    record_value_history,
    store_stage,
    stored_grid_rows,
)
from wattshed.schemas import GRID_TABLE_NAMES, RAW_TABLE_NAMES, WEATHER
from wattshed.session import run_concurrently
from wattshed.sources.tables import read_table
from wattshed.storage.lake import Lake


def bronze_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a lake, load the filters and raw rows, and count the stored and rejected rows per table."""
    lake = Lake.scratch(spark)
    table_names = ("filter_ref", *RAW_TABLE_NAMES)
    set_up_bronze(
        lake, {name: read_table(spark, data_dir, name) for name in table_names}
    )
    return summarize_bronze_tables(lake, table_names)


def stage_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted and rejected staged rows separately, and return all validation issues."""
    lake = Lake.scratch(spark)
    registry_names = {GRID_STAGE: "filter_ref", WEATHER_STAGE: "weather_locations"}
    staged_dfs = {
        stage: read_table(spark, data_dir, stage.name) for stage in registry_names
    }
    run_concurrently(
        spark,
        *(partial(store_stage, lake, stage, df) for stage, df in staged_dfs.items()),
    )
    issue_dfs = {
        stage.name: find_validation_issues(
            staged_dfs[stage], stage, read_table(spark, data_dir, registry_name)
        )
        for stage, registry_name in registry_names.items()
    }
    return union_with_label("source_table", issue_dfs)


def upsert_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged grid rows, and return all rows of both raw grid tables."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES)
    merge_staged(lake, GRID_STAGE, read_table(spark, data_dir, GRID_STAGE.name))
    return decimals_to_doubles(stored_grid_rows(lake))


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged weather rows and return the raw table. Later runs overwrite earlier forecasts."""
    lake = clone_to_scratch_lake(spark, data_dir, WEATHER.name)
    merge_staged(lake, WEATHER_STAGE, read_table(spark, data_dir, WEATHER_STAGE.name))
    return lake.read(WEATHER.name)


def upsert_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by merging the same grid rows twice and comparing table snapshots per filter.

    The second merge must not change any keyed row. Rows with a null timestamp have no complete merge
    key, so each merge inserts them again.
    """
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES)
    staged_df = read_table(spark, data_dir, GRID_STAGE.name)
    before_df = stored_grid_rows(lake)
    merge_staged(lake, GRID_STAGE, staged_df)
    after_first_df = stored_grid_rows(lake)
    first_upserts_df = merged_grid_rows(lake)
    merge_staged(lake, GRID_STAGE, staged_df)
    changed_df = merged_grid_rows(lake).exceptAll(first_upserts_df)

    group_columns = ["category", "filter_id"]
    has_key = "timestamp_utc IS NOT NULL"
    row_count = F.count("*").alias("size")
    total_mwh = sum_readings(has_key).alias("total_mwh")
    state_dfs = {
        "rows_before": before_df.groupBy(group_columns).agg(row_count),
        "rows_after_first": after_first_df.groupBy(group_columns).agg(row_count),
        "rows_after_second": stored_grid_rows(lake)
        .groupBy(group_columns)
        .agg(row_count, total_mwh),
        "keyed_rows_changed": changed_df.filter(has_key)
        .groupBy(group_columns)
        .agg(row_count),
    }
    pivot_exprs = [
        F.expr(f"sum(IF(state = '{name}', size, 0)) AS {name}") for name in state_dfs
    ]
    comparison_df = (
        union_with_label("state", state_dfs)
        .groupBy(group_columns)
        .agg(*pivot_exprs, F.sum("total_mwh").alias("total_mwh"))
    )
    return decimals_to_doubles(comparison_df)


def value_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each staged grid reading, with its validity period."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES)
    record_value_history(lake, read_table(spark, data_dir, GRID_STAGE.name))
    return decimals_to_doubles(lake.read("value_history"))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the grid merge and return the published hours that it would add, remove or restate."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES)
    preview_merge(lake, read_table(spark, data_dir, GRID_STAGE.name))
    return decimals_to_doubles(lake.read("merge_preview"))
