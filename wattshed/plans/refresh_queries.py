"""Run silver and gold refreshes for a data directory in a scratch lake. Inputs are never modified."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import month_start
from wattshed.functions.frames import union_with_label
from wattshed.functions.numbers import decimals_to_doubles, sum_readings
from wattshed.operators import gold, silver
from wattshed.operators.staging import GRID_STAGE, WEATHER_STAGE
from wattshed.plans.bronze import clone_to_scratch_lake
from wattshed.plans.merge import merge_staged
from wattshed.plans.refresh import (
    LOCATIONS,
    SILVER_CHAINS,
    refresh_layers,
    refresh_silver,
)
from wattshed.plans.upkeep import run_cycle
from wattshed.schemas import RAW_TABLE_NAMES, REGISTRY_TABLE_NAMES
from wattshed.session import run_concurrently
from wattshed.sources.tables import read_payload_tables, read_table
from wattshed.storage.lake import GOLD_TABLE, Lake
from wattshed.views import open_recomputed_views, open_views

log = logging.getLogger(__name__)

# A cycle takes its timestamp as a parameter instead of reading the system clock, so it is reproducible.
CYCLE_TIME = datetime(2026, 3, 9, 11)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the six silver tables, and return a monthly summary of each."""
    lake = clone_to_scratch_lake(spark, data_dir, *RAW_TABLE_NAMES, LOCATIONS)
    refresh_silver(lake, full=True)
    table_names = [
        name
        for chain in SILVER_CHAINS
        for name in (chain.clean_name, chain.hourly_name)
    ]
    energy_aggs = {
        "generation_clean": sum_readings(),
        "load_clean": sum_readings(),
        "generation_hourly": F.sum("total_generation_mwh"),
        "load_hourly": F.sum("total_load_mwh"),
    }

    def summarize_by_month(name: str) -> DataFrame:
        return (
            lake.read(name)
            .groupBy(month_start())
            .agg(
                F.count("*").alias("row_count"),
                F.min("timestamp_utc").alias("first_timestamp"),
                F.max("timestamp_utc").alias("last_timestamp"),
                energy_aggs.get(name, F.lit(None)).cast("double").alias("total_mwh"),
            )
        )

    return union_with_label(
        "table_name", {name: summarize_by_month(name) for name in table_names}
    )


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full raw rows rejected during cleaning, and list them with their rejection reasons."""
    raw_dfs = open_views(spark, data_dir).raw()
    rejected_dfs = {
        table.name: silver.get_rejected_rows(df, table) for table, df in raw_dfs.items()
    }
    rejected_table = Lake.scratch(spark).table("rejected_rows")
    rejected_table.replace(union_with_label("table_name", rejected_dfs))
    return rejected_table.read().select(
        "table_name", "record_id", "timestamp_utc", "reason"
    )


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the unified hourly table, and return its stored rows."""
    table = Lake.scratch(spark).table(GOLD_TABLE)
    table.replace(open_recomputed_views(spark, data_dir).gold())
    return decimals_to_doubles(table.read())


def gold_matched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strict gold table, an inner join of hourly generation, load and weather.

    The number of generation hours dropped by the join is logged and written to the ``lost_hours`` table.
    """
    views = open_recomputed_views(spark, data_dir)
    lake = Lake.scratch(spark)
    matched_df = gold.gold_hours(
        views.hourly_generation(),
        views.hourly_load(),
        views.hourly_weather(),
        how="inner",
    )

    def report_dropped_hours() -> None:
        lake.table("lost_hours").replace(gold.lost_hours(views.source_presence()))
        log.info("strict gold table: %s", lake.read("lost_hours").first().asDict())

    run_concurrently(
        spark,
        partial(lake.table("matched_hours").replace, matched_df),
        report_dropped_hours,
    )
    return decimals_to_doubles(lake.read("matched_hours"))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, merge the staged rows, refresh the affected hours, and return gold."""
    lake = clone_to_scratch_lake(spark, data_dir, *RAW_TABLE_NAMES, LOCATIONS)
    refresh_layers(lake)
    merge_tasks = [
        partial(merge_staged, lake, stage, read_table(spark, data_dir, stage.name))
        for stage in (GRID_STAGE, WEATHER_STAGE)
    ]
    run_concurrently(spark, *merge_tasks)
    refresh_layers(lake)
    return decimals_to_doubles(lake.read(GOLD_TABLE))


def landing_to_gold(
    spark: SparkSession, data_dir: str, measured_at: datetime = CYCLE_TIME
) -> DataFrame:
    """Run an end-to-end cycle from landed responses through all three layers, and return gold."""
    lake = clone_to_scratch_lake(
        spark, data_dir, *RAW_TABLE_NAMES, *REGISTRY_TABLE_NAMES
    )
    run_cycle(lake, read_payload_tables(spark, data_dir), measured_at)
    return decimals_to_doubles(lake.read(GOLD_TABLE))
