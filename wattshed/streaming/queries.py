"""Run the streaming jobs in a scratch lake by replaying the backlog in a data directory.

Each backlog is replayed in up to two batches, and the job restarts from its checkpoint between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.numbers import decimals_to_doubles
from wattshed.plans.bronze import clone_to_scratch_lake
from wattshed.plans.merge import merged_grid_rows, get_rows_merged_since
from wattshed.plans.refresh import LOCATIONS, refresh_gold
from wattshed.schemas import GRID_TABLE_NAMES, RAW_TABLE_NAMES, WEATHER
from wattshed.sources.tables import read_table
from wattshed.storage.lake import GOLD_TABLE, Lake
from wattshed.streaming import jobs
from wattshed.streaming.feed import Feed


def stream_grid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge grid readings as they arrive, and return the upserted rows."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES)
    _replay_table(lake, data_dir, "grid_stage", jobs.start_grid_upsert)
    return decimals_to_doubles(merged_grid_rows(lake).drop("record_id"))


def stream_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest series responses as they arrive, and return the upserted rows."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES, "filter_ref")
    read_indexes = partial(read_table, spark, data_dir, "index_payloads")
    start = partial(jobs.start_series_ingest, read_indexes=read_indexes)
    _replay_table(lake, data_dir, "series_payloads", start)
    return decimals_to_doubles(merged_grid_rows(lake).drop("record_id"))


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather responses as they arrive, and return the upserted rows."""
    lake = clone_to_scratch_lake(spark, data_dir, WEATHER.name, LOCATIONS)
    _replay_table(lake, data_dir, "weather_payloads", jobs.start_weather_ingest)
    return get_rows_merged_since(lake.table(WEATHER.name)).drop("record_id")


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold table incrementally as readings and corrections arrive, and return it."""
    lake = clone_to_scratch_lake(spark, data_dir, *RAW_TABLE_NAMES, LOCATIONS)
    refresh_gold(lake)
    _replay_table(lake, data_dir, "grid_stage", jobs.start_gold_refresh)
    return decimals_to_doubles(lake.read(GOLD_TABLE))


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log an alert whenever a run moves an hour into or out of Critical, and return the log."""
    lake = clone_to_scratch_lake(spark, data_dir, *GRID_TABLE_NAMES)
    _replay_table(
        lake, data_dir, "grid_stage", jobs.start_critical_alerts, whole_runs=True
    )
    return decimals_to_doubles(lake.read("critical_alerts"))


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and data quality issues per loader run as grid rows arrive, and return the published counts."""
    lake = Lake.scratch(spark)
    _replay_table(lake, data_dir, "grid_stage", jobs.start_run_quality)
    return lake.read("run_quality")


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each filter's latest reading as grid rows arrive, and return the published table."""
    lake = Lake.scratch(spark)
    _replay_table(lake, data_dir, "grid_stage", jobs.start_latest_readings)
    return decimals_to_doubles(lake.read("latest_readings"))


def _replay_table(
    lake: Lake,
    data_dir: str,
    table_name: str,
    start: Callable[[Lake, DataFrame], StreamingQuery],
    whole_runs: bool = False,
) -> None:
    feed = Feed(lake.spark, f"{lake.root}/feeds/{table_name}", table_name)
    feed.replay(
        read_table(lake.spark, data_dir, table_name), partial(start, lake), whole_runs
    )
