"""Queries that each expose one staging, silver or gold transformation for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.frames import union_all
from wattshed.functions.numbers import decimals_to_doubles
from wattshed.operators import gold, staging, upsert
from wattshed.operators.staging import GRID_STAGE, WEATHER_STAGE
from wattshed.sources.tables import read_table
from wattshed.views import open_recomputed_views, open_views


def generation_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid generation rows, each labelled Renewable or Conventional."""
    return decimals_to_doubles(open_views(spark, data_dir).clean_generation())


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load rows with a timestamp and a positive value."""
    return decimals_to_doubles(open_views(spark, data_dir).clean_load())


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather rows with a timestamp, a temperature and a valid wind speed."""
    return open_views(spark, data_dir).clean_weather()


def generation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation per region and hour: in total, by energy class and by main source."""
    return decimals_to_doubles(open_views(spark, data_dir).hourly_generation())


def load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total load per region and hour."""
    return decimals_to_doubles(open_views(spark, data_dir).hourly_load())


def weather_hourly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather per region and hour, averaged over the region's locations."""
    return open_views(spark, data_dir).hourly_weather()


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unified hourly table from the raw tables without persisting it."""
    return decimals_to_doubles(open_recomputed_views(spark, data_dir).gold())


def gold_unmatched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours present in some, but not all, of generation, load and weather."""
    return gold.find_unmatched_hours(open_views(spark, data_dir).source_presence())


def gold_whole_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals across all regions, with renewable share, grid status and wind speed."""
    views = open_views(spark, data_dir)
    return decimals_to_doubles(
        gold.aggregate_all_regions(views.balance(), views.clean_weather())
    )


def stage_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge keys duplicated within a staged run, which a strict merge rejects."""
    return union_all(
        staging.find_key_conflicts(read_table(spark, data_dir, stage.name), stage)
        for stage in (GRID_STAGE, WEATHER_STAGE)
    )


def run_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged, rejected and inserted rows and updated keys per staged run and target table."""
    stored = open_views(spark, data_dir).raw()
    return union_all(
        upsert.count_upserts_by_run(
            read_table(spark, data_dir, stage.name), stage, stored
        )
        for stage in (GRID_STAGE, WEATHER_STAGE)
    )
