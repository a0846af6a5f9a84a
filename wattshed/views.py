"""Base views for reports, backed by either a lake or a directory of input tables.

For input tables, each view is computed from only the raw tables it needs, and Catalyst narrows it
further with column pruning and predicate pushdown. For a lake, the materialized tables are read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.clock import filter_whole_hours
from wattshed.operators import gold, silver
from wattshed.schemas import GENERATION, LOAD, RAW_TABLES, WEATHER, RawTable
from wattshed.sources.tables import read_table
from wattshed.storage.lake import GOLD_TABLE, Lake


def open_views(spark: SparkSession, path: str) -> "Views":
    """Return the views over a lake or a directory of input tables."""
    return (
        MaterializedViews(spark, path)
        if Lake(spark, path).exists
        else Views(spark, path)
    )


def open_recomputed_views(spark: SparkSession, path: str) -> "Views":
    """Like :func:`open_views`, but compute the views from the raw tables even if they are materialized."""
    return LakeViews(spark, path) if Lake(spark, path).exists else Views(spark, path)


@dataclass(frozen=True)
class Views:
    """Lazy silver and gold DataFrames over the input tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw(self, tables: Sequence[RawTable] = RAW_TABLES) -> dict[RawTable, DataFrame]:
        """Return the uncleaned readings of each raw table."""
        return {table: self.table(table.name) for table in tables}

    def clean_generation(self) -> DataFrame:
        return silver.clean_generation(self.table(GENERATION.name))

    def clean_load(self) -> DataFrame:
        return silver.clean_load(self.table(LOAD.name))

    def clean_weather(self) -> DataFrame:
        return silver.clean_weather(self.table(WEATHER.name))

    def regional_weather(self) -> DataFrame:
        """Return cleaned weather readings for known locations, enriched with their region."""
        return silver.with_region(self.clean_weather(), self.table("weather_locations"))

    def hourly_generation(self) -> DataFrame:
        return silver.hourly_generation(self.clean_generation())

    def hourly_load(self) -> DataFrame:
        return silver.hourly_load(self.clean_load())

    def hourly_weather(self) -> DataFrame:
        return silver.hourly_weather(self.regional_weather())

    def total_load(self) -> DataFrame:
        """Return the hourly rows that have a total load."""
        return silver.hourly_total_load(self.clean_load())

    def load_series(self) -> DataFrame:
        """Return total load at hour-aligned timestamps, giving a regular time series per region."""
        return filter_whole_hours(self.total_load())

    def generation_with_weather(self) -> DataFrame:
        """Inner join hourly generation with hourly weather."""
        return gold.join_hourly_tables(
            self.hourly_generation(), self.hourly_weather(), "inner"
        )

    def balance(self) -> DataFrame:
        """Return the gold rows without their weather columns."""
        return gold.build_hourly_balance(self.hourly_generation(), self.total_load())

    def gold(self) -> DataFrame:
        return gold.gold_hours(
            self.hourly_generation(), self.total_load(), self.hourly_weather()
        )

    def source_presence(self) -> DataFrame:
        """Flag whether each hour has generation, load and weather data."""
        return gold.source_presence(
            self.clean_generation(), self.clean_load(), self.regional_weather()
        )


class LakeViews(Views):
    """Views computed from the raw tables of a lake."""

    def table(self, name: str) -> DataFrame:
        return Lake(self.spark, self.folder).read(name)


class MaterializedViews(LakeViews):
    """Lake views that read the hourly and gold tables from the last refresh, or compute them if missing."""

    def hourly_generation(self) -> DataFrame:
        return self._stored("generation_hourly", super().hourly_generation)

    def hourly_load(self) -> DataFrame:
        return self._stored("load_hourly", super().hourly_load)

    def hourly_weather(self) -> DataFrame:
        return self._stored("weather_hourly_avg", super().hourly_weather)

    def total_load(self) -> DataFrame:
        return self.hourly_load().filter("total_load_mwh IS NOT NULL")

    def balance(self) -> DataFrame:
        return self._stored(GOLD_TABLE, super().balance).drop(*silver.WEATHER_MEANS)

    def gold(self) -> DataFrame:
        return self._stored(GOLD_TABLE, super().gold)

    def _stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = Lake(self.spark, self.folder).table(name)
        return table.read() if table.exists else compute()
