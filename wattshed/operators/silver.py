"""The silver layer: validate each source and aggregate it to one row per region and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.energy import (
    RENEWABLE,
    SOURCE_COLUMNS,
    TOTAL_LOAD,
    energy_class,
)
from wattshed.functions.numbers import snap_to_zero, sum_readings
from wattshed.schemas import (
    ENERGY_SUM_TYPE,
    GENERATION,
    HOUR_KEY,
    LOAD,
    WEATHER,
    RawTable,
)

_GRID_RULES = {
    "null_timestamp": "timestamp_utc IS NOT NULL",
    "null_value": "value_mwh IS NOT NULL",
    "negative_value": "value_mwh >= 0",
}

# Conditions that each table's raw rows must satisfy, keyed by rejection reason.
CLEANING_RULES = {
    GENERATION: _GRID_RULES,
    LOAD: {**_GRID_RULES, "zero_value": "value_mwh > 0"},
    WEATHER: {
        "null_timestamp": "timestamp_utc IS NOT NULL",
        "null_temperature": "temperature_2m IS NOT NULL",
        "null_wind_speed": "wind_speed_10m IS NOT NULL",
        "negative_wind_speed": "wind_speed_10m >= 0",
    },
}

# Hourly averages and their source columns. Wind direction is omitted as its mean is meaningless.
WEATHER_MEANS = {
    "avg_temperature": "temperature_2m",
    "avg_wind_speed": "wind_speed_10m",
    "avg_solar_radiation": "shortwave_radiation",
    "avg_cloud_cover": "cloud_cover",
    "avg_precipitation": "precipitation",
}


def validity_expr(table: RawTable) -> str:
    """Combine the raw table's cleaning rules into one SQL predicate that is never null."""
    return " AND ".join(CLEANING_RULES[table].values())


def is_valid(table: RawTable) -> Column:
    """Return a boolean column that is true for rows passing all of the table's cleaning rules."""
    return F.expr(validity_expr(table))


def get_rejected_rows(raw: DataFrame, table: RawTable) -> DataFrame:
    """Return the invalid rows with all their columns, plus the first failed rule as ``reason``."""
    failure_reasons = [
        F.when(~F.expr(rule), reason) for reason, rule in CLEANING_RULES[table].items()
    ]
    return raw.filter(~is_valid(table)).withColumn(
        "reason", F.coalesce(*failure_reasons)
    )


def clean_generation(raw: DataFrame) -> DataFrame:
    """Keep non-negative readings with a timestamp and label them Renewable or Conventional."""
    valid_df = raw.filter(is_valid(GENERATION))
    return valid_df.withColumn("energy_class", energy_class("filter_name"))


def clean_load(raw: DataFrame) -> DataFrame:
    """Keep positive readings with a timestamp. Zero load indicates an error in the source feed."""
    return raw.filter(is_valid(LOAD))


def clean_weather(raw: DataFrame) -> DataFrame:
    """Keep rows with a timestamp, a temperature and a non-negative wind speed."""
    return raw.filter(is_valid(WEATHER))


def with_region(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each weather row's region from ``locations``, dropping rows with no matching location."""
    return weather.join(locations.select("location_name", "region"), "location_name")


def hourly_generation(generation: DataFrame) -> DataFrame:
    """Aggregate clean generation to one wide row per region and hour: total, by class and by source."""

    def sum_matching(column: str, label: str) -> Column:
        return F.coalesce(sum_readings(f"{column} = '{label}'"), F.lit(0))

    totals = generation.groupBy(*HOUR_KEY).agg(
        sum_readings().alias("total_generation_mwh"),
        sum_matching("energy_class", RENEWABLE).alias("renewable_mwh"),
        *(
            sum_matching("filter_name", name).alias(column)
            for column, name in SOURCE_COLUMNS.items()
        ),
    )
    conventional = F.expr("total_generation_mwh - renewable_mwh").cast(ENERGY_SUM_TYPE)
    return totals.select(
        *HOUR_KEY,
        "total_generation_mwh",
        "renewable_mwh",
        conventional.alias("conventional_mwh"),
        *SOURCE_COLUMNS,
    )


def hourly_load(load: DataFrame) -> DataFrame:
    """Aggregate clean load per region and hour; null where only partial loads were reported.

    Takes the maximum total load so that duplicate readings aren't double-counted.
    """
    total_load = F.when(F.col("filter_name") == TOTAL_LOAD, F.col("value_mwh"))
    return load.groupBy(*HOUR_KEY).agg(F.max(total_load).alias("total_load_mwh"))


def hourly_total_load(load: DataFrame) -> DataFrame:
    """Return the :func:`hourly_load` rows with a total, dropping partial loads before the shuffle."""
    return hourly_load(load.filter(F.col("filter_name") == TOTAL_LOAD))


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Average clean weather across locations per region and hour. Requires a ``region`` column."""
    return weather.groupBy(*HOUR_KEY).agg(
        *(
            snap_to_zero(F.avg(source_col)).alias(output_col)
            for output_col, source_col in WEATHER_MEANS.items()
        )
    )
