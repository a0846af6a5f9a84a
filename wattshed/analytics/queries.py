"""Balance, load, generation and weather queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.analytics import balance, forecasts, generation, load, quantiles, weather
from wattshed.functions.numbers import decimals_to_doubles
from wattshed.operators.silver import clean_weather
from wattshed.views import open_views


def critical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive Critical hours into episodes, with their duration and energy shortfall."""
    return decimals_to_doubles(
        balance.find_shortfall_episodes(open_views(spark, data_dir).balance())
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's hour-to-hour grid status transition matrix."""
    return balance.compute_transition_matrix(open_views(spark, data_dir).balance())


def residual_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's ten steepest hourly ramps in residual load (load minus wind and solar)."""
    return decimals_to_doubles(
        balance.find_steepest_ramps(open_views(spark, data_dir).balance())
    )


def weekly_grid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean load, renewable share and Critical hours by weekday and hour."""
    return balance.compute_weekly_profile(open_views(spark, data_dir).balance())


def energy_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly generation mix across all sources."""
    views = open_views(spark, data_dir)
    mix_df = generation.compute_monthly_mix(
        views.clean_generation(), views.table("filter_ref")
    )
    return decimals_to_doubles(mix_df)


def rolling_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewable share over the trailing day and week for each region and hour."""
    return generation.compute_rolling_share(
        open_views(spark, data_dir).hourly_generation()
    )


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's daily peak load and the generation margin in that hour."""
    views = open_views(spark, data_dir)
    return decimals_to_doubles(
        load.find_daily_peaks(views.load_series(), views.hourly_generation())
    )


def load_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in each region's hourly load, which would otherwise be classified as Surplus."""
    return load.interpolate_short_gaps(open_views(spark, data_dir).load_series())


def weather_energy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind speed, solar radiation and temperature with wind output, solar output and load per region."""
    return weather.compute_correlations(open_views(spark, data_dir).gold())


def wind_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each region's wind generation by wind speed bin."""
    return decimals_to_doubles(
        weather.compute_power_curve(
            open_views(spark, data_dir).generation_with_weather()
        )
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of ingested forecasts against the superseding values, by region, measure and lead time."""
    views = open_views(spark, data_dir)
    staged_df = clean_weather(views.table("weather_stage"))
    return forecasts.compute_forecast_errors(
        views.clean_weather(), staged_df, views.table("weather_locations")
    )


def approx_source_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of each source's readings across all regions."""
    return quantiles.compute_source_quantiles(
        open_views(spark, data_dir).clean_generation()
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of generation minus load, for evaluating the grid status thresholds."""
    return quantiles.compute_balance_quantiles(open_views(spark, data_dir).balance())
