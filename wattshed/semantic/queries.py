"""Entry points that run semantic model requests and predefined reports against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.numbers import decimals_to_doubles
from wattshed.semantic import reports
from wattshed.semantic.questions import answer_questions
from wattshed.semantic.requests import answer_requests
from wattshed.views import open_views

# Reports take dates as parameters and never read the system clock, so results are reproducible.
REPORT_TIME = datetime(2026, 3, 9, 11)
REPORT_YEAR = 2025


def semantic_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each analyst request against the model and answer it from the gold table."""
    views = open_views(spark, data_dir)
    answers_df = answer_requests(views.table("semantic_requests"), views.gold())
    return answers_df.select("request_id", "outcome", "hour_count", "answer")


def natural_language_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each free-text analyst question from the gold table, or return the rejection reason."""
    views = open_views(spark, data_dir)
    return answer_questions(views.table("analyst_questions"), views.gold())


def semantic_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable share and balance per region and grid status."""
    return decimals_to_doubles(
        reports.metrics_by_status(open_views(spark, data_dir).balance())
    )


def semantic_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable share and balance per region by day, week, month and year."""
    return decimals_to_doubles(
        reports.metrics_by_period(open_views(spark, data_dir).balance())
    )


def semantic_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean, min and max of each of the twelve facts per region and month."""
    return reports.summarize_facts_by_month(open_views(spark, data_dir).gold())


def renewable_last_week(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each region's renewable generation in the calendar week before ``as_of``."""
    hours = open_views(spark, data_dir).hourly_generation()
    return decimals_to_doubles(reports.renewable_in_last_week(hours, as_of))


def top_share_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Which month of the year had each region's highest renewable share?"""
    return reports.best_share_month(
        open_views(spark, data_dir).hourly_generation(), year
    )


def wind_in_critical_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average wind speed during each region's Critical hours."""
    return reports.critical_hour_wind(open_views(spark, data_dir).gold())


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per region and grid status."""
    return reports.hours_by_status(open_views(spark, data_dir).balance())


def renewable_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's monthly renewable generation and share, beside the year before."""
    return decimals_to_doubles(
        reports.renewable_trend(open_views(spark, data_dir).hourly_generation())
    )
