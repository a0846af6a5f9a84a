"""Predefined reports built on the facts and metrics of the semantic model."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import (
    as_utc,
    timestamp_literal,
    month_start,
    period_start,
)
from wattshed.functions.energy import is_critical
from wattshed.functions.numbers import percent, safe_divide, snap_to_zero
from wattshed.schemas import ENERGY_TYPE
from wattshed.semantic.model import ENERGY_MODEL, GRAINS

SHARE_METRIC = "renewable_share_pct"

_SHARE_SUMS = dict.fromkeys(ENERGY_MODEL.metrics[SHARE_METRIC].facts, "sum")


def metrics_by_status(hours: DataFrame) -> DataFrame:
    """Compute the model's metrics per region and grid status."""
    return ENERGY_MODEL.query(hours, list(ENERGY_MODEL.metrics), by=["grid_status"])


def metrics_by_period(hours: DataFrame) -> DataFrame:
    """Compute the model's metrics per region by day, week, month and year.

    Metrics depend only on sums, so hourly rows are pre-aggregated by day once and then rolled up.
    """
    metrics = ENERGY_MODEL.metrics
    fact_aggs = {fact: "sum" for metric in metrics.values() for fact in metric.facts}
    periods = [
        F.struct(
            F.lit(grain).alias("time_grain"),
            period_start(grain, "day_start").alias("period_start"),
        )
        for grain in GRAINS
    ]
    return (
        ENERGY_MODEL.query(hours, facts=fact_aggs, by=["day"])
        .select("*", F.inline(F.array(*periods)))
        .groupBy("region", "time_grain", "period_start")
        .agg(
            F.sum("hour_count").alias("hour_count"),
            *(metric.aggregate().alias(name) for name, metric in metrics.items()),
        )
    )


def summarize_facts_by_month(hours: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, min and max of every fact per region and month.

    Facts are aggregated in wide format and unpivoted afterwards, when there are few rows left.
    """
    summaries = [
        F.expr(f"""struct(
                '{fact}' AS fact_name,
                count({fact}) AS value_count,
                CAST(sum({fact}) AS DOUBLE) AS total,
                min(CAST({fact} AS DOUBLE)) AS lowest,
                max(CAST({fact} AS DOUBLE)) AS highest)""")
        for fact in ENERGY_MODEL.facts
    ]
    wide_df = hours.groupBy("region", month_start()).agg(
        F.array(*summaries).alias("facts")
    )
    stat_cols = {
        "sum_value": F.col("total"),
        "avg_value": safe_divide(F.col("total"), F.col("value_count")),
        "min_value": F.col("lowest"),
        "max_value": F.col("highest"),
    }
    return wide_df.select("region", "month_start", F.inline("facts")).select(
        "region",
        "month_start",
        "fact_name",
        "value_count",
        *(snap_to_zero(value).alias(name) for name, value in stat_cols.items()),
    )


def renewable_in_last_week(hours: DataFrame, as_of: datetime) -> DataFrame:
    """Renewable generation in the Monday-to-Sunday week before the one that holds ``as_of``."""
    today = as_utc(as_of).date()
    current_week_start = datetime.combine(
        today - timedelta(days=today.weekday()), time()
    )
    in_last_week = _in_time_range(
        current_week_start - timedelta(weeks=1), current_week_start
    )
    return ENERGY_MODEL.query(
        hours, facts={"renewable_mwh": "sum"}, by=["week"], where=in_last_week
    )


def best_share_month(hours: DataFrame, year: int) -> DataFrame:
    """Each region's month of ``year`` with the highest renewable share; the earliest on a tie."""
    in_year = _in_time_range(datetime(year, 1, 1), datetime(year + 1, 1, 1))
    monthly_df = ENERGY_MODEL.query(
        hours, [SHARE_METRIC], _SHARE_SUMS, by=["month"], where=in_year
    )
    # Scale the sums to integers, which are exact as doubles, so floating-point error can't break ties.
    share = safe_divide(*(F.col(fact) * 10**ENERGY_TYPE.scale for fact in _SHARE_SUMS))
    rank_window = Window.partitionBy("region").orderBy(share.desc(), "month_start")
    return (
        monthly_df.filter(F.col(SHARE_METRIC).isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select("region", "month_start", SHARE_METRIC, "hour_count")
    )


def critical_hour_wind(hours: DataFrame) -> DataFrame:
    """Compute the mean wind speed over each region's Critical hours."""
    return (
        hours.filter(is_critical())
        .groupBy("region")
        .agg(
            F.count("*").alias("critical_hours"),
            F.count("avg_wind_speed").alias("hours_with_weather"),
            F.avg("avg_wind_speed").alias("avg_wind_speed"),
        )
    )


def hours_by_status(hours: DataFrame) -> DataFrame:
    """Compute each region's status distribution, and count the hours that are Surplus because load is null."""
    counts_df = hours.groupBy("region", "grid_status").agg(
        F.count("*").alias("hour_count"),
        F.expr("count_if(total_load_mwh IS NULL) AS hours_without_load"),
    )
    share = percent(
        F.col("hour_count"), F.sum("hour_count").over(Window.partitionBy("region"))
    )
    return counts_df.select(
        "region",
        "grid_status",
        "hour_count",
        share.alias("share_pct"),
        "hours_without_load",
    )


def renewable_trend(hours: DataFrame) -> DataFrame:
    """Monthly renewable generation and share, beside the same month of the year before."""
    monthly_df = ENERGY_MODEL.query(hours, [SHARE_METRIC], _SHARE_SUMS, by=["month"])
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    prior_year_window = (
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_df.drop("hour_count").withColumn(
        "renewable_mwh_year_before", F.max("renewable_mwh").over(prior_year_window)
    )


def _in_time_range(start: datetime, end: datetime) -> Column:
    """Build a simple timestamp range predicate that Spark pushes down to the Parquet scan."""
    timestamp = F.col("timestamp_utc")
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )
