"""Approximate monthly quantiles across all regions, using mergeable sketches instead of a sort.

Each task pre-aggregates its rows into a sketch of bounded size, so a heavily skewed month or
source costs no more to shuffle than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import month_start


def compute_source_quantiles(generation_df: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of each named source's cleaned readings, with at most 0.1% rank error."""
    named_df = generation_df.filter("filter_name IS NOT NULL")
    quantiles_df = _approx_quantiles(
        named_df, ["filter_name", month_start()], "value_mwh", (5, 25, 50, 75, 95), 1000
    )
    return quantiles_df.withColumnsRenamed(
        {"size": "reading_count", "quantile": "value_mwh"}
    )


def compute_balance_quantiles(hourly_df: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of generation minus load, with at most 0.01% rank error as the tails matter."""
    delta_col = "generation_load_delta_mwh"
    non_null_df = hourly_df.filter(F.col(delta_col).isNotNull())
    quantiles_df = _approx_quantiles(
        non_null_df, [month_start()], delta_col, (1, 5, 25, 50, 75, 95, 99), 10_000
    )
    return quantiles_df.withColumnsRenamed(
        {"size": "hour_count", "quantile": "delta_mwh"}
    )


def _approx_quantiles(
    df: DataFrame,
    group_keys: Sequence[Column | str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int,
) -> DataFrame:
    probabilities = [percent / 100 for percent in percents]
    aggregated_df = df.groupBy(*group_keys).agg(
        F.count("*").alias("size"),
        F.percentile_approx(
            F.col(value_col).cast("double"), probabilities, accuracy
        ).alias("quantiles"),
    )
    quantiles_by_percent = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    return aggregated_df.select(
        "*", F.explode(quantiles_by_percent).alias("quantile_pct", "quantile")
    ).select(
        *aggregated_df.columns[: len(group_keys)], "quantile_pct", "size", "quantile"
    )
