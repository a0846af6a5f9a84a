"""Tests for report edge cases not covered by the SQL comparisons on the shared tables."""

from datetime import datetime

from tests.support import make_input_df, reading, collect_sorted_tuples
from wattshed.analytics.quantiles import compute_source_quantiles
from wattshed.operators import silver
from wattshed.quality.metrics import estimate_daily_series_counts
from wattshed.schemas import GENERATION
from wattshed.semantic.reports import best_share_month


def make_single_hour_df(spark, num_rows: int, num_partitions: int, *columns: str):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' AS timestamp_utc"
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        timestamp_expr, *columns
    )


def test_best_share_month_breaks_exact_ties_by_earliest_month(spark):
    assert 0.1 / 0.3 > 1 / 3
    january = [reading(0, 1, "Biomasse"), reading(0, 2)]
    february = [reading(800, "0.1", "Biomasse"), reading(800, "0.2")]
    raw_df = make_input_df(spark, GENERATION.name, january + february)
    best_month_df = best_share_month(
        silver.hourly_generation(silver.clean_generation(raw_df)), 2024
    )
    assert collect_sorted_tuples(best_month_df, "month_start") == [
        (datetime(2024, 1, 1),)
    ]


def test_series_count_estimate_ignores_row_order_and_duplicates(spark):
    num_series = 50_000
    variants = [
        make_single_hour_df(spark, num_series, 1, "id AS filter_id"),
        make_single_hour_df(
            spark, num_series, 1, f"{num_series - 1} - id AS filter_id"
        ),
        make_single_hour_df(
            spark, 3 * num_series, 7, f"id % {num_series} AS filter_id"
        ),
    ]
    (estimate,) = {
        estimate_daily_series_counts(df, GENERATION).first().series_estimate
        for df in variants
    }
    assert abs(estimate - num_series) < 0.03 * num_series


def test_quantiles_stay_within_tolerance_after_merging_many_sketches(spark):
    num_rows = 200_003
    df = make_single_hour_df(
        spark,
        num_rows,
        50,
        "'Erdgas' AS filter_name",
        f"id * 7919 % {num_rows} AS value_mwh",
    )
    for percentile, value in collect_sorted_tuples(
        compute_source_quantiles(df), "quantile_pct", "value_mwh"
    ):
        assert abs(value - num_rows * percentile / 100) <= 0.001 * num_rows + 1
