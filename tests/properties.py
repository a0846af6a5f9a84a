"""Property checks for queries without a single exact result: generated ids, estimates and models.

Each check receives a DuckDB connection with the input tables and the query's ``result``.
"""

from functools import partial

import numpy as np
import pandas as pd
from duckdb import DuckDBPyConnection

from tests.support import assert_same_rows
from wattshed.duckdb_sql import load_statement

_PERIOD_CODES = {"hour": "h", "day": "D", "week": "W", "month": "M", "year": "Y"}


def merged_table(inputs: DuckDBPyConnection, expected_rows: str, id_scope: str) -> None:
    """Check that the upserted rows match. Existing rows keep their ids; new rows may get any unique id."""
    inputs.sql(load_statement(expected_rows)).create("expected")
    result = inputs.table("result")
    assert len(
        result.select(id_scope).filter("record_id IS NOT NULL").distinct()
    ) == len(result)
    with_existing_ids = inputs.sql(
        f"""SELECT result.* REPLACE (expected.record_id AS record_id)
            FROM result LEFT JOIN expected USING ({id_scope})"""
    )
    select_exprs = [
        f"CAST({name} AS DOUBLE) AS {name}" if name == "value_mwh" else name
        for name in inputs.table("expected").columns[:-2]
    ]
    expected = inputs.table("expected").select(", ".join(select_exprs))
    assert_same_rows(with_existing_ids.to_arrow_table(), expected.to_arrow_table())


def quantiles(
    inputs: DuckDBPyConnection,
    sorted_values: str,
    percents: list[int],
    rank_error: float,
) -> None:
    """Check that each quantile is a value from its group and within tolerance of the requested rank."""
    *keys, _, size_col, value_col = inputs.table("result").columns
    groups = {
        row[:-1]: np.array(row[-1])
        for row in inputs.sql(load_statement(sorted_values)).fetchall()
    }
    estimates = inputs.sql(
        f"""SELECT {", ".join(keys)}, list((quantile_pct, {size_col}, {value_col}) ORDER BY quantile_pct)
            FROM result GROUP BY ALL"""
    ).fetchall()
    assert {row[:-1] for row in estimates} == groups.keys()
    for row in estimates:
        values = groups[row[:-1]]
        actual_percents, sizes, quantile_values = map(list, zip(*row[-1], strict=True))
        assert (actual_percents, set(sizes), quantile_values) == (
            percents,
            {len(values)},
            sorted(quantile_values),
        )
        for percent, estimate in zip(actual_percents, quantile_values, strict=True):
            ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-14, atol=0)) + 1
            assert (
                np.abs(ranks - len(values) * percent / 100).min()
                <= rank_error * len(values) + 1
            )


def series_estimates(inputs: DuckDBPyConnection) -> None:
    days = _compare_with_sql(
        inputs, "exact_reporting_series", ["table_name", "day_utc"]
    )
    assert (days.series_estimate >= 1).all()
    assert (
        (days.series_estimate - days.series_count).abs() <= 0.05 * days.series_count + 1
    ).all()


def load_shapes(inputs: DuckDBPyConnection) -> None:
    """Check the distances to cluster centroids, and that nearly every day is assigned to its nearest one."""
    days = _compare_with_sql(inputs, "complete_load_days", ["region", "day_utc"])
    if days.empty:
        return
    shapes = np.stack(days.loads) / days.mean_load_mwh.to_numpy()[:, None]
    clusters, cluster_indices = np.unique(days.cluster_id, return_inverse=True)
    assert set(clusters) <= {0, 1, 2, 3}
    assert len(clusters) == min(4, len(np.unique(shapes.round(12), axis=0)))
    centroids = np.stack(
        [shapes[days.cluster_id == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        days.distance, distances[np.arange(len(days)), cluster_indices], atol=1e-9
    )
    assert (days.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98


def predictions(
    inputs: DuckDBPyConnection, held_out: str, share_of_baseline_error: float
) -> None:
    hours = _compare_with_sql(inputs, held_out, ["region", "timestamp_utc"])
    assert (np.isfinite(hours.predicted_mwh) & (hours.predicted_mwh >= 0)).all()
    scored = hours.dropna(subset="baseline_mwh")
    error, baseline_error = (
        (scored[prediction_col] - scored.actual_mwh).abs().sum()
        for prediction_col in ("predicted_mwh", "baseline_mwh")
    )
    assert error <= share_of_baseline_error * baseline_error


def warnings(inputs: DuckDBPyConnection) -> None:
    hours = _compare_with_sql(inputs, "held_out_statuses", ["region", "timestamp_utc"])
    assert hours.probability.between(0, 1).all()
    squared_error, baseline_squared_error = (
        ((hours[prediction_col] - hours.is_critical) ** 2).sum()
        for prediction_col in ("probability", "base_rate")
    )
    assert squared_error <= 0.9 * baseline_squared_error


def answers(inputs: DuckDBPyConnection) -> None:
    """Check that all questions have an outcome, at least half are answered, and sampled answers match the parsed query."""
    result = inputs.table("result").df()
    hours = inputs.sql(load_statement("gold_hourly")).df()
    assert set(result.question_id) == set(
        inputs.table("analyst_questions").df().question_id
    )
    assert result[result.outcome != "ok"].answer.isna().all()
    answered = result[result.outcome == "ok"]
    assert answered.question_id.nunique() >= result.question_id.nunique() / 2

    hours = hours.assign(wind_mwh=hours.wind_onshore_mwh + hours.wind_offshore_mwh)
    hours_by_region = dict(list(hours.groupby("region")))
    for answer_row in answered.groupby("question_id").nth([0, 2, -1]).itertuples():
        region_hours = hours_by_region[answer_row.region]
        region_hours = region_hours[
            ~(region_hours.timestamp_utc < answer_row.range_start)
            & ~(region_hours.timestamp_utc >= answer_row.range_end)
        ]
        if answer_row.split_by in _PERIOD_CODES:
            period_starts = region_hours.timestamp_utc.dt.to_period(
                _PERIOD_CODES[answer_row.split_by]
            ).dt.start_time
        else:
            period_starts = pd.Series(pd.Timestamp(0), region_hours.index)
        values = _aggregate_by_part(region_hours, period_starts, answer_row)
        expected = values.get(
            (
                pd.Timestamp(0)
                if pd.isna(answer_row.period_start)
                else answer_row.period_start
            ),
            np.nan,
        )
        if answer_row.ranking:
            np.testing.assert_allclose(
                answer_row.answer,
                values.agg(answer_row.ranking),
                atol=1e-6,
                err_msg=answer_row.question,
            )
        if not (answer_row.ranking and pd.isna(answer_row.period_start)):
            np.testing.assert_allclose(
                answer_row.answer, expected, atol=1e-6, err_msg=answer_row.question
            )


def _aggregate_by_part(
    hours: pd.DataFrame, period_starts: pd.Series, answer_row: tuple
) -> pd.Series:
    matches_status = (hours.grid_status == answer_row.grid_status) | pd.isna(
        answer_row.grid_status
    )
    if answer_row.measure_name == "hour_count":
        return matches_status.groupby(period_starts).sum()
    groups = hours[matches_status].groupby(period_starts)
    if pd.notna(answer_row.agg_name):
        measure = groups[answer_row.measure_name]
        return measure.agg(answer_row.agg_name.replace("avg", "mean"))[
            measure.count() > 0
        ]
    sums = groups[["renewable_mwh", "total_generation_mwh", "total_load_mwh"]].sum(
        min_count=1
    )
    if answer_row.measure_name == "renewable_share_pct":
        return 100 * sums.renewable_mwh / sums.total_generation_mwh
    return sums.total_generation_mwh - sums.total_load_mwh


def _compare_with_sql(
    inputs: DuckDBPyConnection, statement_name: str, join_keys: list[str]
) -> pd.DataFrame:
    """Assert that the result matches the reference SQL on their shared columns, and return the two joined."""
    result = inputs.table("result")
    expected = inputs.sql(load_statement(statement_name))
    shared_columns = [name for name in result.columns if name in expected.columns]
    assert_same_rows(
        result.select(*shared_columns).to_arrow_table(),
        expected.select(*shared_columns).to_arrow_table(),
    )
    return result.df().merge(expected.df(), on=join_keys, suffixes=("", "_exact"))


PROPERTY_CHECKS = {
    "upsert_grid": partial(
        merged_table, expected_rows="merged_grid_rows", id_scope="category, record_id"
    ),
    "upsert_weather": partial(
        merged_table, expected_rows="merged_weather_rows", id_scope="record_id"
    ),
    "approx_source_quantiles": partial(
        quantiles,
        sorted_values="sorted_source_readings",
        percents=[5, 25, 50, 75, 95],
        rank_error=0.01,
    ),
    "approx_balance_quantiles": partial(
        quantiles,
        sorted_values="sorted_balances",
        percents=[1, 5, 25, 50, 75, 95, 99],
        rank_error=0.001,
    ),
    "approx_reporting_series": series_estimates,
    "load_shape_clusters": load_shapes,
    "renewable_output_model": partial(
        predictions, held_out="held_out_renewable_hours", share_of_baseline_error=0.7
    ),
    "load_forecast_day_ahead": partial(
        predictions, held_out="held_out_loads", share_of_baseline_error=0.9
    ),
    "critical_hour_warning": warnings,
    "natural_language_questions": answers,
}
