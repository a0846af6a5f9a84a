"""Tests that the models recover a synthetic signal without leaking future data."""

from datetime import timedelta
from math import pi, sin
from random import Random

import numpy as np
import pytest

from tests.properties import PROPERTY_CHECKS
from tests.support import (
    TOTAL_LOAD,
    assert_same_rows,
    connect_duckdb,
    reading,
    write_inputs,
)
from wattshed.catalog import QUERIES
from wattshed.models.queries import HOLDOUT_START
from wattshed.models.ridge import RegionalRidge

SHOCK_START = HOLDOUT_START + timedelta(days=2)


def make_grid_tables(shocked: bool) -> dict[str, list[dict]]:
    """Generate five weeks of data for two regions, with gaps, spikes and nulls.

    If ``shocked`` is true, energy values triple from ``SHOCK_START`` onward.
    """
    rng = Random(1)
    tables = {
        "grid_generation_raw": [],
        "grid_load_raw": [],
        "weather_raw": [],
        "weather_locations": [],
    }
    for region, scale in (("North", 1.0), ("South", 2.5)):
        tables["weather_locations"].append({"location_name": region, "region": region})
        for hour_offset in range(-4 * 168, 168):
            timestamp = HOLDOUT_START + timedelta(hours=hour_offset)
            daylight = sin(2 * pi * (timestamp.hour - 6) / 24)
            wind = 7 + 6 * sin(hour_offset / 9)
            energy = {
                "Wind Onshore": 600 * wind,
                "Photovoltaik": 2000 * max(daylight, 0),
                TOTAL_LOAD: (7000 + 1500 * daylight)
                * (0.75 if timestamp.weekday() > 4 else 1),
            }
            for name, mwh in energy.items():
                anomaly_factor = rng.choices([1, 0, 5], [990, 8, 2])[0]
                factor = (
                    scale
                    * rng.gauss(1, 0.02)
                    * anomaly_factor
                    * (3 if shocked and timestamp >= SHOCK_START else 1)
                )
                row = reading(
                    0,
                    round(mwh * factor, 2),
                    name,
                    region=region,
                    timestamp_utc=timestamp,
                )
                tables[
                    "grid_load_raw" if name == TOTAL_LOAD else "grid_generation_raw"
                ].append(row)
            radiation = None if rng.random() < 0.03 else 700 * max(daylight, 0)
            measures = {"wind_speed_10m": wind, "shortwave_radiation": radiation}
            if rng.random() > 0.03:
                tables["weather_raw"].append(
                    {"location_name": region, "timestamp_utc": timestamp} | measures
                )
    return tables


def run_and_check_query(spark, name: str, data_dir: str):
    conn = connect_duckdb(data_dir)
    conn.register("result", QUERIES[name](spark, data_dir).toArrow())
    assert len(conn.table("result")) > 0
    PROPERTY_CHECKS[name](conn)
    return conn


@pytest.mark.parametrize(
    ("name", "prediction", "blind_for"),
    [
        ("renewable_output_model", "predicted_mwh", timedelta(weeks=1)),
        ("load_forecast_day_ahead", "predicted_mwh", timedelta(hours=23)),
        ("critical_hour_warning", "probability", timedelta(0)),
    ],
)
def test_model_beats_baseline_without_data_leakage(
    spark, tmp_path, name, prediction, blind_for
):
    conn = run_and_check_query(
        spark, name, write_inputs(tmp_path / "calm", **make_grid_tables(shocked=False))
    )
    shocked_dir = write_inputs(tmp_path / "shocked", **make_grid_tables(shocked=True))
    conn.register("shocked", QUERIES[name](spark, shocked_dir).toArrow())
    early_predictions = [
        conn.table(table_name)
        .filter(f"timestamp_utc <= '{SHOCK_START + blind_for}'")
        .select("region", "timestamp_utc", prediction)
        .to_arrow_table()
        for table_name in ("result", "shocked")
    ]
    assert_same_rows(*early_predictions)


@pytest.mark.parametrize(("generation_mwh", "chance"), [(9000, 0.0), (0, 1.0)])
def test_predicts_probabilities_for_constant_readings_without_weather(
    spark, tmp_path, generation_mwh, chance
):
    timestamps = [
        {"timestamp_utc": HOLDOUT_START + timedelta(hours=hour_offset)}
        for hour_offset in (*range(-100, 2), 90)
    ]
    data_dir = write_inputs(
        tmp_path,
        grid_generation_raw=[
            reading(0, generation_mwh) | timestamp for timestamp in timestamps
        ],
        grid_load_raw=[
            reading(0, 5000, TOTAL_LOAD) | timestamp for timestamp in timestamps
        ],
    )
    predictions = QUERIES["critical_hour_warning"](spark, data_dir).collect()
    assert [row.probability for row in predictions] == pytest.approx(
        [chance] * 3, abs=0.01
    )


@pytest.mark.parametrize(
    "days_by_peak", [{6: 3}, {6: 2, 18: 1}, {0: 60, 6: 1, 12: 1, 18: 1}]
)
def test_up_to_four_load_shapes_get_separate_clusters(spark, tmp_path, days_by_peak):
    peak_hours = [
        peak_hour
        for peak_hour, num_days in days_by_peak.items()
        for _ in range(num_days)
    ]
    loads = [
        reading(
            24 * day + hour_of_day, 25 if hour_of_day == peak_hour else 1, TOTAL_LOAD
        )
        for day, peak_hour in enumerate(peak_hours)
        for hour_of_day in range(24)
    ]
    incomplete_day = reading(-1, 5, TOTAL_LOAD)
    data_dir = write_inputs(tmp_path, grid_load_raw=[*loads, incomplete_day])
    clustered_days = (
        run_and_check_query(spark, "load_shape_clusters", data_dir).table("result").df()
    )
    assert clustered_days.distance.max() < 1e-9


def test_ridge_weights_match_least_squares_per_region(spark):
    points = np.random.default_rng(1).normal(size=(2, 40, 3))
    rows = [
        (str(region), *map(float, point))
        for region in range(2)
        for point in points[region]
    ]
    train_df = spark.createDataFrame(
        rows, "region string, a double, b double, y double"
    )
    for fit in (
        RegionalRidge({"a": "a", "b": "b"}, "y", penalty=1e-9).fit(train_df).collect()
    ):
        region_points = points[int(fit.region)]
        expected_weights, *_ = np.linalg.lstsq(
            np.column_stack([np.ones(40), region_points[:, :2]]), region_points[:, 2]
        )
        np.testing.assert_allclose(fit.weights, expected_weights, atol=1e-8)
