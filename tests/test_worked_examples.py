"""Tests that run queries on small inputs and compare against hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from tests.support import (
    TOTAL_LOAD,
    epoch_ms,
    hour,
    reading,
    run,
    collect_sorted_tuples,
    write_inputs,
)
from wattshed.catalog import QUERIES
from wattshed.schemas import GENERATION, WEATHER

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)


@pytest.fixture
def result(spark, tmp_path):
    """Run a query over the given tables and return its sorted rows."""

    def run_query(query_name: str, *args, **tables) -> list[tuple]:
        return collect_sorted_tuples(
            QUERIES[query_name](spark, write_inputs(tmp_path, **tables), *args)
        )

    return run_query


def load(offset: float, value: float, **columns) -> dict:
    return reading(offset, value, TOTAL_LOAD, **columns)


def series(*points: tuple[float, float], **columns) -> dict:
    return {
        "payload": json.dumps(
            {"series": [[epoch_ms(hour(offset)), value] for offset, value in points]}
        ),
        **columns,
    }


def test_value_revision_history(result):
    staged = [
        reading(0, value, run_at=run(n))
        for n, value in [(0, 1), (1, 9), (1, 2), (2, None)]
    ]
    rows = result(
        "value_revision_history",
        grid_generation_raw=[reading(0, 1), reading(1, 5)],
        grid_stage=staged,
    )
    assert [row[3:] for row in rows] == [
        (1, 1, datetime(2024, 6, 1), run(1)),
        (2, 2, run(1), run(2)),
        (3, None, run(2), None),
    ]


def test_run_load_counts(result):
    first_run = [
        reading(0, 1),
        reading(1, 1),
        reading(1, 2),
        reading(None, 1),
        reading(2, 1, "x" * 101),
    ]
    second_run = [reading(offset, 3, run_at=run(1)) for offset in (1, 2)]
    assert result(
        "run_load_counts",
        grid_generation_raw=[reading(0, 1)],
        grid_stage=first_run + second_run,
    ) == [
        (run(0), "Generation", 5, 1, 1, 2, 1),
        (run(1), "Generation", 2, 0, 1, 1, 0),
    ]


def test_source_reconciliation(result):
    responses = [
        series((0, 9), (1, 1), (2, 2), (3, 3), (4, 4)),
        series((0, 5), run_at=run(1)),
    ]
    stored = [
        reading(*point)
        for point in [(0, 5), (1, 1), (1, 1), (2, 2), (2, 7), (3, None), (9, 1)]
    ]
    assert result(
        "source_reconciliation",
        filter_ref=[{}],
        series_payloads=responses,
        grid_generation_raw=stored,
    ) == [(1, "Generation", 5, 2, 2, 1, hour(2))]


def test_fetch_run_report(result):
    statuses = [(1, 200), (2, 503), (2, 200), (3, None), (3, 500)]
    responses = [
        {"filter_id": filter_id, "http_status": status}
        for filter_id, status in statuses
    ]
    assert result("fetch_run_report", index_payloads=[*responses, {"fetch_id": 1}]) == [
        ("index_payloads", run(0), 3, 5, 2, 1, 1, False)
    ]


def test_freshness_check(result):
    ingestions = [(0, 9, "North"), (5, 11, "North"), (1, 8.5, "South")]
    stored = [
        reading(offset, 1, ingested_at=hour(ingested), region=region)
        for offset, ingested, region in ingestions
    ]
    assert result("freshness_check", hour(10), grid_generation_raw=stored) == [
        (GENERATION.name, "North", hour(9), 3600, True, hour(0)),
        (GENERATION.name, "South", hour(8.5), 5400, False, hour(1)),
    ]


def test_month_completeness(result):
    stored = [reading(offset, 1) for offset in (740, 743, 800.25, 1441)]
    assert result("month_completeness", grid_generation_raw=stored) == [
        ("North", hour(0), 744, 4, 2, 2, False),
        ("North", FEBRUARY, 696, 696, 0, 696, False),
        ("North", MARCH, 744, 2, 1, 1, False),
    ]


def test_filter_coverage(result):
    stored = [
        reading(0, 1),
        reading(0, 2),
        reading(1, None),
        reading(1.5, 1),
        reading(3, -1),
    ]
    filters = [{"filter_id": 1}, {"filter_id": 2}]
    rows = result(
        "filter_coverage",
        filter_ref=filters,
        grid_generation_raw=stored,
        grid_load_raw=[reading(7, 1)],
    )
    assert [(row[0], *row[4:]) for row in rows] == [
        (1, 2, hour(0), hour(3), 50),
        (2, 0, None, None, None),
    ]


def test_daily_peak_load(result):
    loads = [load(0, 40), load(5, 100), load(5.5, 999), load(9, 100), load(24, 10)]
    assert result(
        "daily_peak_load",
        grid_load_raw=loads,
        grid_generation_raw=[reading(5, 70), reading(9, 500)],
    ) == [
        ("North", date(2024, 1, 1), 3, hour(5), 100, 0.8, 70, -30),
        ("North", date(2024, 1, 2), 1, hour(24), 10, 1, None, None),
    ]


def test_load_gap_fill(result):
    expected = [
        (0, 10, False),
        (1, 20, True),
        (2, 30, True),
        (3, 40, True),
        (4, 50, False),
        (9, 7, False),
    ]
    assert result(
        "load_gap_fill", grid_load_raw=[load(0, 10), load(4, 50), load(9, 7)]
    ) == [
        ("North", hour(offset), value, is_filled)
        for offset, value, is_filled in expected
    ]


def test_weather_energy_correlation(result):
    rows = result(
        "weather_energy_correlation",
        weather_locations=[{}],
        weather_raw=[
            {"timestamp_utc": hour(offset), "wind_speed_10m": offset + 1.0}
            for offset in range(3)
        ],
        grid_generation_raw=[
            reading(offset, value, "Wind Onshore")
            for offset, value in enumerate((10, 30, 20))
        ],
        grid_load_raw=[load(offset, offset + 1) for offset in range(3)],
    )
    assert [row[1:] for row in rows] == [
        ("load", 3, None, None, None),
        ("solar", 0, None, None, None),
        ("wind", 3, pytest.approx(0.5), pytest.approx(5), pytest.approx(10)),
    ]


def test_gold_whole_grid(result):
    rows = result(
        "gold_whole_grid",
        grid_generation_raw=[
            reading(0, 1000, "Biomasse"),
            reading(0, 3000, region="South"),
        ],
        grid_load_raw=[load(0, 4500), load(0, 9999, region="East")],
        weather_raw=[
            {"wind_speed_10m": 2.0},
            {"wind_speed_10m": 6.0, "location_name": "Hill"},
        ],
    )
    assert rows == [(hour(0), 2, 1, 4000, 1000, 4500, 25, "Tight", 4)]


def test_quality_trend(result):
    staged = [reading(0, None), reading(None, None), reading(0, 3, run_at=run(1))]
    staged += [reading(5, 1, category="refused", run_at=run(2))]
    rows = result(
        "quality_trend",
        hour(0),
        grid_generation_raw=[reading(0, 1), reading(0, None)],
        grid_stage=staged,
    )
    assert len(rows) == 4 * 6
    assert [
        (row[0], row[1], row[3], *row[5:]) for row in rows if row[2] == GENERATION.name
    ] == [
        (0, hour(0), "null_count", 1, None, "none"),
        (0, hour(0), "row_count", 2, None, "none"),
        (1, run(0), "null_count", 3, 2, "more_nulls"),
        (1, run(0), "row_count", 3, 1, "none"),
        (2, run(1), "null_count", 1, -2, "none"),
        (2, run(1), "row_count", 3, 0, "stalled"),
        (3, run(2), "null_count", 1, 0, "none"),
        (3, run(2), "row_count", 3, 0, "stalled"),
    ]


def test_partial_hour_audit(result):
    # The gap in filter 2's readings crosses a time bucket boundary at hour 1920.
    complete_series = [
        reading(offset, 100) for offset in (1918, 1919, 1920, 1921, 1922)
    ]
    partial_series = [
        reading(1918, 40, filter_id=2),
        reading(1919, 30, filter_id=2),
        reading(1919, 30, filter_id=2),
    ]
    rows = result(
        "partial_hour_audit",
        2,
        filter_ref=[{}, {"filter_id": 2}],
        grid_generation_raw=[
            *complete_series,
            *partial_series,
            reading(1920, 0, filter_id=3),
        ],
        grid_load_raw=[load(1920, 150)],
    )
    assert rows == [
        ("North", hour(1920), 2, 1, 100, 60, "Tight", "Balanced"),
        ("North", hour(1921), 1, 1, 100, 60, "Surplus", "Surplus"),
    ]


def test_gap_refetch_plan(result):
    chunk_starts = [epoch_ms(hour(offset)) for offset in (-168, 0, 167.5, 400)]
    rows = result(
        "gap_refetch_plan",
        hour(171),
        filter_ref=[{}],
        index_payloads=[{"payload": json.dumps({"timestamps": chunk_starts})}],
        grid_generation_raw=[
            reading(offset, None if offset == 100 else -1)
            for offset in range(170)
            if offset != 3
        ],
        series_payloads=[series((3, 1), (4, 1), (100, None), (170, 1))],
    )
    assert [row[2:] for row in rows] == [
        (chunk_starts[1], 168, 2, hour(3), hour(100), 1, True),
        (chunk_starts[2], 3, 1, hour(170), hour(170), 1, False),
    ]


def test_weather_forecast_error(result):
    def make_weather(offset: int, issued: float, temp: float) -> dict:
        return {
            "timestamp_utc": hour(offset),
            "run_at": hour(issued),
            "ingested_at": hour(issued),
            "temperature_2m": temp,
        }

    stored = [
        make_weather(10, 8.5, 99.0),
        make_weather(11, 9, 3.0),
        make_weather(12, 10, 1.0),
    ]
    staged = [
        make_weather(10, 8.5, 11.0),
        make_weather(10, 10, 0.0),
        make_weather(10, 12, 10.0),
        make_weather(11, 11, 10.0),
    ]
    rows = result(
        "weather_forecast_error",
        weather_locations=[{}],
        weather_stage=staged,
        **{WEATHER.name: stored}
    )
    assert rows == [
        ("North", "temperature_2m", 2, 2, -3, 4, 5),
        ("North", "wind_speed_10m", 2, 2, 0, 0, 0),
    ]
