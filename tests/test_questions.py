"""Tests for natural language question parsing and for answer consistency with the reports."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    TOTAL_LOAD,
    assert_same_rows,
    make_input_df,
    reading,
    collect_sorted_tuples,
    write_inputs,
)
from wattshed.semantic import reports
from wattshed.semantic.queries import natural_language_questions
from wattshed.semantic.questions import answer_questions
from wattshed.semantic.wording import parse_questions
from wattshed.session import settled
from wattshed.views import Views

AS_OF = datetime(2026, 3, 11, 9)

MEASURE_CASES = {
    "Total renewable generation": ("renewable_mwh", "sum", None, None),
    "How much non-renewable power was produced?": (
        "conventional_mwh",
        "sum",
        None,
        None,
    ),
    "What was the peak demand?": ("total_load_mwh", "max", None, None),
    "Average total load": ("total_load_mwh", "avg", None, None),
    "lowest solar radiation": ("avg_solar_radiation", "min", None, None),
    "What was the temperature?": ("avg_temperature", "avg", None, None),
    "Avg wind speed during Critical grid hours": (
        "avg_wind_speed",
        "avg",
        "Critical",
        None,
    ),
    "The balance in balanced hours": (
        "generation_load_delta_mwh",
        None,
        "Balanced",
        None,
    ),
    "Highest renewable share month": ("renewable_share_pct", None, None, "month"),
    "Which week had the most tight hours?": ("hour_count", "sum", "Tight", "week"),
    "Peak load per day": ("total_load_mwh", "max", None, "day"),
    "Grid status distribution across all hours": (
        "hour_count",
        "sum",
        None,
        "grid_status",
    ),
    "Grid status distribution": ("hour_count", "sum", None, "grid_status"),
    "How many MWh of wind were generated when the grid was Tight?": (
        "wind_mwh",
        "sum",
        "Tight",
        None,
    ),
    "Generation from offshore wind": ("wind_offshore_mwh", "sum", None, None),
    "Which day had the highest total load?": ("total_load_mwh", "sum", None, "day"),
    "Which day had the highest temperature?": ("avg_temperature", "max", None, "day"),
    "Which day had the lowest average temperature?": (
        "avg_temperature",
        "avg",
        None,
        "day",
    ),
    "Gas generation trend last month": ("gas_mwh", "sum", None, "day"),
    "Show the wind speed trend yesterday": ("avg_wind_speed", "avg", None, "hour"),
}

PERIOD_CASES = {
    "": (None, None),
    "yesterday": ("2026-03-10", "2026-03-11"),
    "last week": ("2026-03-02", "2026-03-09"),
    "this month": ("2026-03-01", "2026-04-01"),
    "last year": ("2025-01-01", "2026-01-01"),
    "in the past 30 days": ("2026-02-09", "2026-03-11"),
    "in December 2025": ("2025-12-01", "2026-01-01"),
    "in 2024": ("2024-01-01", "2025-01-01"),
    "on 2024-02-29": ("2024-02-29", "2024-03-01"),
    "between 2025-03-30 and 2025-04-02": ("2025-03-30", "2025-04-03"),
    "since 2025-10-26": ("2025-10-26", None),
    "since Sep 2025": ("2025-09-01", None),
    "from May 2025 on": ("2025-05-01", None),
    "Feb 2025 to Jan 2026": ("2025-02-01", "2026-02-01"),
    "from 2024 to 2025": ("2024-01-01", "2026-01-01"),
    "on 4 March 2026": ("2026-03-04", "2026-03-05"),
    "from March 21st, 2025 until yesterday": ("2025-03-21", "2026-03-11"),
}

DECLINED_CASES = {
    "Gas generation on weekends": "not_understood",
    "Solar generation except in 2025": "not_understood",
    "Solar and gas generation": "not_understood",
    "Load on 2025-02-30": "not_understood",
    "Load in 2024 and 2025": "not_understood",
    "Load per quarter": "not_understood",
    "Which day had the highest load per month?": "not_understood",
    "Critical hours by status": "not_understood",
    "When was the peak load?": "not_understood",
    "Which hour had the peak load?": "not_understood",
    "Total generation in hours over 2000": "not_understood",
    "Total generation in hours > 2000": "not_understood",
    "Total load from March 2025": "not_understood",
    "Load on 31 April 2025": "not_understood",
    "Load from March 2025 to January 2025": "not_understood",
    "Hourly load yesterday": "not_understood",
    "Average wind": "not_understood",
    "How many MWh of sunshine?": "not_understood",
    "How many sources are there?": "not_understood",
    "Average load when the temperature was below 0": "not_understood",
    "How much biomass power was generated?": "not_understood",
    "Lowest renewable share per month": "bad_aggregate",
    "Highest renewable share": "bad_aggregate",
    "What was the total?": "unknown_measure",
    "": "unknown_measure",
}


def make_questions_df(spark, questions, regions=("North",)):
    rows = [
        {"region": region, "question": question}
        for region in regions
        for question in questions
    ]
    return make_input_df(
        spark, "analyst_questions", [row | {"asked_at": AS_OF} for row in rows]
    )


@pytest.fixture(scope="module")
def hours(spark, awkward_dir):
    return settled(Views(spark, awkward_dir).gold())


def test_parses_measures_aggregates_and_statuses(spark):
    parsed_df = parse_questions(make_questions_df(spark, MEASURE_CASES))
    actual = collect_sorted_tuples(
        parsed_df, "question", "measure_name", "agg_name", "grid_status", "split_by"
    )
    assert {row[0]: row[1:] for row in actual} == MEASURE_CASES


def test_parses_periods_as_half_open_ranges(spark):
    parsed_df = parse_questions(
        make_questions_df(spark, [f"load {period}" for period in PERIOD_CASES])
    )
    ranges_df = parsed_df.selectExpr(
        "substr(question, 6)", "string(date(range_start))", "string(date(range_end))"
    )
    assert {row[0]: row[1:] for row in collect_sorted_tuples(ranges_df)} == PERIOD_CASES


def test_declines_unsupported_questions(spark, hours):
    answers_df = answer_questions(make_questions_df(spark, DECLINED_CASES), hours)
    assert collect_sorted_tuples(answers_df, "question", "outcome") == sorted(
        DECLINED_CASES.items()
    )
    assert answers_df.filter("answer IS NOT NULL").isEmpty()


def test_answers_match_predefined_reports(spark, hours):
    null_period = "CAST(NULL AS TIMESTAMP_NTZ)"
    expected = {
        "Total renewable generation last week": reports.renewable_in_last_week(
            hours, AS_OF
        ).selectExpr("region", null_period, "hour_count", "double(renewable_mwh)"),
        "Which month had the highest renewable share in 2025?": reports.best_share_month(
            hours, 2025
        ).selectExpr(
            "region", "month_start", "hour_count", "renewable_share_pct"
        ),
        "Average wind speed during Critical hours": reports.critical_hour_wind(
            hours
        ).selectExpr("region", null_period, "critical_hours", "avg_wind_speed"),
    }
    regions = ("North", "north ", "Süd", "Huge", "Nowhere")
    answers_df = settled(
        answer_questions(make_questions_df(spark, expected, regions), hours)
    )
    assert answers_df.count() == len(expected) * len(regions)

    columns = ("region", "period_start", "hour_count", "answer")
    for question, report_df in expected.items():
        actual_df = answers_df.filter(
            (F.col("question") == question) & (F.col("hour_count") > 0)
        )
        assert not actual_df.isEmpty()
        assert_same_rows(
            actual_df.select(*columns).toArrow(), report_df.toDF(*columns).toArrow()
        )


def test_breakdown_returns_one_row_per_month_or_status(spark, hours):
    questions = (
        "Show the renewable generation trend by month",
        "How many hours per grid status?",
    )
    answers_df = settled(
        answer_questions(make_questions_df(spark, questions), hours)
    ).filter("hour_count > 0")
    north_df = hours.filter("region = 'North'")
    assert collect_sorted_tuples(
        answers_df.filter("split_by = 'month'"), "period_start", "answer"
    ) == collect_sorted_tuples(
        reports.renewable_trend(north_df).selectExpr(
            "month_start", "double(renewable_mwh)"
        )
    )
    assert collect_sorted_tuples(
        answers_df.filter("split_by = 'grid_status'"), "grid_status", "answer"
    ) == collect_sorted_tuples(
        reports.hours_by_status(north_df), "grid_status", "hour_count"
    )


def test_common_questions_match_hand_calculated_values(spark, tmp_path):
    def make_reading(*date_parts: int, value: float, name: str) -> dict:
        return reading(None, value, name) | {"timestamp_utc": datetime(*date_parts)}

    # The highest daily total and the hourly peak fall on different days.
    loads = {
        (2025, 2, 28): 1,
        (2025, 3, 1): 10,
        (2026, 1, 7, 0): 60,
        (2026, 1, 7, 1): 60,
        (2026, 2, 1): 100,
    }
    generation = [
        make_reading(*date_parts, value=2, name="Photovoltaik") for date_parts in loads
    ]
    for name in ("Wind Onshore", "Wind Offshore"):
        generation += [
            make_reading(2026, 3, day, value=day, name=name) for day in (1, 2, 8, 9)
        ]
    monthly_totals = {
        (2025, 2): 2,
        (2025, 3): 2,
        (2026, 1): 4,
        (2026, 2): 2,
        (2026, 3): 40,
    }
    trend = [(datetime(*month, 1), value) for month, value in monthly_totals.items()]
    expected = {
        "Which day had the peak load in 2026?": [(datetime(2026, 2, 1), 100)],
        "Which day had the highest total load in 2026?": [(datetime(2026, 1, 7), 120)],
        "Total load from March 2025 on": [(None, 230)],
        "Show the renewable generation trend": trend,
        "Renewable generation trend Jan 2024 to Mar 2026": trend,
        "Renewable generation trend Mar 2025 to Jan 2026": trend[1:3],
        "How much wind power was generated last week?": [(None, 20)],
        "How many MWh of solar were generated in 2025?": [(None, 4)],
        "Which month had the fewest Tight hours since March 2025?": [
            (datetime(2026, 3, 1), 0)
        ],
        "Which month had the most Critical hours?": [(None, 0)],
    }
    questions = [{"question": question} for question in expected]
    questions += [
        {"question": "Load last year", "asked_at": datetime(2027, 1, 1)},
        {"question": "Load", "region": "?"},
    ]
    data_dir = write_inputs(
        tmp_path,
        grid_generation_raw=generation,
        grid_load_raw=[
            make_reading(*date_parts, value=value, name=TOTAL_LOAD)
            for date_parts, value in loads.items()
        ],
        analyst_questions=questions,
    )
    rows = collect_sorted_tuples(
        natural_language_questions(spark, data_dir),
        "question",
        "period_start",
        "answer",
        "outcome",
    )
    for question, expected_rows in (
        expected | {"Load last year": [(None, 220)]}
    ).items():
        assert [
            row[1:3] for row in rows if row[0] == question and row[2] is not None
        ] == expected_rows, question
    assert ("Load", None, None, "unknown_region") in rows
