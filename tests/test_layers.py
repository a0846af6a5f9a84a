"""Tests for the silver, gold and semantic layers against one day of hand-calculated values."""

from decimal import Decimal

import pytest

from tests.awkward import MAX_DECIMAL
from tests.support import (
    TOTAL_LOAD,
    make_input_df,
    hour,
    reading,
    collect_sorted_tuples,
    write_inputs,
)
from wattshed.functions.numbers import sum_readings
from wattshed.operators import gold, silver
from wattshed.schemas import GENERATION, LOAD, WEATHER
from wattshed.semantic.model import ENERGY_MODEL, SemanticError
from wattshed.views import Views

GENERATION_BY_HOUR = {
    0: {
        "Wind Onshore": 5000,
        "Photovoltaik": 1000,
        "Braunkohle": 3000,
        "Erdgas": 1000,
        "Biomasse": -5,
    },
    1: {"Wind Offshore": 5000, "Steinkohle": 5000, "Biomasse": None},
    2: {"Wasserkraft": 4000, "wasserkraft": 1000, None: 5000},
    3: {"Photovoltaik": 10000},
    4: {"Wind Onshore": 3000, "Kernenergie": 9000},
    5: {"Sonstige Erneuerbare": 8000},
    6: {"Erdgas": 0},
    None: {"Wind Onshore": 1},
}
TOTAL_LOADS = [
    (0, 13000),
    (0, 12999),
    (1, 11000),
    (2, 12000),
    (3, 10000),
    (4, 10000),
    (5, 0),
    (6, 100),
]


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory) -> Views:
    def make_weather_row(hour_offset, temperature, wind, cloud=None):
        measures = {
            "temperature_2m": temperature,
            "wind_speed_10m": wind,
            "cloud_cover": cloud,
        }
        return {"timestamp_utc": hour(hour_offset), **measures}

    data_dir = write_inputs(
        tmp_path_factory.mktemp("day"),
        grid_generation_raw=[
            reading(hour_offset, value, name)
            for hour_offset, mix in GENERATION_BY_HOUR.items()
            for name, value in mix.items()
        ],
        grid_load_raw=[
            *(
                reading(hour_offset, value, TOTAL_LOAD)
                for hour_offset, value in [*TOTAL_LOADS, (7, 9000)]
            ),
            reading(1, 20000, "Residuallast"),
            reading(5, -50, "Residuallast"),
        ],
        weather_raw=[
            make_weather_row(0, 4, 5, cloud=80),
            make_weather_row(0, 6, 7),
            make_weather_row(0, None, 9),
            make_weather_row(2, 1, None),
            make_weather_row(2, 2, -1),
        ],
        weather_locations=[{}],
    )
    return Views(spark, data_dir)


def test_gold_has_share_balance_and_status_for_each_hour_with_generation(day):
    columns = (
        "renewable_mwh",
        "conventional_mwh",
        "renewable_share_pct",
        "generation_load_delta_mwh",
    )
    assert collect_sorted_tuples(
        day.gold(), "timestamp_utc", *columns, "grid_status"
    ) == [
        (hour(0), 6000, 4000, 60, -3000, "Critical"),
        (hour(1), 5000, 5000, 50, -1000, "Tight"),
        (hour(2), 4000, 6000, 40, -2000, "Tight"),
        (hour(3), 10000, 0, 100, 0, "Balanced"),
        (hour(4), 3000, 9000, 25, 2000, "Surplus"),
        (hour(5), 8000, 0, 100, None, "Surplus"),
        (hour(6), 0, 0, None, -100, "Tight"),
    ]


def test_weather_means_skip_nulls_and_invalid_rows(day):
    means = collect_sorted_tuples(day.hourly_weather().drop("region"))
    assert means == [(hour(0), 5.0, 6.0, None, 80.0, None)]


def test_inner_join_keeps_only_matched_hours_and_dropped_hours_are_counted(day):
    matched_df = gold.gold_hours(
        day.hourly_generation(), day.hourly_load(), day.hourly_weather(), "inner"
    )
    assert collect_sorted_tuples(matched_df, "timestamp_utc") == [(hour(0),)]
    assert gold.lost_hours(day.source_presence()).first().asDict() == {
        "generation_hours": 7,
        "without_load": 1,
        "without_weather": 6,
        "lost_hours": 6,
    }


@pytest.mark.parametrize(
    ("table", "reasons"),
    [
        (GENERATION, ["negative_value", "null_timestamp", "null_value"]),
        (LOAD, ["negative_value", "zero_value"]),
        (WEATHER, ["negative_wind_speed", "null_temperature", "null_wind_speed"]),
    ],
)
def test_each_raw_row_is_valid_or_rejected_with_reason(day, table, reasons):
    raw_df = day.table(table.name)
    assert [
        reason
        for (reason,) in collect_sorted_tuples(
            silver.get_rejected_rows(raw_df, table), "reason"
        )
    ] == reasons
    assert raw_df.filter(silver.is_valid(table)).count() == raw_df.count() - len(
        reasons
    )


def test_metrics_are_computed_from_sums_not_means_of_hourly_values(day):
    totals_df = ENERGY_MODEL.query(
        day.gold(), list(ENERGY_MODEL.metrics), {"solar_mwh": "max"}
    )
    assert collect_sorted_tuples(totals_df) == [("North", 7, 10000, 60.0, 3900)]


@pytest.mark.parametrize(
    "asked",
    [
        {"metrics": ["price"]},
        {"facts": {"avg_cloud_cover": "avg"}},
        {"facts": {"solar_mwh": "median"}},
        {"by": ["quarter"]},
    ],
)
def test_semantic_model_rejects_undeclared_names(day, asked):
    with pytest.raises(SemanticError, match="unknown"):
        ENERGY_MODEL.query(day.gold(), **asked)


def test_semantic_model_reports_all_missing_columns(day):
    ENERGY_MODEL.validate(day.gold())
    with pytest.raises(SemanticError, match="grid_status.*avg_temperature"):
        ENERGY_MODEL.validate(day.hourly_generation())


@pytest.mark.parametrize(
    "values",
    [
        [MAX_DECIMAL] * 1000,
        ["0.0001", "-0.9999", "1.5", "-2.5", None, f"-{MAX_DECIMAL}"],
    ],
)
def test_sums_are_exact_beyond_input_decimal_range(spark, values):
    df = make_input_df(spark, GENERATION.name, [reading(0, value) for value in values])
    assert df.agg(sum_readings()).first()[0] == sum(
        Decimal(value) for value in values if value
    )
