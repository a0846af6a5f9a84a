"""Tests that silver and gold refreshes always match a full rebuild from the raw tables."""

from dataclasses import replace

import pytest

from tests.support import (
    TOTAL_LOAD,
    init_lake_from_dir,
    assert_same_rows,
    fail_commits,
    seed_lake,
    make_input_df,
    hour,
    reading,
    collect_sorted_tuples,
)
from wattshed.catalog import QUERIES
from wattshed.operators import upsert
from wattshed.operators.staging import GRID_STAGE, WEATHER_STAGE
from wattshed.plans import refresh
from wattshed.plans.bronze import load_table
from wattshed.plans.merge import merge_staged
from wattshed.plans.refresh import refresh_gold, refresh_layers
from wattshed.plans.upkeep import deduplicate_raw
from wattshed.sources.tables import read_table
from wattshed.storage.lake import GOLD_TABLE, Lake
from wattshed.views import LakeViews


def test_refresh_recovers_from_failure_without_full_rebuild(
    spark, lake, awkward_dir, join_path
):
    def merge_runs(stage, predicate):
        merge_staged(
            lake, stage, read_table(spark, awkward_dir, stage.name).filter(predicate)
        )

    refresh_layers(init_lake_from_dir(lake, awkward_dir))
    origins = {table.origin for table in lake.tables()}
    merge_runs(GRID_STAGE, "hour(run_at) < 20")
    with fail_commits("load_hourly"):
        refresh_layers(lake)
    merge_runs(GRID_STAGE, "hour(run_at) >= 20")
    merge_runs(WEATHER_STAGE, "true")
    refresh_layers(lake)

    rebuilt = LakeViews(spark, lake.root)
    expected = {
        "generation_clean": rebuilt.clean_generation(),
        "load_clean": rebuilt.clean_load(),
        "weather_clean": rebuilt.clean_weather(),
        "generation_hourly": rebuilt.hourly_generation(),
        "load_hourly": rebuilt.hourly_load(),
        "weather_hourly_avg": rebuilt.hourly_weather(),
        GOLD_TABLE: rebuilt.gold(),
    }
    for name, expected_df in expected.items():
        assert lake.table(name).origin in origins, f"{name} was rebuilt"
        assert_same_rows(lake.read(name).toArrow(), expected_df.toArrow())


@pytest.fixture
def four_hours(lake) -> Lake:
    seed_lake(
        lake,
        grid_generation_raw=[reading(offset, 10) for offset in range(4)],
        grid_load_raw=[
            reading(offset, 20, TOTAL_LOAD, filter_id=2) for offset in range(4)
        ],
        weather_raw=[{}],
    )
    refresh_gold(lake)
    return lake


@pytest.fixture
def aggregated(monkeypatch) -> list[tuple]:
    """Capture the region and timestamp of each row passed to an hourly aggregation during a refresh."""
    captured_keys = []

    def wrap_with_spy(chain: refresh.SilverChain) -> refresh.SilverChain:
        def hourly_spy(df):
            captured_keys.extend(collect_sorted_tuples(df, "region", "timestamp_utc"))
            return chain.hourly(df)

        return replace(chain, hourly=hourly_spy)

    monkeypatch.setattr(
        refresh, "SILVER_CHAINS", tuple(map(wrap_with_spy, refresh.SILVER_CHAINS))
    )
    return captured_keys


def test_refresh_aggregates_only_affected_hours_and_keeps_stored_region(
    spark, four_hours, aggregated, join_path
):
    corrections = [
        reading(0, 30, region="Nroth"),
        reading(1, -1),
        reading(2, None, filter_id=2, category="Load"),
        reading(None, 5),
    ]
    merge_staged(
        four_hours, GRID_STAGE, make_input_df(spark, "grid_stage", corrections)
    )
    refresh_gold(four_hours)

    assert sorted(aggregated) == [("North", hour(offset)) for offset in (0, 0, 1, 2)]
    assert collect_sorted_tuples(
        four_hours.read(GOLD_TABLE), "region", "timestamp_utc", "grid_status"
    ) == [
        ("North", hour(0), "Balanced"),
        ("North", hour(2), "Surplus"),
        ("North", hour(3), "Tight"),
    ]


def test_deleted_row_id_is_not_reused(spark, lake, monkeypatch):
    monkeypatch.setattr(upsert, "ID_LANES", 1)
    superseded = reading(0, 2, ingested_at=hour(1))
    refresh_layers(seed_lake(lake, grid_generation_raw=[reading(0, 1), superseded]))
    deduplicate_raw(lake)
    merge_staged(lake, GRID_STAGE, make_input_df(spark, "grid_stage", [reading(1, 3)]))
    refresh_layers(lake)
    assert collect_sorted_tuples(lake.read(GOLD_TABLE), "total_generation_mwh") == [
        (1,),
        (3,),
    ]


def test_refresh_skips_unchanged_inputs_and_detects_location_changes(spark, four_hours):
    folders = four_hours.table(GOLD_TABLE).folders
    refresh_gold(four_hours)
    assert four_hours.table(GOLD_TABLE).folders == folders

    load_table(
        four_hours, "weather_locations", make_input_df(spark, "weather_locations", [{}])
    )
    refresh_gold(four_hours)
    assert collect_sorted_tuples(four_hours.read(GOLD_TABLE), "avg_wind_speed") == [
        (4.0,),
        (None,),
        (None,),
        (None,),
    ]


def test_lake_rebuild_includes_corrections_merged_since_last_refresh(spark, four_hours):
    merge_staged(
        four_hours, GRID_STAGE, make_input_df(spark, "grid_stage", [reading(0, 99)])
    )
    for name in ("gold_full_refresh", "gold_hourly"):
        assert (hour(0), 99) in collect_sorted_tuples(
            QUERIES[name](spark, four_hours.root),
            "timestamp_utc",
            "total_generation_mwh",
        )
