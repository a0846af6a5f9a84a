"""Tests for hourly ingestion and backfill: skipped requests, late data and failure recovery."""

import json

import pytest

from tests.support import (
    init_lake_from_dir,
    epoch_ms,
    fail_commits,
    seed_lake,
    make_input_df,
    hour,
    run,
    collect_sorted_tuples,
)
from wattshed.plans import ingest
from wattshed.plans.merge import MergeCounts, get_last_load_no
from wattshed.schemas import GENERATION, RAW_TABLE_NAMES, WEATHER
from wattshed.sources.tables import read_payload_tables
from wattshed.storage.lake import Lake

WEEKS = [epoch_ms(hour(168 * week_no)) for week_no in range(6)]


def index(*chunk_timestamps, **columns) -> dict:
    return {"payload": json.dumps({"timestamps": chunk_timestamps}), **columns}


def series(chunk_ms, *points, **columns) -> dict:
    return {"chunk_ms": chunk_ms, "payload": json.dumps({"series": points}), **columns}


def make_response_dfs(spark, **tables) -> ingest.Responses:
    return {name: make_input_df(spark, name, rows) for name, rows in tables.items()}


def collect_raw_rows(lake: Lake) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_tuples(lake.read(name).drop("record_id"))
        for name in RAW_TABLE_NAMES
    }


@pytest.fixture(scope="module")
def undisturbed(spark, awkward_dir, tmp_path_factory) -> dict[str, list[tuple]]:
    lake = init_lake_from_dir(
        Lake(spark, str(tmp_path_factory.mktemp("undisturbed"))), awkward_dir
    )
    ingest.ingest_hourly(lake, read_payload_tables(spark, awkward_dir))
    return collect_raw_rows(lake)


def test_retry_completes_partially_failed_load_and_ingests_new_runs(
    spark, lake, awkward_dir, undisturbed
):
    responses = read_payload_tables(spark, awkward_dir)
    early_responses = {
        name: df.filter("hour(run_at) < 20") for name, df in responses.items()
    }
    init_lake_from_dir(lake, awkward_dir)
    with fail_commits(GENERATION.name):
        ingest.ingest_hourly(lake, early_responses)
    assert (
        get_last_load_no(lake.table(GENERATION.name)),
        get_last_load_no(lake.table(WEATHER.name)),
    ) == (0, 1)

    ingest.ingest_hourly(lake, responses)
    assert collect_raw_rows(lake) == undisturbed
    assert ingest.ingest_hourly(lake, responses) == []
    quarantined = collect_sorted_tuples(
        lake.read("quarantine"), "source_table", "fetch_id"
    )
    assert quarantined and len(set(quarantined)) == len(quarantined)


def test_late_runs_and_responses_give_same_result_as_single_load(
    spark, lake, awkward_dir, undisturbed
):
    responses = read_payload_tables(spark, awkward_dir)
    on_time = {name: df.filter("hour(run_at) >= 20") for name, df in responses.items()}
    on_time["series_payloads"] = on_time["series_payloads"].filter("fetch_id % 2 = 0")
    on_time["index_payloads"] = on_time["index_payloads"].filter("filter_id % 3 != 0")
    ingest.ingest_hourly(init_lake_from_dir(lake, awkward_dir), on_time)
    assert collect_raw_rows(lake) != undisturbed

    ingest.ingest_hourly(
        lake, {name: df.union(on_time[name]) for name, df in responses.items()}
    )
    assert collect_raw_rows(lake) == undisturbed


def test_late_arriving_data_is_loaded_without_overwriting_newer_values(spark, lake):
    def make_response_pair(
        filter_id: int, run_no: int, value: int
    ) -> tuple[dict, dict]:
        columns = {
            "filter_id": filter_id,
            "run_at": run(run_no),
            "fetch_id": 10 * filter_id + run_no,
        }
        return index(WEEKS[0], **columns), series(
            WEEKS[0], [WEEKS[0], value], **columns
        )

    def ingest_and_collect(
        *response_pairs: tuple[dict | None, dict | None]
    ) -> list[tuple]:
        indexes, chunks = (
            list(filter(None, responses)) for responses in zip(*response_pairs)
        )
        ingest.ingest_hourly(
            lake,
            make_response_dfs(spark, index_payloads=indexes, series_payloads=chunks),
        )
        return collect_sorted_tuples(
            lake.read(GENERATION.name), "filter_id", "value_mwh", "ingested_at"
        )

    seed_lake(lake, filter_ref=[{"filter_id": filter_id} for filter_id in range(1, 5)])
    on_time = make_response_pair(1, 1, 11)
    late_index = make_response_pair(4, 1, 41)
    assert ingest_and_collect(on_time, (None, late_index[1])) == [(1, 11, run(1))]

    late_run = [make_response_pair(1, 0, 10), make_response_pair(2, 0, 20)]
    late_response = make_response_pair(3, 1, 31)
    expected = [(1, 11, run(1)), (2, 20, run(0)), (3, 31, run(1)), (4, 41, run(1))]
    assert ingest_and_collect(on_time, *late_run, late_response, late_index) == expected
    assert ingest_and_collect(*late_run) == expected
    assert get_last_load_no(lake.table(GENERATION.name)) == 2


def test_hourly_ingest_logs_skipped_requests_and_loads_valid_ones(spark, lake):
    week = WEEKS[1]
    seed_lake(
        lake,
        filter_ref=[{"filter_id": filter_id} for filter_id in range(1, 6)],
        weather_locations=[{}],
    )
    responses = make_response_dfs(
        spark,
        index_payloads=[
            *(index(WEEKS[0], week, filter_id=filter_id) for filter_id in (1, 2, 3)),
            index(filter_id=4),
            index(week, filter_id=5, http_status=500),
        ],
        series_payloads=[
            series(WEEKS[0], [WEEKS[0], 1]),
            series(week, [week, 2], [week + 3_600_000, None]),
            series(week, [week], filter_id=2),
        ],
        weather_payloads=[
            {"http_status": None},
            {"location_name": "Hill", "payload": "{}"},
        ],
    )
    assert MergeCounts(GENERATION.name, 1, 1, 0) in ingest.ingest_hourly(
        lake, responses
    )
    assert collect_sorted_tuples(
        lake.read(GENERATION.name), "timestamp_utc", "value_mwh"
    ) == [(hour(168), 2)]
    assert collect_sorted_tuples(
        lake.read("skipped_requests"), "filter_id", "location_name", "reason"
    ) == [
        (2, None, "bad_chunk"),
        (3, None, "missing_chunk"),
        (4, None, "no_chunk"),
        (5, None, "bad_index"),
        (None, "Harbour", "bad_forecast"),
        (None, "Hill", "unknown_location"),
    ]
    assert (GENERATION.name, run(0), 1) in collect_sorted_tuples(
        lake.read("load_log"), "table_name", "last_run_at", "rows_inserted"
    )


@pytest.fixture
def six_weeks(spark, lake) -> ingest.Responses:
    """Return six weekly chunks, each with its first hour and the hour before; the sixth is in February."""
    seed_lake(lake, filter_ref=[{}])
    chunks = [
        series(week, [week - 3_600_000, 1], [week, 2], job_kind="backfill")
        for week in WEEKS
    ]
    return make_response_dfs(
        spark,
        index_payloads=[index(*WEEKS, job_kind="backfill")],
        series_payloads=chunks,
    )


def test_backfill_can_be_extended_to_earlier_cutoff(lake, six_weeks):
    ingest.backfill_history(lake, six_weeks, cutoff=hour(168 * 5))
    assert collect_sorted_tuples(lake.read(GENERATION.name), "timestamp_utc") == [
        (hour(168 * 5),)
    ]
    ingest.backfill_history(lake, six_weeks, cutoff=hour(0))
    assert lake.read(GENERATION.name).count() == 11


def test_resumed_backfill_does_not_reprocess_completed_batches(lake, six_weeks):
    first_batch, _ = ingest.stage_load(lake, six_weeks, ["backfill"], batches=2)
    ingest.merge_batch(lake, first_batch)
    first_batch_rows = collect_sorted_tuples(lake.read(GENERATION.name))
    staged_folders = lake.table("grid_points").folders

    counts = ingest.backfill_history(lake, six_weeks, batches=2)
    assert (len(first_batch_rows), sum(count.rows_fetched for count in counts)) == (
        9,
        2,
    )
    assert set(first_batch_rows) < set(
        collect_sorted_tuples(lake.read(GENERATION.name))
    )
    assert lake.table("grid_points").folders == staged_folders
