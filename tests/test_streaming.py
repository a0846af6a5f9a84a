"""Tests for exactly-once stream processing across micro-batch boundaries and failures."""

import json
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    TOTAL_LOAD,
    epoch_ms,
    fail_commits,
    seed_lake,
    make_input_df,
    hour,
    reading,
    run,
    collect_sorted_tuples,
)
from wattshed.schemas import GENERATION, LOAD, WEATHER
from wattshed.storage.lake import GOLD_TABLE
from wattshed.streaming import jobs
from wattshed.streaming.feed import Feed, split_backlog


@pytest.fixture
def catch_up(spark, lake, tmp_path):
    """Return a helper that writes any given rows to the feed and runs a job on all available input."""

    def deliver_and_run(start_job, *rows, table="grid_stage"):
        feed = Feed(spark, str(tmp_path / "feed"), table)
        if rows:
            feed.deliver(make_input_df(spark, table, rows))
        start_job(lake, feed.stream()).awaitTermination()

    return deliver_and_run


def drop_batch_commit(lake, stream_name: str, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for commit_file in Path(lake.checkpoint_path(stream_name), "commits").glob(
        f"*{batch_id}*"
    ):
        commit_file.unlink()


def test_retry_after_failure_between_merges_writes_null_timestamp_rows_once(
    lake, catch_up
):
    seed_lake(lake)
    with fail_commits(LOAD.name):
        catch_up(
            jobs.start_grid_upsert, reading(None, 1), reading(None, 2, category="Load")
        )
    catch_up(jobs.start_grid_upsert, reading(None, 3))
    assert collect_sorted_tuples(lake.read(GENERATION.name), "value_mwh") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_tuples(lake.read(LOAD.name), "value_mwh") == [(2,)]


def test_gold_refresh_recovers_from_failure_after_merge(lake, catch_up):
    seed_lake(lake)
    catch_up(jobs.start_gold_refresh, reading(0, 1), reading(9000, 1))
    with fail_commits(GOLD_TABLE):
        catch_up(jobs.start_gold_refresh, reading(0, -1, run_at=run(1)))
    catch_up(jobs.start_gold_refresh)
    assert collect_sorted_tuples(lake.read(GOLD_TABLE), "timestamp_utc") == [
        (hour(9000),)
    ]


@pytest.mark.parametrize(
    ("first_batch", "failing"), [(1, GENERATION.name), (4, "critical_alerts")]
)
def test_alerts_alternate_across_batch_boundaries_and_failures(
    lake, catch_up, first_batch, failing
):
    seed_lake(
        lake,
        grid_generation_raw=[reading(0, 4000), reading(0, 4000)],
        grid_load_raw=[reading(0, 10000, TOTAL_LOAD, filter_id=2)],
    )
    values = [3999, 1000, 4000, 0, -1]
    runs = [
        reading(0, value, run_at=run(run_index))
        for run_index, value in enumerate(values)
    ]
    with fail_commits(failing):
        catch_up(jobs.start_critical_alerts, *runs[:first_batch])
    catch_up(jobs.start_critical_alerts, *runs[first_batch:])
    assert collect_sorted_tuples(
        lake.read("critical_alerts"), "run_at", "alert_kind", "delta_mwh"
    ) == [
        (run(0), "raised", -2002),
        (run(2), "cleared", -2000),
        (run(3), "raised", -10000),
        (run(4), "cleared", None),
    ]


@pytest.mark.parametrize("batch_runs", [100, 34])
def test_alerts_are_independent_of_batch_size(lake, catch_up, batch_runs):
    seed_lake(
        lake,
        grid_generation_raw=[reading(0, 1000), reading(0, 500, filter_id=9)],
        grid_load_raw=[
            reading(0, 3000, TOTAL_LOAD, filter_id=2),
            reading(0, 2600, TOTAL_LOAD, filter_id=3),
        ],
    )
    runs = []
    expected = []
    generation = 1000
    load = 3000
    was_critical = False
    for run_index in range(100):
        if run_index % 3:
            generation = run_index * 700 % 2500
            runs.append(reading(0, generation, run_at=run(run_index)))
        else:
            load = run_index * 1100 % 5000
            runs.append(
                reading(0, load, filter_id=2, category="Load", run_at=run(run_index))
            )
        delta = generation + 500 - max(load, 2600)
        if was_critical != (was_critical := delta < -2000):
            expected.append(
                (run(run_index), "raised" if was_critical else "cleared", delta)
            )

    for start in range(0, 100, batch_runs):
        catch_up(jobs.start_critical_alerts, *runs[start : start + batch_runs])
    assert len(expected) > 20
    assert (
        collect_sorted_tuples(
            lake.read("critical_alerts"), "run_at", "alert_kind", "delta_mwh"
        )
        == expected
    )


def test_weather_ingest_is_idempotent_for_redelivered_responses(lake, catch_up):
    def make_forecast(run_index: int, temperature: int) -> dict:
        body = {
            "hourly": {
                "time": ["2024-01-01T00:00", "soon"],
                "temperature_2m": [temperature],
            }
        }
        return {
            "fetch_id": run_index,
            "run_at": run(run_index),
            "payload": json.dumps(body),
        }

    seed_lake(lake, weather_locations=[{}])
    older = make_forecast(1, 10)
    newer = make_forecast(2, 20)
    failed = {"fetch_id": 3, "http_status": 500}
    for batch in ([older, newer, failed], [older, failed]):
        catch_up(jobs.start_weather_ingest, *batch, table="weather_payloads")
        assert collect_sorted_tuples(
            lake.read(WEATHER.name), "temperature_2m", "ingested_at"
        ) == [(20, run(2))]
        assert (
            lake.read("untimed_weather").count(),
            lake.read("quarantine").count(),
        ) == (2, 1)


def test_series_response_is_buffered_until_index_arrives(spark, lake, catch_up):
    chunk_ms, indexes = epoch_ms(hour(0)), []
    start_job = partial(
        jobs.start_series_ingest,
        read_indexes=lambda: make_input_df(spark, "index_payloads", indexes),
    )
    seed_lake(lake, filter_ref=[{}])
    catch_up(
        start_job,
        {"payload": json.dumps({"series": [[chunk_ms, 7]]})},
        table="series_payloads",
    )
    assert (
        lake.read(GENERATION.name).count(),
        lake.read("waiting_replies").count(),
    ) == (0, 1)

    indexes.append({"payload": json.dumps({"timestamps": [chunk_ms]})})
    catch_up(start_job, table="series_payloads")
    assert collect_sorted_tuples(lake.read(GENERATION.name), "value_mwh") == [(7,)]
    assert lake.read("waiting_replies").isEmpty()


def test_running_counts_are_published_per_batch_without_double_counting_replays(
    lake, catch_up
):
    catch_up(jobs.start_run_quality, reading(0, None))
    assert collect_sorted_tuples(
        lake.read("run_quality"), "row_count", "null_values"
    ) == [(1, 1)]
    catch_up(jobs.start_run_quality, reading(0, 1))
    drop_batch_commit(lake, "run_quality", 1)
    catch_up(jobs.start_run_quality, reading(0, None))
    assert collect_sorted_tuples(
        lake.read("run_quality"), "row_count", "null_values"
    ) == [(3, 2)]


def test_late_correction_updates_lag_but_not_latest_reading(lake, catch_up):
    first_run = {"run_at": hour(5.5)}
    catch_up(
        jobs.start_latest_readings,
        reading(5, 1, **first_run),
        reading(6, 7, filter_id=2, **first_run),
    )
    catch_up(jobs.start_latest_readings, reading(4, 2, run_at=hour(7)))

    assert collect_sorted_tuples(
        lake.read("latest_readings"), "filter_id", "value_mwh", "lag_minutes"
    ) == [(1, 1, 120), (2, 7, -30)]


def test_job_with_trigger_interval_processes_new_files_while_running(
    spark, lake, tmp_path
):
    feed = Feed(spark, str(tmp_path / "feed"), "grid_stage")
    query = jobs.start_grid_upsert(
        seed_lake(lake), feed.stream(), interval="100 milliseconds"
    )
    try:
        for run_index in range(2):
            feed.deliver(
                make_input_df(
                    spark, "grid_stage", [reading(0, run_index, run_at=run(run_index))]
                )
            )
            query.processAllAvailable()
            assert collect_sorted_tuples(lake.read(GENERATION.name), "value_mwh") == [
                (run_index,)
            ]
    finally:
        query.stop()


def test_single_run_backlog_is_split_by_arrival_unless_whole_runs_is_set(spark):
    backlog_df = make_input_df(spark, "grid_stage", [reading(0, 1)] * 3)
    assert [
        collect_sorted_tuples(batch_df, "arrival_id")
        for batch_df in split_backlog(backlog_df)
    ] == [[(1,), (2,)], [(3,)]]
    assert len(split_backlog(backlog_df, whole_runs=True)) == 1
