"""Tests that shuffle volume scales with the rows a job changes or finds, not with the size of the history."""

import json
import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.properties import PROPERTY_CHECKS
from tests.support import (
    TOTAL_LOAD,
    assert_same_rows,
    connect_duckdb,
    epoch_ms,
    seed_lake,
    make_input_df,
    hour,
    reading,
    run,
    settings,
    collect_sorted_tuples,
    write_inputs,
)
from wattshed import duckdb_sql
from wattshed.catalog import QUERIES
from wattshed.operators import revisions
from wattshed.operators.staging import GRID_STAGE
from wattshed.plans import ingest, merge, refresh
from wattshed.schemas import GENERATION
from wattshed.storage import table
from wattshed.storage.lake import GOLD_TABLE
from wattshed.streaming import jobs
from wattshed.streaming.feed import Feed

FILTERS, HOURS = 50, 800
HISTORY_ROW_COUNT = FILTERS * HOURS


@pytest.fixture(scope="module")
def long_history(tmp_path_factory) -> str:
    """Write synthetic readings spanning two months, with a duplicate, a stuck meter and a few corrections."""
    stored_rows = [
        reading(
            offset,
            7 if filter_id == 3 and 740 <= offset < 746 else 100 + offset,
            filter_id=filter_id,
        )
        for filter_id in range(1, FILTERS + 1)
        for offset in range(HOURS)
    ]
    corrections = [(5, 1), (790, -1), (HOURS, 3)]
    runs = [
        {"run_at": run(n), "job_kind": kind}
        for n, kind in enumerate(["hourly", "backfill", "hourly"])
    ]
    index_payload = json.dumps({"timestamps": [epoch_ms(hour(0))]})
    series_payload = json.dumps(
        {"series": [[epoch_ms(hour(offset)), value] for offset, value in corrections]}
    )
    return write_inputs(
        tmp_path_factory.mktemp("long-history"),
        filter_ref=[{}],
        grid_generation_raw=[*stored_rows, reading(100, 1, filter_id=2)],
        grid_load_raw=[reading(5, 7200, TOTAL_LOAD, filter_id=0)],
        grid_stage=[
            reading(offset, value + 100 * n, run_at=run(n))
            for n in (0, 1)
            for offset, value in corrections
        ],
        index_payloads=[{"payload": index_payload, **columns} for columns in runs],
        series_payloads=[{"payload": series_payload, **columns} for columns in runs],
    )


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Write the Spark event log for the enclosed block to a file in ``folder``."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


@pytest.fixture
def shuffled_rows(spark, long_history, tmp_path, monkeypatch) -> Callable[[str], int]:
    """Run a query with small-table optimizations disabled, validate its result and count all shuffled rows."""
    monkeypatch.setattr(table, "SMALL_TABLE_BYTES", 0)

    def count_shuffled_rows(query_name: str) -> int:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), event_log(
            spark, tmp_path
        ):
            result = QUERIES[query_name](spark, long_history).toArrow()
        assert result.num_rows > 0
        conn = connect_duckdb(long_history)
        if query_name in PROPERTY_CHECKS:
            conn.register("result", result)
            PROPERTY_CHECKS[query_name](conn)
        else:
            assert_same_rows(
                result, conn.sql(duckdb_sql.load_statement(query_name)).to_arrow_table()
            )
        events = map(json.loads, (tmp_path / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )

    return count_shuffled_rows


class VolumeMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int


@pytest.fixture
def volume(
    spark, tmp_path_factory, monkeypatch
) -> Callable[[Callable[[], object]], VolumeMetrics]:
    """Run a job with small-table optimizations disabled and sum its tasks' shuffle and output metrics."""
    monkeypatch.setattr(table, "SMALL_TABLE_BYTES", 0)

    def measure_volume(job: Callable[[], object]) -> VolumeMetrics:
        log_dir = tmp_path_factory.mktemp("events")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), event_log(
            spark, log_dir
        ):
            job()
        events = map(json.loads, (log_dir / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return VolumeMetrics(
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
            sum(
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                for task in task_metrics
            ),
            sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
        )

    return measure_volume


def test_incremental_refresh_shuffles_hourly_aggregates_not_readings(shuffled_rows):
    assert 0 < shuffled_rows("incremental_refresh") < HISTORY_ROW_COUNT / 4


def test_streaming_gold_refresh_shuffles_only_readings_near_each_batch(shuffled_rows):
    assert 0 < shuffled_rows("stream_gold_refresh") < HISTORY_ROW_COUNT / 4


def test_alerts_shuffle_only_readings_near_changed_hours(shuffled_rows):
    assert 0 < shuffled_rows("stream_critical_alerts") < HISTORY_ROW_COUNT / 10


def test_landing_to_gold_shuffles_hourly_aggregates_not_readings(shuffled_rows):
    assert 0 < shuffled_rows("landing_to_gold") < HISTORY_ROW_COUNT / 4


def test_streaming_upsert_does_not_shuffle_history(shuffled_rows):
    assert 0 < shuffled_rows("stream_grid_upsert") < HISTORY_ROW_COUNT / 10


def test_upsert_rerun_does_not_shuffle_history(shuffled_rows):
    assert 0 < shuffled_rows("upsert_rerun") < HISTORY_ROW_COUNT / 10


def test_streaming_series_ingest_does_not_shuffle_history(shuffled_rows):
    assert 0 < shuffled_rows("stream_series_ingest") < HISTORY_ROW_COUNT / 10


def test_upsert_does_not_shuffle_history(shuffled_rows):
    assert 0 < shuffled_rows("upsert_grid") < HISTORY_ROW_COUNT / 10


def test_restarted_ingest_does_not_shuffle_history(shuffled_rows):
    assert 0 < shuffled_rows("hourly_ingest_restart") < HISTORY_ROW_COUNT / 10


def test_backfill_does_not_shuffle_unaffected_history(shuffled_rows):
    assert 0 < shuffled_rows("history_backfill") < HISTORY_ROW_COUNT / 10


def test_resumed_backfill_does_not_shuffle_unaffected_history(shuffled_rows):
    assert 0 < shuffled_rows("backfill_resume") < HISTORY_ROW_COUNT / 10


def test_hourly_ingest_does_not_shuffle_history(shuffled_rows):
    assert 0 < shuffled_rows("hourly_ingest") < HISTORY_ROW_COUNT / 10


def test_deduplication_shuffles_only_readings_near_duplicates(shuffled_rows):
    assert 0 < shuffled_rows("raw_deduplicate") < HISTORY_ROW_COUNT / 10


def test_frozen_reading_detection_does_not_shuffle_every_reading(shuffled_rows):
    assert 0 < shuffled_rows("frozen_readings") < HISTORY_ROW_COUNT / 2


def test_value_history_shuffles_only_readings_near_staged_keys(shuffled_rows):
    assert 0 < shuffled_rows("value_revision_history") < HISTORY_ROW_COUNT / 10


def test_gold_build_and_refresh_do_not_shuffle_weather_history(
    spark, lake, volume, monkeypatch
):
    locations = [{"location_name": f"place {n}"} for n in range(20)]
    weather = [
        {**location, "timestamp_utc": hour(offset)}
        for location in locations
        for offset in range(300)
    ]
    seed_lake(
        lake,
        grid_generation_raw=[reading(5, 1)],
        weather_raw=weather,
        weather_locations=locations,
    )
    assert (
        0 < volume(lambda: refresh.refresh_gold(lake)).shuffled_rows < len(weather) / 4
    )

    monkeypatch.setattr(refresh, "SMALL_REGISTRY_BYTES", 0)
    merge.merge_staged(
        lake, GRID_STAGE, make_input_df(spark, "grid_stage", [reading(5, 2)])
    )
    assert (
        0 < volume(lambda: refresh.refresh_gold(lake)).shuffled_rows < len(weather) / 4
    )
    assert collect_sorted_tuples(
        lake.read(GOLD_TABLE), "total_generation_mwh", "avg_wind_speed"
    ) == [(2, 4.0)]


def test_alerts_shuffle_staged_rows_once_unless_a_key_is_hot(
    spark, lake, volume, monkeypatch
):
    seed_lake(lake, grid_load_raw=[reading(0, 3000, TOTAL_LOAD, filter_id=2)])
    staged_rows = [
        reading(offset, 1 if n < 30 else 5000, run_at=run(n))
        for n in range(60)
        for offset in range(50)
    ]
    read_stored = partial(merge.stored_grid_rows, lake)
    staged_df = make_input_df(spark, "grid_stage", staged_rows)

    def check_alerts() -> None:
        alerts_df = revisions.critical_alerts(read_stored, staged_df)
        assert collect_sorted_tuples(alerts_df, "run_at", "alert_kind") == [
            (run(0), "raised"),
            (run(30), "cleared"),
        ]

    assert 0 < volume(check_alerts).shuffled_rows < 1.5 * len(staged_rows)
    monkeypatch.setattr(revisions, "hot_keys", partial(revisions.hot_keys, min_rows=10))
    check_alerts()


def test_replayed_load_rewrites_only_changed_month_partitions(spark, lake, volume):
    def merge_rows(*rows: dict) -> merge.MergeCounts:
        return merge.merge_into(
            lake, GENERATION, GRID_STAGE, make_input_df(spark, "grid_stage", rows)
        )

    seed_lake(
        lake, grid_generation_raw=[reading(offset, 1) for offset in (0, 0, 100, 800)]
    )
    merge_rows(reading(0, 2), reading(801, 3), reading(None, 4))
    counts = []
    assert (
        volume(
            lambda: counts.append(
                merge_rows(reading(0, 2), reading(801, 3), reading(None, 4))
            )
        ).written_rows
        == 2
    )
    assert counts == [merge.MergeCounts(GENERATION.name, 3, 1, 3)]

    merge_rows(
        reading(0, None), reading(801, 3), reading(801, 9, "earlier", run_at=run(-1))
    )
    merged_df = merge.get_rows_merged_since(lake.table(GENERATION.name), after_load=2)
    assert collect_sorted_tuples(merged_df.filter("NOT is_new"), "value_mwh") == [
        (None,),
        (None,),
    ]
    assert collect_sorted_tuples(
        merged_df.filter("is_new"), "filter_name", "value_mwh"
    ) == [("earlier", 3)]


def test_streaming_ingest_finds_pending_responses_without_reshuffling_payloads(
    spark, lake, volume, tmp_path
):
    # Pad the synthetic responses with random bytes so that their payloads dominate the data volume.
    rng = random.Random(0)
    chunk_start_ms = epoch_ms(hour(0))
    filters = [{"filter_id": n} for n in range(20)]
    payloads = [
        json.dumps(
            {"note": rng.randbytes(25_000).hex(), "series": [[chunk_start_ms, 7]]}
        )
        for _ in filters
    ]
    index_response = {"payload": json.dumps({"timestamps": [chunk_start_ms]})}
    index_df = make_input_df(
        spark, "index_payloads", [row | index_response for row in filters[1:]]
    )
    responses = [
        row | {"payload": payload}
        for row, payload in zip(filters, payloads, strict=True)
    ]
    feed = Feed(spark, str(tmp_path / "feed"), "series_payloads")
    payload_bytes = sum(map(len, payloads))
    feed.deliver(make_input_df(spark, "series_payloads", responses))
    seed_lake(lake, filter_ref=filters)

    metrics = volume(
        lambda: jobs.start_series_ingest(
            lake, feed.stream(), lambda: index_df
        ).awaitTermination()
    )
    assert 0 < metrics.shuffled_bytes < 1.5 * payload_bytes
    assert (
        sum(file.stat().st_size for file in Path(feed.path).rglob("*.parquet"))
        < 0.75 * payload_bytes
    )
    assert (
        lake.read(GENERATION.name).count(),
        collect_sorted_tuples(lake.read("waiting_replies"), "filter_id"),
    ) == (19, [(0,)])


def make_chunk_payloads(
    spark, job_kind: str, runs: int, filters: int, hours: int
) -> dict[str, DataFrame]:
    """Build synthetic payloads: each run fetches the same chunk per filter, with its run number as the values."""
    requests = [{"job_kind": job_kind, "filter_id": n} for n in range(filters)]
    payload_builders = {
        "index_payloads": lambda _: {"timestamps": [epoch_ms(hour(0))]},
        "series_payloads": lambda value: {
            "series": [[epoch_ms(hour(offset)), value] for offset in range(hours)]
        },
    }
    responses = {
        name: [
            row | {"run_at": run(n), "payload": json.dumps(build(n))}
            for n in range(runs)
            for row in requests
        ]
        for name, build in payload_builders.items()
    }
    return {name: make_input_df(spark, name, rows) for name, rows in responses.items()}


def test_large_backfill_does_not_reshuffle_on_write(spark, lake, volume, monkeypatch):
    monkeypatch.setattr(merge, "KEYS_PER_TASK", 1000)
    seed_lake(
        lake,
        filter_ref=[{"filter_id": n} for n in range(5)],
        grid_generation_raw=[reading(0, 5), reading(900, 7)],
    )
    payloads = make_chunk_payloads(spark, "backfill", runs=1, filters=5, hours=800)
    with settings(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false"}
    ):
        assert (
            0
            < volume(lambda: ingest.backfill_history(lake, payloads)).shuffled_rows
            < 2.5 * 4000
        )
    totals_df = lake.read(GENERATION.name).selectExpr(
        "count(*)", "count(DISTINCT record_id)", "sum(value_mwh)"
    )
    assert tuple(totals_df.first()) == (4001, 4001, 7)


def test_resumed_backfill_skips_merged_batches_and_does_not_reshuffle_on_write(
    spark, lake, volume, monkeypatch
):
    monkeypatch.setattr(merge, "KEYS_PER_TASK", 1000)
    seed_lake(lake, filter_ref=[{"filter_id": n} for n in range(3)])
    payloads = make_chunk_payloads(spark, "backfill", runs=1, filters=3, hours=1440)
    ingest.merge_batch(
        lake, ingest.stage_load(lake, payloads, ["backfill"], batches=2)[0]
    )
    remaining_rows = 3 * 1440 - lake.read(GENERATION.name).count()

    metrics = volume(lambda: ingest.backfill_history(lake, payloads, batches=2))
    assert 0 < metrics.shuffled_rows < 2.5 * remaining_rows
    assert remaining_rows <= metrics.written_rows < 1.1 * remaining_rows
    assert lake.read(GENERATION.name).count() == 3 * 1440


def test_hourly_ingest_deduplicates_refetched_chunks_before_shuffling_points(
    spark, lake, volume
):
    seed_lake(lake, filter_ref=[{"filter_id": n} for n in range(4)])
    payloads = make_chunk_payloads(spark, "hourly", runs=12, filters=4, hours=500)
    high_parallelism_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "256k",
    }
    with settings(spark, high_parallelism_conf):
        assert (
            0
            < volume(lambda: ingest.ingest_hourly(lake, payloads)).shuffled_rows
            < 5 * 2000
        )
    assert (
        collect_sorted_tuples(lake.read(GENERATION.name), "value_mwh", "ingested_at")
        == [(11, run(11))] * 2000
    )


def test_value_history_shuffles_staged_rows_once_unless_a_key_is_hot(
    spark, lake, volume, monkeypatch
):
    seed_lake(lake, grid_generation_raw=[reading(offset, 9) for offset in range(51)])
    staged_rows = [
        reading(offset, n // 30, run_at=run(n))
        for n in range(60)
        for offset in range(50)
    ]
    read_stored = partial(merge.stored_grid_rows, lake)
    staged_df = make_input_df(spark, "grid_stage", staged_rows)

    def check_history() -> None:
        versions = collect_sorted_tuples(
            revisions.value_history(read_stored, staged_df),
            "version_no",
            "value_mwh",
            "valid_to",
        )
        assert (
            versions
            == [(1, 9, run(0))] * 50 + [(2, 0, run(30))] * 50 + [(3, 1, None)] * 50
        )

    assert 0 < volume(check_history).shuffled_rows < 1.5 * len(staged_rows)
    monkeypatch.setattr(revisions, "hot_keys", partial(revisions.hot_keys, min_rows=10))
    check_history()
