"""End-to-end tests for the command-line interface."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    epoch_ms,
    make_input_df,
    hour,
    reading,
    run,
    collect_sorted_tuples,
    write_inputs,
)
from wattshed.catalog import QUERIES
from wattshed.cli import main
from wattshed.sources.landing import land_replies
from wattshed.storage.lake import GOLD_TABLE
from wattshed.streaming.feed import Feed


def write_download(folder, generation_mwh: float) -> str:
    """Write one run's raw JSON files: one hour of onshore wind, total load and one city's weather."""
    start = epoch_ms(hour(0))
    weather = {
        "time": ["2024-01-01T00:00"],
        "temperature_2m": [3],
        "wind_speed_10m": [6],
    }
    files = {"weather/Berlin.json": {"hourly": weather}}
    for filter_id, value in ((4067, generation_mwh), (410, 5000)):
        files[f"grid/{filter_id}/DE/index_hour.json"] = {"timestamps": [start]}
        files[f"grid/{filter_id}/DE/{filter_id}_DE_hour_{start}.json"] = {
            "series": [[start, value]]
        }
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(json.dumps(body))
    return str(folder)


def test_pipeline_runs_end_to_end_from_empty_lake(spark, lake, tmp_path, capsys):
    main(["setup", lake.root])
    for run_hour, generation_mwh, status in (
        ("01", 4500, "Tight"),
        ("02", 1250.5, "Critical"),
    ):
        folder = write_download(tmp_path / run_hour, generation_mwh)
        main(
            [
                "cycle",
                lake.root,
                folder,
                "--layout",
                "mirror",
                "--at",
                f"2024-01-01T{run_hour}:05",
            ]
        )
        assert collect_sorted_tuples(
            lake.read(GOLD_TABLE), "region", "avg_wind_speed", "grid_status"
        ) == [("DE", 6, status)]
    assert lake.read("quality_history").count() == 12

    main(["compact", lake.root])
    assert len(lake.table("quality_history").folders) == 1
    main(["trend", lake.root])
    assert "stalled" in capsys.readouterr().out
    main(["unused", lake.root])
    unused = capsys.readouterr().out.splitlines()
    assert unused and not set(unused) & {
        folder for table in lake.tables() for folder in table.folders
    }

    main(
        [
            "ask",
            lake.root,
            "DE",
            "Renewable generation last week?",
            "--at",
            "2024-01-09",
        ]
    )
    assert "1250.5" in capsys.readouterr().out


def test_previews_merges_and_streams_staged_rows(spark, lake, tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path / "data",
        grid_generation_raw=[reading(0, 1)] * 2,
        grid_stage=[reading(0, 2)],
    )
    main(["setup", lake.root, "--data", data_dir])
    main(["preview", lake.root, data_dir])
    assert "restated" in capsys.readouterr().out

    main(["merge", lake.root, data_dir, "grid_stage", "--strict"])
    main(["deduplicate", lake.root])
    feed = Feed(spark, str(tmp_path / "feeds" / "grid_stage"), "grid_stage")
    feed.deliver(make_input_df(spark, "grid_stage", [reading(1, 3)]))
    main(["stream", lake.root, str(tmp_path / "feeds"), "gold_refresh"])
    assert collect_sorted_tuples(lake.read(GOLD_TABLE), "total_generation_mwh") == [
        (2,),
        (3,),
    ]


def test_old_corrections_are_deferred_until_release_and_do_not_overwrite_newer_ones(
    spark, lake, tmp_path
):
    stored = [reading(0, 1), reading(1, 1), reading(4300, 1)]
    january = [202401]
    staged = [reading(0, 2), reading(1, 2), reading(4300, 2), reading(None, 2)]
    data_dir = write_inputs(
        tmp_path / "data", grid_generation_raw=stored, grid_stage=staged
    )
    main(["setup", lake.root, "--data", data_dir])
    january_files = lake.read("grid_generation_raw", january).inputFiles()

    main(["merge", lake.root, data_dir, "grid_stage", "--max-age", "14"])
    assert collect_sorted_tuples(lake.read("grid_generation_raw"), "value_mwh") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert lake.read("grid_generation_raw", january).inputFiles() == january_files

    later_dir = write_inputs(
        tmp_path / "later", grid_stage=[reading(1, 3, run_at=run(1))]
    )
    main(["merge", lake.root, later_dir, "grid_stage"])
    main(["release", lake.root])
    assert collect_sorted_tuples(lake.read("grid_generation_raw"), "value_mwh") == [
        (2,),
        (2,),
        (2,),
        (3,),
    ]
    assert lake.held("grid_stage").read().isEmpty()


def test_ingests_responses_from_json_lines_and_feed(spark, lake, tmp_path, capsys):
    def make_responses(run_no: int, job_kind: str) -> dict:
        chunk_ms = epoch_ms(hour(0))
        request = {"run_at": run(run_no), "job_kind": job_kind}
        bodies = {
            "index_payloads": {"timestamps": [chunk_ms]},
            "series_payloads": {"series": [[epoch_ms(hour(run_no)), 10**run_no]]},
            "weather_payloads": {"hourly": {"time": []}},
        }
        rows = {
            name: request | {"payload": json.dumps(body)}
            for name, body in bodies.items()
        }
        return {name: make_input_df(spark, name, [row]) for name, row in rows.items()}

    total_request = {"measure_name": "gas_mwh", "agg_name": "sum"}
    data_dir = write_inputs(
        tmp_path / "data", filter_ref=[{}], semantic_requests=[total_request]
    )
    main(["setup", lake.root])
    main(["register", lake.root, data_dir, "filter_ref"])
    for run_no, (command, job_kind) in enumerate(
        [("backfill", "backfill"), ("ingest", "hourly")]
    ):
        for name, df in make_responses(run_no, job_kind).items():
            land_replies(df, f"{tmp_path}/landing/{name}")
        # Simulate a truncated JSON line.
        (tmp_path / "landing/index_payloads/damaged.json").write_text(
            '{"fetch_id": 7, "run_'
        )
        main([command, lake.root, f"{tmp_path}/landing", "--layout", "lines"])
    assert collect_sorted_tuples(lake.read("quarantine"), "payload") == [
        ('{"fetch_id": 7, "run_',)
    ]
    for name, df in make_responses(2, "hourly").items():
        Feed(spark, f"{tmp_path}/feeds/{name}", name).deliver(df)
    main(["stream", lake.root, f"{tmp_path}/feeds", "series_ingest"])
    main(["refresh", lake.root, "--full"])

    capsys.readouterr()
    main(["answer", lake.root, data_dir])
    assert "111.0" in capsys.readouterr().out
    main(["monitor", lake.root])
    assert ("row_count", 3) in collect_sorted_tuples(
        lake.read("quality_history"), "metric", "metric_value"
    )


def test_queries_on_lake_match_queries_on_input_files(
    spark, lake, awkward_dir, tmp_path
):
    main(["setup", lake.root, "--data", awkward_dir])
    main(["refresh", lake.root])
    for name in (
        "status_distribution",
        "wind_power_curve",
        "daily_peak_load",
        "freshness_check",
    ):
        main(["query", name, lake.root, "--out", str(tmp_path / name)])
        output_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(
            output_df.toArrow(), QUERIES[name](spark, awkward_dir).toArrow()
        )
    assert all(
        GOLD_TABLE in file
        for file in QUERIES["status_distribution"](spark, lake.root).inputFiles()
    )


def test_lists_queries_and_rejects_unknown_names(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    with pytest.raises(SystemExit):
        main(["query", "tomorrows_prices", "data"])


def test_missing_table_exits_with_error_message(lake):
    for command in (["refresh", lake.root], ["query", "load_hourly", lake.root]):
        with pytest.raises(SystemExit, match="_raw"):
            main(command)
