"""Tests for parsing response bodies into typed rows. The malformed payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import epoch_ms, make_input_df, hour, run, collect_sorted_tuples
from wattshed.sources import chunks, landing, points
from wattshed.sources.replies import REPLY_FORMATS, parse_replies

START = epoch_ms(hour(0))

VALIDATION_CASES = {
    "index_payloads": {
        '{"timestamps":[3,9,5]}': None,
        '{\n  "timestamps": null,\n  "note": "x"\n}\n': None,
        "{}": None,
        None: "empty_body",
        "": "empty_body",
        " ": "not_json",
        "null": "not_json",
        '[{"timestamps":[1]}]': "not_json",
        '{"timestamps":[1]} trailing': "not_json",
        '{"timestamps":[1]},{"timestamps":[2]}': "not_json",
        '{"timestamps":[1]}]}': "not_json",
        "{'timestamps':[1]}": "not_json",
        '{"timestamps":[1,': "not_json",
        '{"timestamps":[1,null]}': "wrong_shape",
        '{"timestamps":[1.5]}': "wrong_shape",
        '{"timestamps":["1"]}': "wrong_shape",
        '{"timestamps":[9223372036854775808]}': "wrong_shape",
        '{"timestamps":1}': "wrong_shape",
    },
    "series_payloads": {
        '{"series":[[0,null],[253402300799999,99999999999999.9999]]}': None,
        '{"series":[[0,1]],"meta":{"tags":["late"]}}': None,
        '{"series":[[0,NaN]]}': "not_json",
        '{"series":[[0,"12"]]}': "wrong_shape",
        '{"series":[["0",12]]}': "wrong_shape",
        '{"series":[[0,"NaN"]]}': "wrong_shape",
        '{"series":[[0,99999999999999.99995]]}': "wrong_shape",
        '{"series":[[0,1e30]]}': "wrong_shape",
        '{"series":[[253402300800000,1]]}': "wrong_shape",
        '{"series":[[-1,null]]}': "wrong_shape",
        '{"series":[[0,1],[3600000]]}': "wrong_shape",
        '{"series":[[0,1],[]]}': "wrong_shape",
        '{"series":[[0,1],null]}': "wrong_shape",
        '{"series":[0,1]}': "wrong_shape",
    },
    "weather_payloads": {
        '{"hourly":{"time":[]}}': None,
        '{"hourly":{"time":["x",5,null],"cloud_cover":null,"precipitation":[null,1]}}': None,
        '{"hourly":{"time":[],"cloud_cover":["50"]}}': "wrong_shape",
        '{"hourly":{"time":[],"cloud_cover":["Infinity"]}}': "wrong_shape",
        '{"hourly":{"time":[],"cloud_cover":50}}': "wrong_shape",
        '{"hourly":{"temperature_2m":[1]}}': "wrong_shape",
        '{"error":true}': "wrong_shape",
        "<html>Bad gateway</html>": "not_json",
    },
}


def parse_payloads(spark, table_name, rows):
    return parse_replies(
        make_input_df(spark, table_name, rows), REPLY_FORMATS[table_name]
    )


def index(*listed, **columns):
    return {"payload": json.dumps({"timestamps": listed}), **columns}


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_validation_assigns_expected_rejection_reasons(spark, name):
    parsed_df = parse_payloads(
        spark, name, [{"payload": body} for body in VALIDATION_CASES[name]]
    )
    reasons = [
        reason for _, reason in collect_sorted_tuples(parsed_df, "fetch_id", "reason")
    ]
    assert (
        dict(zip(VALIDATION_CASES[name], reasons, strict=True))
        == VALIDATION_CASES[name]
    )


def test_checks_http_status_first_and_retains_only_rejected_payloads(spark):
    rows = [index(1, http_status=None), {"http_status": 503, "payload": ""}, index(1)]
    assert collect_sorted_tuples(
        parse_payloads(spark, "index_payloads", rows), "fetch_id", "reason", "payload"
    ) == [
        (1, "no_reply", rows[0]["payload"]),
        (2, "http_error", ""),
        (3, None, None),
    ]


def test_truncates_timestamps_to_seconds_and_rounds_values_half_away_from_zero(spark):
    body = f'{{"series":[[{START + 999},1.00005],[{START},null],[{START + 7_200_500},-25e-5]]}}'
    points_df = points.explode_series_points(
        parse_payloads(spark, "series_payloads", [{"payload": body}])
    )
    assert collect_sorted_tuples(
        points_df, "point_index", "timestamp_utc", "value_mwh"
    ) == [
        (0, hour(0), Decimal("1.0001")),
        (2, hour(2), Decimal("-0.0003")),
    ]


def test_hourly_run_selects_last_chunk_of_latest_valid_index(spark):
    indexes = [
        index(3, 9, 5, filter_id=1),
        index(7, filter_id=1, http_status=500),
        index(4, filter_id=2),
        index(filter_id=2),
        index(4, 0, filter_id=3),
        index(4, filter_id=404),
    ]
    filters_df = make_input_df(
        spark, "filter_ref", [{"filter_id": filter_id} for filter_id in (1, 2, 3)]
    )
    chunks_df = chunks.select_required_chunks(
        parse_payloads(spark, "index_payloads", indexes), filters_df
    )
    assert collect_sorted_tuples(
        chunks_df, "filter_id", "index_fetch_id", "chunk_ms"
    ) == [(1, 1, 5)]


def test_backfill_selects_distinct_chunks_at_or_after_cutoff(spark):
    indexes_df = parse_payloads(
        spark,
        "index_payloads",
        [index(START + 1, START - 1, START, START + 1, job_kind="backfill")],
    )
    chunks_df = chunks.select_required_chunks(
        indexes_df, make_input_df(spark, "filter_ref", [{}]), cutoff=hour(0)
    )
    assert collect_sorted_tuples(chunks_df, "chunk_ms") == [(START,), (START + 1,)]


def test_weather_arrays_are_zipped_by_position(spark):
    timestamps = ["2025-03-30T02:00", "2025-02-30T00:00", "2025-03-30T03:00:00"]
    hourly_arrays = {
        "time": timestamps,
        "temperature_2m": [1.5],
        "cloud_cover": [10, None, 30, 40],
    }
    response = {"payload": json.dumps({"latitude": 50, "hourly": hourly_arrays})}
    points_df = points.forecast_points(
        parse_payloads(
            spark,
            "weather_payloads",
            [response, response | {"location_name": "harbour"}],
        ),
        make_input_df(spark, "weather_locations", [{}]),
    )
    columns = (
        "point_index",
        "timestamp_utc",
        "latitude",
        "temperature_2m",
        "cloud_cover",
    )
    assert collect_sorted_tuples(points_df, *columns, "precipitation") == [
        (0, datetime(2025, 3, 30, 2), 54.0, 1.5, 10.0, None),
        (1, None, 54.0, None, None, None),
        (2, None, 54.0, None, 30.0, None),
    ]


def test_landing_round_trips_responses_and_reads_truncated_line_as_invalid(
    spark, tmp_path
):
    bodies = ['{\r\n "series": []\n}', "", None, 'quote " and \\ and Süd']
    overrides = {"run_at": datetime(2025, 3, 30, 2, 30, 0, 1)}
    responses_df = make_input_df(
        spark, "series_payloads", [{"payload": body} | overrides for body in bodies]
    )
    landing.land_replies(responses_df, str(tmp_path))
    (tmp_path / "torn.json").write_text('{"fetch_id":9,"payl')

    landed_df = landing.read_landed_replies(spark, str(tmp_path), "series_payloads")
    assert collect_sorted_tuples(
        landed_df.filter("http_status = 200")
    ) == collect_sorted_tuples(responses_df)
    assert collect_sorted_tuples(
        landed_df.filter("http_status IS NULL"), "payload"
    ) == [('{"fetch_id":9,"payl',)]


def test_read_mirror_derives_request_metadata_from_file_paths(spark, tmp_path):
    files = {
        "grid/410/DE/index_hour.json": "index",
        f"grid/410/DE/410_DE_hour_{START}.json": "series",
        "weather/Bad Tölz.json": "weather",
    }
    for relative_path, body in files.items():
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text(body)

    responses = landing.read_mirror(
        spark, str(tmp_path), run(0), "hourly", REPLY_FORMATS
    )
    assert collect_sorted_tuples(
        responses["index_payloads"], "filter_id", "region", "payload"
    ) == [(410, "DE", "index")]
    assert collect_sorted_tuples(
        responses["series_payloads"], "chunk_ms", "payload"
    ) == [(START, "series")]
    assert collect_sorted_tuples(
        responses["weather_payloads"], "run_at", "location_name"
    ) == [(run(0), "Bad Tölz")]


@pytest.mark.parametrize(
    ("name", "body"),
    [
        ("index_payloads", '{"timestamps":[1]}'),
        ("series_payloads", '{"series":[[0,1]]}'),
        ("weather_payloads", '{"hourly":{"time":[]}}'),
    ],
)
def test_rejects_trailing_text_that_closes_json_envelope(spark, name, body):
    suffixes = [
        '],"x":[',
        '],"x":[1',
        '],"closed":true} junk',
        '],"found":[' + body,
        ",{}]} junk",
        ',{"a":[1',
        ",1",
    ]
    responses_df = make_input_df(
        spark, name, [{"payload": body + suffix} for suffix in ("", *suffixes)]
    )
    reasons = collect_sorted_tuples(
        parse_replies(responses_df, REPLY_FORMATS[name]), "fetch_id", "reason"
    )
    assert [reason for _, reason in reasons] == [None] + ["not_json"] * len(suffixes)
