"""Tests for the bitmap key prefilter and for writing unaffected rows without sorting."""

import pytest

from tests.support import make_input_df, reading, collect_sorted_tuples
from wattshed.functions import nearby
from wattshed.schemas import GENERATION
from wattshed.session import unsorted_writes


@pytest.mark.parametrize("words", [1, 2**20], ids=["crowded", "roomy"])
def test_prefilter_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(nearby, "_WORDS", words)
    hour_offsets = [None, -500_000.5, 0, 0, 0.25, *range(50, 5000, 50)]
    df = make_input_df(
        spark,
        GENERATION.name,
        [
            reading(hour_offset, 1, filter_id=n)
            for n in (None, 1, 2)
            for hour_offset in hour_offsets
        ],
    )
    key_rows = [
        reading(hour_offset, 1, filter_id=n)
        for n in (None, 1)
        for hour_offset in (None, -500_000.5, 0, 4950)
    ]
    keys_df = make_input_df(spark, GENERATION.name, key_rows).select(
        GENERATION.merge_key
    )

    candidates_df, remaining_df = nearby.split_by_prefilter(df, keys_df)
    assert collect_sorted_tuples(
        candidates_df.unionByName(remaining_df)
    ) == collect_sorted_tuples(df)
    assert not set(collect_sorted_tuples(remaining_df, *keys_df.columns)) & set(
        collect_sorted_tuples(keys_df.filter("timestamp_utc IS NOT NULL"))
    )
    assert candidates_df.count() < df.count() / 4


def test_nested_unsorted_writes_restore_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert int(session.conf.get(config_key)) > 0
    assert session.conf.get(config_key) == "0"

    session.conf.set(config_key, "3")
    with unsorted_writes(session):
        assert session.conf.get(config_key) == "3"
    assert session.conf.get(config_key) == "3"


def test_candidate_count_scales_linearly_when_keys_saturate_bitmap(spark, monkeypatch):
    monkeypatch.setattr(nearby, "_WORDS", 256)
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 6 HOUR * (id % 1000) AS timestamp_utc"
    for num_series in (20, 200):
        df = spark.range(num_series * 1000).selectExpr(
            "id div 1000 AS filter_id", timestamp_expr
        )
        keys_df = df.filter("timestamp_utc < TIMESTAMP_NTZ '2024-01-08 00:00:00'")
        assert (
            keys_df.count()
            <= nearby.prefilter_by_keys(df, keys_df).count()
            < 2 * keys_df.count()
        )
