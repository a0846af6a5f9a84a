"""Tests comparing blockwise windows, medians and distinct counts with brute-force results per group."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.awkward import MAX_DECIMAL
from tests.support import make_input_df, collect_sorted_tuples
from wattshed.operators import sequences
from wattshed.operators.distinct import count_distinct_ids, count_distinct_timestamps
from wattshed.operators.median import compute_exact_summary
from wattshed.schemas import GENERATION

# Hour offsets, before and after the Unix epoch, at which each region has a row.
PRESENCE_PATTERNS = {
    "dense": [
        offset for offset in range(-60, 60) if Random(offset + 60).random() < 0.85
    ],
    "sparse": [-50, -17, -16, -8, 0, 7, 8, 55],
    "unbroken": list(range(-16, 40)),
    "single": [3],
}


def time(offset: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(hours=offset)


@pytest.fixture
def series(spark, monkeypatch):
    """Build hourly series and reduce the block size so most runs, gaps and windows span several blocks."""
    monkeypatch.setattr(sequences, "BLOCK_HOURS", 8)
    rows = [
        {"region": region, "timestamp_utc": time(offset), "value_mwh": offset}
        for region, offsets in PRESENCE_PATTERNS.items()
        for offset in offsets
    ]
    return make_input_df(spark, GENERATION.name, rows).select(
        "region", "timestamp_utc", "value_mwh"
    )


@pytest.mark.parametrize("min_hours", [1, 6])
def test_finds_consecutive_runs(series, min_hours):
    runs = [
        (region, [offset for _, offset in run])
        for region, offsets in PRESENCE_PATTERNS.items()
        for _, run in groupby(enumerate(offsets), lambda pair: pair[1] - pair[0])
    ]
    expected = [
        (region, time(run[0]), time(run[-1]), len(run), sum(run))
        for region, run in runs
    ]
    actual_df = sequences.find_consecutive_runs(
        series, ["region"], {"value_mwh": F.sum}, min_hours
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        row for row in expected if row[3] >= min_hours
    )


def test_finds_gaps(series):
    assert collect_sorted_tuples(sequences.find_gaps(series, ["region"])) == sorted(
        (region, time(prev_hour + 1), time(next_hour - 1), next_hour - prev_hour - 1)
        for region, offsets in PRESENCE_PATTERNS.items()
        for prev_hour, next_hour in pairwise(offsets)
        if next_hour > prev_hour + 1
    )


def test_lookback_spans_multiple_blocks(series):
    def build_columns(window):
        return {
            "trailing": sequences.trailing_sum(F.col("value_mwh"), window, 20),
            "previous": sequences.previous("value_mwh", window),
        }

    actual_df = sequences.with_lookback_columns(series, ["region"], 20, build_columns)
    assert collect_sorted_tuples(
        actual_df, "region", "value_mwh", "trailing", "previous"
    ) == sorted(
        (
            region,
            hour,
            sum(n for n in offsets if hour - 20 < n <= hour),
            hour - 1 if hour - 1 in offsets else None,
        )
        for region, offsets in PRESENCE_PATTERNS.items()
        for hour in offsets
    )


def test_exact_median(spark):
    rng = Random(1)
    groups = {
        "one": ["7"],
        "far apart": ["0", MAX_DECIMAL],
        "mostly zero": ["0"] * 50 + ["0.0001"] * 50,
        "close together": [f"1000.{rng.randrange(9999):04d}" for _ in range(101)],
        "spread out": [str(rng.randrange(-100, 10**6)) for _ in range(100)],
    }
    rows = [
        {"region": name, "value_mwh": value}
        for name, values in groups.items()
        for value in values
    ]
    summary_df = compute_exact_summary(
        make_input_df(spark, GENERATION.name, rows), ["region"], "value_mwh"
    )
    assert collect_sorted_tuples(summary_df, "region", "count", "median") == sorted(
        (name, len(values), median(map(Decimal, values)))
        for name, values in groups.items()
    )


def test_distinct_counts(spark):
    rng = Random(1)
    timestamps = [None, *(time(rng.randrange(-800, 800) / 4) for _ in range(600))]
    ids = [None, -(2**63), 2**63 - 1, *(rng.randrange(-200, 200) for _ in range(598))]
    rows = [
        {"timestamp_utc": ts, "record_id": record_id}
        for ts, record_id in zip(timestamps, ids, strict=True)
    ]
    null_row = {"region": "South", "timestamp_utc": None, "record_id": None}
    df = make_input_df(spark, GENERATION.name, [*rows, null_row])

    timestamp_counts_df = count_distinct_timestamps(
        df, ["region"], "times", {"rows": (F.count("*"), F.sum)}
    )
    assert collect_sorted_tuples(timestamp_counts_df) == [
        ("North", len(set(timestamps)) - 1, len(rows)),
        ("South", 0, 1),
    ]
    id_counts_df = count_distinct_ids(df, ["region"], "ids", "record_id")
    assert collect_sorted_tuples(id_counts_df) == [
        ("North", len(set(ids)) - 1),
        ("South", 0),
    ]
