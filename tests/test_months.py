"""Tests for filtering historical data by month and by merge key."""

from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.support import make_input_df, reading, collect_sorted_tuples
from wattshed.functions import months
from wattshed.functions.months import NULL_MONTH
from wattshed.schemas import GENERATION

MERGE_KEY = GENERATION.merge_key


@pytest.mark.parametrize(
    "chosen",
    [
        [],
        [NULL_MONTH],
        [202312, 202401, 202403],
        [NULL_MONTH, *range(196912, 202500, 100)],
    ],
    ids=["none", "untimed", "ranges", "scattered"],
)
def test_in_months_returns_only_rows_in_selected_months(spark, chosen):
    month_starts = [
        datetime(year, month, 1) for year in (1970, 2024) for month in (1, 2, 3, 4)
    ]
    timestamps = [
        None,
        *month_starts,
        *(start - timedelta(microseconds=1) for start in month_starts),
    ]
    df = make_input_df(
        spark, GENERATION.name, [{"timestamp_utc": ts} for ts in timestamps]
    )
    assert {row.timestamp_utc for row in months.in_months(df, chosen).collect()} == {
        ts
        for ts in timestamps
        if (ts.year * 100 + ts.month if ts else NULL_MONTH) in chosen
    }


def test_filter_by_keys_returns_matching_rows_for_each_join_strategy(spark, join_path):
    stored_hours = [0, 0, 1, 800, 801, 802, 803, 2000, None]
    history_df = make_input_df(
        spark,
        GENERATION.name,
        [reading(hour_offset, 1) for hour_offset in stored_hours],
    )
    keys_df = make_input_df(
        spark,
        "grid_stage",
        [reading(hour_offset, 1) for hour_offset in (0, 800, 801, 802, 900, None)],
    ).select(MERGE_KEY)
    matched_df = months.filter_by_keys(partial(months.in_months, history_df), keys_df)
    assert collect_sorted_tuples(matched_df, "record_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]
