"""Tests for raw table setup, merges and deduplication."""

from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    init_lake_from_dir,
    seed_lake,
    make_input_df,
    hour,
    reading,
    run,
    collect_sorted_tuples,
)
from wattshed.operators.staging import GRID_STAGE
from wattshed.plans.bronze import summarize_bronze_tables, set_up_bronze
from wattshed.plans.delivery import AtomicLoad
from wattshed.plans.merge import (
    MergeCounts,
    RepeatedKeyError,
    get_last_load_no,
    merge_staged,
    get_rows_merged_since,
)
from wattshed.plans.upkeep import deduplicate_raw, record_quality
from wattshed.quality.keys import check_key_uniqueness
from wattshed.schemas import GENERATION, LOAD, RAW_TABLES, TEXT_LIMITS
from wattshed.sources.tables import read_table


def merge(lake, rows, **options) -> list[MergeCounts]:
    return merge_staged(
        lake, GRID_STAGE, make_input_df(lake.spark, "grid_stage", rows), **options
    )


def reference_merge(stored: list[dict], staged: list[dict]) -> list[dict]:
    """Upsert staged generation rows one at a time, as a reference implementation."""
    for row in sorted(staged, key=lambda row: (row["run_at"], row["arrival_id"])):
        too_long = any(
            len(row.get(name) or "") > limit for name, limit in TEXT_LIMITS.items()
        )
        if too_long or row["category"] != "Generation":
            continue
        key = [row[name] for name in GENERATION.merge_key]
        matches = [
            existing
            for existing in stored
            if [existing[name] for name in GENERATION.merge_key] == key
        ]
        if None in key or not matches:
            stored.append(row | {"record_id": None})
            matches = stored[-1:]
        for existing in matches:
            existing.update(value_mwh=row["value_mwh"], ingested_at=row["run_at"])
    return stored


@pytest.mark.parametrize(
    "first", ["hour(run_at) < 20", "hour(run_at) >= 20 AND arrival_id % 2 = 0"]
)
def test_merging_two_loads_in_any_order_matches_reference_merge(
    spark, lake, awkward_dir, join_path, first
):
    staged_df = read_table(spark, awkward_dir, "grid_stage")
    before = (
        init_lake_from_dir(lake, awkward_dir)
        .read(GENERATION.name)
        .toArrow()
        .to_pylist()
    )
    existing_ids = {row["record_id"] for row in before}
    for predicate in (first, f"NOT ({first})"):
        merge_staged(lake, GRID_STAGE, staged_df.filter(predicate))

    def count_normalized_rows(rows: list[dict]) -> Counter:
        return Counter(
            (
                row["record_id"] in existing_ids and row["record_id"],
                *map(row.get, GENERATION.columns[1:]),
            )
            for row in rows
        )

    after = lake.read(GENERATION.name).toArrow().to_pylist()
    assert count_normalized_rows(after) == count_normalized_rows(
        reference_merge(before, staged_df.toArrow().to_pylist())
    )
    assert len({row["record_id"] for row in after}) == len(after)


def test_updates_preserve_attributes_and_inserts_use_first_arrival_attributes(lake):
    seed_lake(
        lake,
        grid_generation_raw=[reading(0, 1, "stored"), reading(0, 2, "stored again")],
    )
    counts = merge(
        lake,
        [
            reading(0, None, "staged", run_at=run(1)),
            reading(1, 30, "last", run_at=run(1)),
            reading(0, 10, "staged", run_at=run(0)),
            reading(1, 20, "first", run_at=run(0)),
        ],
    )
    assert counts == [MergeCounts(GENERATION.name, 4, 1, 2), MergeCounts(LOAD.name)]
    assert collect_sorted_tuples(
        lake.read(GENERATION.name), "filter_name", "value_mwh", "ingested_at"
    ) == [
        ("first", 30, run(1)),
        ("stored", None, run(1)),
        ("stored again", None, run(1)),
    ]
    assert get_last_load_no(lake.table(LOAD.name)) == 0


def test_rejected_rows_are_recorded_and_not_merged(lake):
    rows = [
        reading(0, 1, "x" * 101),
        reading(0, 1, category="load"),
        reading(0, 1, category=None),
    ]
    merge(seed_lake(lake), rows)
    assert collect_sorted_tuples(
        lake.refused("grid_stage").read(), "arrival_id", "reason"
    ) == [
        (1, "too_long"),
        (2, "unknown_category"),
        (3, "unknown_category"),
    ]
    assert (
        get_last_load_no(lake.table(GENERATION.name))
        == get_last_load_no(lake.table(LOAD.name))
        == 0
    )


def test_redelivered_load_is_idempotent_but_new_load_is_applied(lake):
    rows = [
        reading(None, 1),
        reading(None, 1),
        reading(0, 1),
        reading(0, 1, region="x" * 21),
    ]
    seed_lake(lake)
    for _ in range(2):
        merge(lake, rows, delivery=AtomicLoad({"feed": 7}))
    first_load_df = lake.read(GENERATION.name)
    assert (first_load_df.count(), lake.refused("grid_stage").read().count()) == (3, 1)

    merge(lake, rows)
    assert (
        collect_sorted_tuples(
            lake.read(GENERATION.name).exceptAll(first_load_df), "timestamp_utc"
        )
        == [(None,)] * 2
    )
    merge(lake, [reading(0, 2, run_at=run(1))])
    last_load_df = get_rows_merged_since(lake.table(GENERATION.name), after_load=2)
    assert collect_sorted_tuples(last_load_df, "timestamp_utc", "value_mwh") == [
        (hour(0), 2)
    ]


def test_strict_merge_rejects_duplicate_keys_within_run(lake):
    with pytest.raises(RepeatedKeyError):
        merge(seed_lake(lake), [reading(0, 1), reading(0, 2)], strict=True)
    assert get_last_load_no(lake.table(GENERATION.name)) == 0
    merge(lake, [reading(0, 1), reading(0, 2, run_at=run(1))], strict=True)
    assert collect_sorted_tuples(lake.read(GENERATION.name), "value_mwh") == [(2,)]


def test_staged_rows_must_match_declared_schema(spark, lake):
    df = make_input_df(spark, "grid_stage", [reading(0, 1)])
    invalid_df = df.withColumn("value_mwh", df.value_mwh.cast("double")).drop("region")
    with pytest.raises(TypeError, match="region.*value_mwh"):
        merge_staged(lake, GRID_STAGE, invalid_df)


def test_setup_measures_length_in_code_points_and_is_idempotent(spark, lake):
    regions = ["🔌" * 20, "North" + " " * 16, "North"]
    df = make_input_df(
        spark, LOAD.name, [reading(0, 1, None, region=region) for region in regions]
    )
    for _ in range(2):
        set_up_bronze(lake, {LOAD.name: df})
    assert lake.exists
    assert collect_sorted_tuples(summarize_bronze_tables(lake, [LOAD.name])) == [
        (LOAD.name, 2, 1, 1, 3)
    ]


def test_deduplication_leaves_unique_keys_and_is_idempotent(
    lake, awkward_dir, join_path
):
    before = collect_sorted_tuples(
        init_lake_from_dir(lake, awkward_dir).read(GENERATION.name)
    )
    assert deduplicate_raw(lake).count() > 0
    assert all(
        check_key_uniqueness(lake.read(t.name), t.merge_key).first().is_unique
        for t in RAW_TABLES
    )
    removed_df = lake.removed(GENERATION.name).read().select(GENERATION.columns)
    assert (
        collect_sorted_tuples(lake.read(GENERATION.name).unionByName(removed_df))
        == before
    )
    assert deduplicate_raw(lake).isEmpty()


def test_deduplication_also_writes_tables_without_duplicates(lake):
    deduplicate_raw(seed_lake(lake, grid_load_raw=[reading(0, 1)]))
    (file,) = lake.read(LOAD.name).inputFiles()
    assert f"{lake.root}/bronze" in file


def test_quality_history_keeps_one_measurement_per_timestamp(lake):
    morning = datetime(2024, 7, 1, 6)
    noon = datetime(2024, 7, 1, 12)
    record_quality(seed_lake(lake), morning)
    merge(lake, [reading(0, None), reading(1, 1)])
    for measured_at in (morning, noon):
        assert record_quality(lake, measured_at).count() == 6
    history_df = lake.read("quality_history").filter(
        f"table_name = '{GENERATION.name}'"
    )
    assert collect_sorted_tuples(
        history_df, "measured_at", "metric", "metric_value"
    ) == [
        (morning, "null_count", 0),
        (morning, "row_count", 0),
        (noon, "null_count", 1),
        (noon, "row_count", 2),
    ]
