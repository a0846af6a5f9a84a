"""Tests for the physical plan properties that determine scalability on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, seed_lake, make_input_df, reading, settings
from wattshed import session
from wattshed.catalog import QUERIES
from wattshed.functions.skew import hot_keys, salted_join, salted_lookup_join
from wattshed.operators import upsert
from wattshed.operators.staging import ARRIVAL_ORDER, GRID_STAGE
from wattshed.plans.bronze import set_up_bronze
from wattshed.plans.merge import merge_into
from wattshed.plans.refresh import refresh_silver
from wattshed.quality.keys import find_superseded_rows
from wattshed.schemas import GENERATION
from wattshed.semantic import requests
from wattshed.sources import chunks
from wattshed.sources.tables import read_table

# Simulate a cluster workload, where no input table is small enough to be broadcast.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_physical_plan


def test_gold_shuffles_each_source_once_after_partial_aggregation(
    spark, plan, awkward_dir
):
    plan_text = plan(QUERIES["gold_hourly"](spark, awkward_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(region.*\n(.*)", plan_text)
    assert len(shuffle_inputs) == 3
    assert all(
        "HashAggregate" in node and "partial_" in node for node in shuffle_inputs
    )
    assert "ingested_at" not in plan_text and "Python" not in plan_text


def test_weekly_report_pushes_down_time_filter(spark, plan, awkward_dir):
    plan_text = plan(QUERIES["renewable_last_week"](spark, awkward_dir))
    assert "GreaterThanOrEqual(timestamp_utc,2026-03-02T00:00)" in plan_text
    assert "Braunkohle" not in plan_text


def test_semantic_requests_scan_generation_once_and_use_equi_joins(
    spark, plan, awkward_dir
):
    plan_text = plan(QUERIES["semantic_view_requests"](spark, awkward_dir))
    assert plan_text.count("grid_generation_raw.parquet") == 1
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text


def test_valid_responses_are_parsed_once_after_all_shuffles(spark, plan, awkward_dir):
    plan_text = plan(QUERIES["series_points"](spark, awkward_dir))
    parse_nodes = [node for node in plan_text.splitlines() if "from_json" in node]
    assert len(parse_nodes) == 1
    assert plan_text.index(parse_nodes[0]) < plan_text.index("Exchange")


@pytest.mark.parametrize("name", ["rolling_renewable_share", "load_gap_fill"])
def test_hourly_windows_are_partitioned_by_time_block(spark, plan, awkward_dir, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?) ASC", plan(QUERIES[name](spark, awkward_dir))
    )
    assert windows and all("_block" in partitioning for partitioning in windows)


def test_ramp_ranking_uses_partial_window_group_limit(spark, plan, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(QUERIES["residual_load_ramps"](spark, awkward_dir)),
    )


def test_small_cached_dataframe_is_coalesced_to_one_partition(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        with session.cached(spark.range(100).selectExpr("id % 50").distinct()) as df:
            assert df.select(F.spark_partition_id()).distinct().count() == 1


def test_repeated_merges_skip_unaffected_months_and_add_no_read_overhead(
    spark, plan, lake
):
    set_up_bronze(
        lake,
        {
            GENERATION.name: make_input_df(
                spark, GENERATION.name, [reading(0, 1), reading(800, 1)]
            )
        },
    )
    february_files = lake.read(GENERATION.name, [202402]).inputFiles()
    for hour_offset in range(8):
        merge_into(
            lake,
            GENERATION,
            GRID_STAGE,
            make_input_df(spark, "grid_stage", [reading(hour_offset, 2)]),
        )

    df = lake.read(GENERATION.name)
    assert lake.read(GENERATION.name, [202402]).inputFiles() == february_files
    assert (df.count(), len(df.inputFiles())) == (9, 2)
    assert not re.search("Exchange|Join|Window|Union", plan(df))


def test_setup_and_silver_write_one_file_per_month_regardless_of_input_partitions(
    spark, lake, tmp_path
):
    df = make_input_df(
        spark,
        GENERATION.name,
        [reading(hour_offset, 1) for hour_offset in range(0, 2000, 10)],
    ).repartition(6)
    set_up_bronze(lake, {GENERATION.name: df})
    assert len(lake.read(GENERATION.name).inputFiles()) == 3

    df.write.parquet(str(tmp_path / "unsorted"))
    seed_lake(lake).table(GENERATION.name).adopt(str(tmp_path / "unsorted"), df.schema)
    refresh_silver(lake)
    assert len(lake.read("generation_clean").inputFiles()) == 3


def test_source_reconciliation_filters_to_delivered_data_before_aggregating(
    spark, plan, awkward_dir
):
    plan_text = plan(QUERIES["source_reconciliation"](spark, awkward_dir))
    assert (
        plan_text.index("partial_count(value_mwh")
        < plan_text.index("LeftSemi")
        < plan_text.index("grid_generation_raw.parquet")
    )
    assert "LessThan(timestamp_utc,2026-04-01T00:00)" in plan_text


def test_find_superseded_rows_uses_one_aggregate_and_one_join(spark, plan, awkward_dir):
    plan_text = plan(
        find_superseded_rows(
            read_table(spark, awkward_dir, GENERATION.name), GENERATION
        )
    )
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Join"),
        plan_text.count("partial_max"),
    ) == (2, 1, 1)


def test_semantic_requests_filter_regions_at_scan_and_support_salting(
    spark, plan, awkward_dir, monkeypatch
):
    unsalted_df = QUERIES["semantic_view_requests"](spark, awkward_dir)
    scans = [
        node
        for node in plan(unsalted_df).splitlines()
        if re.search(r"FileScan.*grid_\w+_raw", node)
    ]
    assert len(scans) == 2 and all("hash(region" in node for node in scans)

    monkeypatch.setattr(requests, "_HOT_LOOKUPS", 60)
    salted_df = QUERIES["semantic_view_requests"](spark, awkward_dir)
    assert "join_salt" in plan(salted_df)
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())


def test_questions_are_not_broadcast_regardless_of_file_size(spark, plan, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plan_text = plan(QUERIES["natural_language_questions"](spark, awkward_dir))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan_text)) == {"location_name"}


def test_matched_response_payloads_are_shuffled_once(spark, plan, awkward_dir):
    series_df = read_table(spark, awkward_dir, "series_payloads")
    plan_text = plan(
        chunks.match_series_replies(series_df.select(*chunks.CHUNK_REQUEST), series_df)
    )
    assert plan_text.count("Exchange") == 2


def test_deduplicated_load_is_partitioned_by_merge_key_only(spark, plan, awkward_dir):
    deduplicated_df = upsert.deduplicate_arrivals(
        read_table(spark, awkward_dir, "grid_stage"), GENERATION, ARRIVAL_ORDER
    )
    assert (
        plan(deduplicated_df.groupBy(GENERATION.merge_key).sum("arrivals")).count(
            "Exchange"
        )
        == 1
    )


def make_skewed_readings(spark, num_rows: int) -> DataFrame:
    """Generate grid readings in which a third of the rows share one merge key."""
    timestamp_columns = "timestamp_utc", "run_at", "ingested_at"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        *(f"id AS {name}" for name in ("record_id", "arrival_id", "value_mwh")),
        *(f"'text' AS {name}" for name in GENERATION.attributes),
        "IF(id % 3 = 0, 0, id) AS filter_id",
        *(
            f"make_timestamp_ntz(2024, 1, 1, id % 3, 0, 0) AS {name}"
            for name in timestamp_columns
        ),
    )


@pytest.mark.parametrize("join", ["merge", "salted", "spread"])
def test_skewed_key_is_split_across_partitions(spark, join):
    stored_df = make_skewed_readings(spark, 90_000)
    merge_key = GENERATION.merge_key
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, NO_BROADCAST | shuffle_conf):
        updates_df = upsert.deduplicate_arrivals(
            make_skewed_readings(spark, 3000), GENERATION, ARRIVAL_ORDER
        )
        skewed_keys = hot_keys(stored_df, merge_key, min_rows=10_000)
        joined_df = {
            "merge": upsert.merge_rows(
                stored_df, updates_df, GENERATION, 1, 90_000, skewed_keys
            ).filter("load_no = 1"),
            "salted": salted_join(
                stored_df,
                updates_df.select(merge_key),
                merge_key,
                skewed_keys,
                "record_id",
            ),
            "spread": salted_lookup_join(
                stored_df, updates_df.select(merge_key), merge_key, "record_id"
            ),
        }[join]
        partition_ids = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .toArrow()["task"]
            .to_pylist()
        )
    assert (len(skewed_keys), len(partition_ids)) == (1, 32_000)
    assert max(Counter(partition_ids).values()) < (5000 if join == "spread" else 2000)


def test_scratch_path_requires_shared_directory_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {session.CHECKPOINT_SETTING: "hdfs:///scratch/"}
    )
    assert session.new_scratch_path(configured_session, "lake").startswith(
        "hdfs:///scratch/lake-"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.new_scratch_path(make_cluster_session({}), "lake")
