"""Tests for shard balancing under data skew and the Parquet write/read round trip."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import settings, collect_sorted_tuples
from wattshed.llm.sharding import ShardingConfig, assign_shards, write_shards


def test_skewed_group_is_split_and_small_groups_stay_colocated(spark):
    texts = [
        generate_prose(0, 12) if i % 3 == 0 else generate_prose(i // 6 + 1, 12)
        for i in range(3000)
    ]
    rows = assign_shards(make_documents_df(spark, texts), ShardingConfig(8)).collect()

    shard_sizes, shards_by_text = Counter(), {}
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_text.setdefault(row.row.text, set()).add(row.shard)
    assert all(
        abs(8 * shard_sizes[shard] / shard_sizes.total() - 1) <= 0.05
        for shard in range(8)
    )
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} == {
        generate_prose(0, 12)
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [None] * 500 + [generate_prose(i) for i in range(200)]
    )
    config = ShardingConfig(3, tasks=20, min_task_rows=10)
    sharded_dfs = [
        assign_shards(docs.repartition(num_partitions), config)
        for num_partitions in (1, 4)
    ]
    assignments = [
        collect_sorted_tuples(df, "shard", "slot", "row.doc_id") for df in sharded_dfs
    ]
    assert assignments[0] == assignments[1]
    counts = Counter(shard for shard, _, _ in assignments[0])
    assert [assignment[:2] for assignment in assignments[0]] == [
        (shard, slot) for shard in range(3) for slot in range(counts[shard])
    ]


def test_write_shards_preserves_all_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *[generate_prose(1)] * 30]
    docs = make_documents_df(spark, texts, ids=[None, *range(8), *[9] * 30]).withColumn(
        "shard", F.lit("mine")
    )
    write_shards(docs, str(tmp_path / "shards"), ShardingConfig(4))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "row.*"
    ) == collect_sorted_tuples(docs)


def test_contiguous_task_ranges_produce_few_files_per_shard_in_slot_order(
    spark, tmp_path
):
    docs = make_documents_df(
        spark, [generate_prose(0 if i % 3 == 0 else i, 12) for i in range(3000)]
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"},
    ):
        write_shards(docs, str(tmp_path / "shards"), ShardingConfig(4))

    files_by_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(files_by_shard) == 4 and 12 <= sum(map(len, files_by_shard)) < 12 + 4
    for shard_files in files_by_shard:
        slots = [
            slot
            for file in shard_files
            for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
