"""Tests for line deduplication: the perfect hash, the line index, and broadcast and sharded lookups."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_sorted_tuples
from wattshed.llm import line_dedup
from wattshed.llm.line_dedup import drop_shared_lines, strip_shared_lines
from wattshed.llm.line_index import build_line_index
from wattshed.llm.perfect_hash import PerfectHash

JOIN_STRATEGIES = pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, -1], ids=["in_place", "at_shards"]
)


@pytest.mark.parametrize("keys", [1, 2, 64, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(keys):
    low = np.random.default_rng(keys).integers(2**64, size=keys, dtype=np.uint64)
    high = low % np.uint64(3)
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(keys))
    assert perfect_hash.bitmap.nbytes * 8 <= 4 * keys + 256
    assert perfect_hash.slots(high + np.uint64(3), low).max() < keys


@JOIN_STRATEGIES
def test_drops_shared_lines_meeting_length_and_frequency_thresholds(
    spark, max_broadcast_bytes
):
    texts = [
        "Shared\nrare!\nshort\nÉÉÉÉ",
        " SHARED\r\nshared\nrare!\nrare!",
        "own\nshared\nshared\nÉÉÉÉ\n",
        "ÉÉÉÉ",
    ]
    docs = make_documents_df(spark, texts)
    cleaned_df = drop_shared_lines(
        docs, build_line_index(docs, min_chars=5), 3, max_broadcast_bytes
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (0, "rare!\nshort\nÉÉÉÉ", 4, 1),
        (1, "rare!\nrare!", 4, 2),
        (2, texts[2], 5, 0),
        (3, "ÉÉÉÉ", 1, 0),
    ]


@JOIN_STRATEGIES
def test_matches_brute_force_with_many_shards_and_hot_key(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 200)
    rng = random.Random(2)
    texts = [
        "\n".join(["in every text", *(f"Line {rng.randrange(500)}" for _ in range(6))])
        for _ in range(300)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, texts[0]),
        (7, texts[7]),
        (7, texts[8]),
    ]
    docs = make_documents_df(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    ).repartition(3)
    index = build_line_index(docs, min_chars=7, shard_lines=50)
    assert index.shard_count > 5

    expected_lines = brute_force.remove_shared_lines(rows, 7, 4)
    expected_df = make_documents_df(
        spark,
        ["\n".join(lines) for lines in expected_lines],
        ids=[doc_id for doc_id, _ in rows],
    )
    cleaned_df = drop_shared_lines(docs, index, 4, max_broadcast_bytes)
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == collect_sorted_tuples(
        expected_df, "doc_id", "text"
    )


@JOIN_STRATEGIES
def test_empty_index_drops_no_lines(spark, max_broadcast_bytes):
    index = build_line_index(make_documents_df(spark, []), min_chars=1)
    assert collect_sorted_tuples(
        drop_shared_lines(
            make_documents_df(spark, ["a\nb"]), index, 2, max_broadcast_bytes
        )
    ) == [(0, "a\nb", 2, 0)]


@JOIN_STRATEGIES
def test_strip_shared_lines_preserves_other_columns(spark, max_broadcast_bytes):
    docs = make_documents_df(spark, ["é\nshared", "shared", None]).withColumnsRenamed(
        {"lang": "lines", "source": "dropped"}
    )
    stripped_df = strip_shared_lines(
        docs, build_line_index(docs, min_chars=2), 2, max_broadcast_bytes
    )
    assert stripped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(stripped_df) == [
        (0, "é", None, "web", 1),
        (1, "shared", "xx", "web", 6),
        (2, "", "xx", "web", 0),
    ]
