"""Tests for tokenization, minimum-slack bin packing, and round-tripping through packed sequences."""

import random
from base64 import b64encode
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from wattshed.llm import tokens
from wattshed.llm.packing import assemble_sequences, minimum_slack_bins, pack_pieces
from wattshed.llm.tokens import load_tokenizer, tokenize_documents


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_holds_longest_remaining_piece_with_minimum_slack(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.choices(rng.sample(range(3, 31), 6), k=12))
    for pattern, num_bins in list(minimum_slack_bins(remaining, 30)):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert longest in pattern and pattern <= remaining
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_minimum_slack_needs_two_bins_where_greedy_needs_three():
    assert list(minimum_slack_bins({4: 2, 3: 4}, 10)) == [(Counter({4: 1, 3: 2}), 2)]


def test_plan_for_billions_of_pieces_is_compact_with_low_padding():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**11) // (length + 200) + 1 for length in range(1, 4097)
    }
    plan = list(minimum_slack_bins(histogram, 4096))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 3 * 4096
    assert (
        sum(sum(pattern.elements()) * num_bins for pattern, num_bins in plan)
        == total_tokens
    )
    assert sum(num_bins for _, num_bins in plan) < 1.001 * total_tokens / 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(4)
    alphabet = [*"aZ9'sΣİß.😀́̈가 \t\n\x0b\x1c\x85  ", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(i, 7 * i) for i in range(20))]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    tokenizer = load_tokenizer(name)
    packed_df = pack_pieces(
        tokenize_documents(
            make_documents_df(spark, texts), tokenizer, 64, end_id=1, by_word=by_word
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    restored_ids = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored_ids[row.doc_id])
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_chunked_word_encoding_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_STRETCH_CHARS", 3)
    rng = random.Random(7)
    alphabet = [
        *"aZ9'sl_Σİ½.+/語，😀\u0958\u0301\u1100\u1161",
        "'re",
        "<|endoftext|>",
        "\u0316" * 70 + "\u0301",
    ]
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(200)]
    tokenizer = load_tokenizer("word_bpe_49k.json")
    pieces_df = tokenize_documents(
        make_documents_df(spark, texts), tokenizer, 10**6, end_id=1, by_word=True
    ).orderBy("doc_id")
    token_ids = [
        np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in pieces_df.collect()
    ]
    assert token_ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "unit",
    [b64encode(bytes(range(90))).decode(), "没有空格的句子。"],
    ids=["base64", "Chinese"],
)
def test_splits_long_text_without_whitespace_into_bounded_chunks(unit):
    text = unit * (2_000_000 // len(unit))
    split_points = tokens._find_safe_split_points(
        load_tokenizer("word_bpe_49k.json"), text
    )
    assert np.diff([0, *split_points, len(text)]).max() < 40_000


def test_rejects_pieces_with_invalid_length(spark):
    pieces = pa.table(
        {"doc_id": [1, 2, 3, 4], "piece": [0] * 4, "length": [5, 11, 0, None]}
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame(pieces), 10)
