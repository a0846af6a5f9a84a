"""End-to-end CLI tests in which each command reads the previous command's output."""

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpus import split_words
from wattshed.llm.cli import main
from wattshed.llm.documents import read_documents


@pytest.fixture
def command(spark, tmp_path):
    def run_command(name: str, corpus_dir: str, *extra_args: str) -> str:
        output_path = str(tmp_path / name)
        main([name, corpus_dir, output_path, *extra_args], spark)
        return output_path

    return run_command


def rows(corpus_dir: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.mark.parametrize(
    ("learn", "apply"), [("learn-rules", "apply-rules"), ("train-model", "apply-model")]
)
def test_saved_rules_or_model_filter_documents(command, odd_corpus, learn, apply):
    output_rows = rows(command(apply, odd_corpus, command(learn, odd_corpus)))
    assert {row["doc_id"] for row in output_rows} & set(range(80)) == {
        doc_id for doc_id in range(80) if doc_id % 4
    }
    input_rows = rows(odd_corpus)
    assert all(row in input_rows for row in output_rows)


def test_text_cleaning_preserves_rows_and_schema(spark, command, odd_corpus):
    cleaned_dir = command(
        "mask-secrets",
        command("mask-personal", command("line-dedup", odd_corpus)),
        "--mask",
        "<gone>",
    )
    assert (
        read_documents(spark, cleaned_dir).dtypes
        == read_documents(spark, odd_corpus).dtypes
    )
    texts = [
        row["text"]
        for row in rows(cleaned_dir)
        if row["n_chars"] == len(row["text"]) and row["spans"] == "spans"
    ]
    assert len(texts) == len(rows(odd_corpus))
    assert not any(
        brute_force.identifiers(text) or brute_force.secrets(text) for text in texts
    )
    assert [
        "".join(texts).count(marker)
        for marker in ("All Rights Reserved", "[REDACTED]", "<gone>")
    ] == [1, 4, 1]


def test_dedup_mix_shard_and_pack_end_to_end(command, odd_corpus, tmp_path):
    deduped_dir = command("near-dedup", command("dedup", odd_corpus))
    (tmp_path / "weights.csv").write_text("source,weight\nB,1\n,2\n")
    mixed_dir = command(
        "mix", deduped_dir, str(tmp_path / "weights.csv"), "--max-epochs", "1"
    )
    expected = {
        row["text"]
        for row in rows(deduped_dir)
        if row["source"] in ("B", None) and split_words(row["text"])
    }
    assert expected and sorted(row["text"] for row in rows(mixed_dir)) == sorted(
        expected
    )

    shards = pq.read_table(command("shard", mixed_dir, "--shards", "2")).to_pylist()
    assert {row["row"]["text"] for row in shards} == expected and {
        row["shard"] for row in shards
    } == {0, 1}
    sequences = pq.read_table(command("pack", mixed_dir)).to_pylist()
    assert {doc_id for row in sequences for doc_id in row["doc_ids"]} == {
        row["doc_id"] for row in rows(mixed_dir)
    }
    assert all(0 < len(row["ids"]) <= 4 * 4096 for row in sequences)


def test_fails_if_output_already_exists(spark, command, empty_corpus):
    assert rows(command("mask-secrets", empty_corpus)) == []
    with pytest.raises(SystemExit, match="already exists"):
        main(["mask-secrets", empty_corpus, empty_corpus], spark)
