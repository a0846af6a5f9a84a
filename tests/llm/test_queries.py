"""Compare each corpus query with a brute-force reference on realistic, edge-case and empty tables."""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpus import lower, split_words
from tests.support import assert_same_rows
from wattshed import duckdb_sql
from wattshed.llm import queries
from wattshed.llm.tokens import load_tokenizer

DATA_DIR_FIXTURES = ("sample_dir", "odd_corpus", "empty_corpus")

Rows = list[dict]


def count_by_columns(rows: Rows, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def group_rows(rows: Rows, column: str) -> dict[object, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def non_null_ids(ids: Iterable[int | None]) -> list[int]:
    return [doc_id for doc_id in ids if doc_id is not None]


def exact_dedup(result: Rows, docs: Rows) -> None:
    expected = Counter()
    for text, group in group_rows(
        [doc | {"text": lower(doc["text"])} for doc in docs], "text"
    ).items():
        ids = [doc["doc_id"] for doc in group]
        keep_id = max(non_null_ids(ids), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, brute_force.sha256(text))
            for doc_id in ids
        )
    assert (
        count_by_columns(
            result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


def quality_classifier(result: Rows, docs: Rows) -> None:
    assert count_by_columns(result, "doc_id") == count_by_columns(docs, "doc_id")
    labels = {
        doc["doc_id"]: doc["quality"]
        for doc in docs
        if doc["quality"] is not None and doc["text"]
    }
    for row in result:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["doc_id"] is None or row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        )
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in result
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def line_dedup(result: Rows, docs: Rows) -> None:
    retained_lines = brute_force.remove_shared_lines(
        [(doc["doc_id"], doc["text"]) for doc in docs], 40, 5
    )
    line_counts = [(doc["text"] or "").count("\n") + 1 for doc in docs]
    assert count_by_columns(
        result, "doc_id", "n_lines", "n_dropped", "kept_sha256"
    ) == Counter(
        (doc["doc_id"], count, count - len(lines), brute_force.sha256("\n".join(lines)))
        for doc, count, lines in zip(docs, line_counts, retained_lines)
    )


def simhash_near_dedup(result: Rows, docs: Rows) -> None:
    fingerprints = [brute_force.simhash(doc["text"]) for doc in docs]
    roots = brute_force.connected_components(
        fingerprints, brute_force.find_hamming_pairs(fingerprints, 2)
    )
    docs_with_roots = [
        doc | {"root": roots[fingerprint], "hex": f"{fingerprint:016x}"}
        for doc, fingerprint in zip(docs, fingerprints)
    ]
    assert count_by_columns(result, "doc_id", "fingerprint", "component_id") == Counter(
        (
            doc["doc_id"],
            doc["hex"],
            min(non_null_ids(member["doc_id"] for member in group), default=None),
        )
        for group in group_rows(docs_with_roots, "root").values()
        for doc in group
    )


def source_mixing(result: Rows, docs: Rows) -> None:
    docs_with_sizes = [doc | {"size": len(split_words(doc["text"]))} for doc in docs]
    assert count_by_columns(result, "doc_id", "source", "size") == count_by_columns(
        docs_with_sizes, "doc_id", "source", "size"
    )
    source_sizes = {
        source: sum(doc["size"] for doc in group)
        for source, group in group_rows(docs_with_sizes, "source").items()
    }
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = brute_force.compute_targets(source_sizes, weights, 1.5, 2)
    for source, rows in group_rows(result, "source").items():
        assert abs(sum(row["taken"] for row in rows) - targets[source]) <= 0.5
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(targets[source]),
            )
            assert 0 <= row["taken"] <= 2 * row["size"]


def assert_spans_match(result: Rows, docs: Rows, scan, kinds: tuple[str, ...]) -> None:
    expected, spans_by_digest = Counter(), {}
    for doc in docs:
        spans = scan(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        spans_by_digest[digest := brute_force.sha256(serialized_spans)] = (
            serialized_spans
        )
        expected[
            doc["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            digest,
        ] += 1
    assert (
        count_by_columns(
            result, "doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256"
        )
        == expected
    )
    for row in result:
        assert (
            ",".join(s for s in row["spans"].split(",") if s.startswith(kinds))
            == spans_by_digest[row["base_sha256"]]
        )
    assert (
        sum(row["spans"] != spans_by_digest[row["base_sha256"]] for row in result)
        <= len(result) / 100
    )


def personal_data(result: Rows, docs: Rows) -> None:
    assert_spans_match(
        result, docs, brute_force.identifiers, ("email", "ip", "card", "phone")
    )


def secrets(result: Rows, docs: Rows) -> None:
    assert_spans_match(result, docs, brute_force.secrets, ("assign", "access", "hex"))


def quality_rules(result: Rows, docs: Rows) -> None:
    columns = "doc_id", *brute_force.statistics("")
    assert count_by_columns(result, *columns) == count_by_columns(
        [doc | brute_force.statistics(doc["text"]) for doc in docs], *columns
    )
    for row in result:
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert row["kept"] == (row["rejected_by"] is None) and not (
            row["kept"] and row["base_failed"]
        )
    labels = {
        doc["doc_id"]: doc["quality"] for doc in docs if doc["quality"] is not None
    }
    evaluated_rows = [
        row for row in result if not row["base_failed"] and row["doc_id"] in labels
    ]
    is_correct = [row["kept"] == labels[row["doc_id"]] for row in evaluated_rows]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def sharding(result: Rows, docs: Rows) -> None:
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    assert count_by_columns(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    )
    mean_shard_size = sum(row["size"] for row in result) / 16
    tolerance = max([0.05 * mean_shard_size, *(row["size"] for row in result)])
    shards = group_rows(result, "shard")
    assert shards.keys() <= set(range(16))
    for rows in (shards[shard_id] for shard_id in range(16)):
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
        assert abs(sum(row["size"] for row in rows) - mean_shard_size) <= tolerance


def best_fit_packing(result: Rows, docs: Rows) -> None:
    tokenizer = load_tokenizer("word_bpe_49k.json")
    expected = Counter()
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected[
                doc["doc_id"], piece, start, len(chunk), zlib.crc32(chunk.tobytes())
            ] += 1
    assert (
        count_by_columns(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequences = group_rows(result, "sequence_id")
    for rows in sequences.values():
        offsets, lengths = zip(*sorted((row["offset"], row["length"]) for row in rows))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert len(sequences) <= 1.005 * -(-sum(row["length"] for row in result) // 4096)


CHECKS = {
    check.__name__: check
    for check in (
        exact_dedup,
        quality_classifier,
        line_dedup,
        simhash_near_dedup,
        source_mixing,
        personal_data,
        quality_rules,
        sharding,
        best_fit_packing,
        secrets,
    )
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(name: str, data_dir: str):
        return getattr(queries, name)(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_brute_force(request, results, name, folder):
    data_dir = request.getfixturevalue(folder)
    docs, labels = (
        pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in ("documents", "labels")
    )
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in labels
        if label["doc_id"] is not None
    }
    labelled_docs = [
        doc | {"quality": quality_by_id.get(doc["doc_id"])} for doc in docs
    ]
    CHECKS[name](results[name, folder].result().to_pylist(), labelled_docs)


@pytest.mark.parametrize("name", ["exact_dedup", "line_dedup"])
@pytest.mark.parametrize("folder", ["sample_dir", "empty_corpus"])
def test_query_matches_reference_sql(request, results, name, folder):
    connection = duckdb.connect()
    connection.read_parquet(
        f"{request.getfixturevalue(folder)}/documents.parquet"
    ).create_view("documents")
    assert_same_rows(
        results[name, folder].result(),
        connection.sql(duckdb_sql.load_statement(name)).to_arrow_table(),
    )
