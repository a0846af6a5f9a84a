"""Shared corpus directory fixtures."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_junk_text,
    generate_prose,
    table,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write an edge-case corpus and return its directory.

    Covers nulls in every column, empty and very long texts, ties, duplicate rows and ids, and column name collisions.
    """
    footer = "\n  All Rights Reserved by the Made-Up Publishing House of Nowhere\r"
    # The address, numbers and credentials are synthetic test data.
    sensitive_text = (
        "mail a.b@example.org or +1 (555) 010-9999 at 10.0.0.1, 4111 1111 1111 1111"
    )
    sensitive_text += ", Token: 'abcdef0123456789abcdef01'"
    rows = [
        (i, generate_junk_text(i) if i % 4 == 0 else generate_prose(i))
        for i in range(80)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(200 + i, generate_prose(200 + i) + footer) for i in range(6)]
    rows += [
        (300, generate_prose(1)),
        (301, generate_prose(1).upper()),
        (302, generate_prose(300, 60_000)),
        (303, generate_prose(300, 60_000) + " end"),
    ]
    rows += [
        (None, generate_prose(2)),
        (None, generate_prose(400) + footer),
        (None, None),
        (5, generate_prose(401)),
        (304, sensitive_text),
    ]
    rows += [(-(2**63), generate_prose(402)), (2**63 - 1, generate_prose(402))]
    ids, texts = zip(*rows)
    sources = [("a", "B", "é", None, "", "a")[i % 6] for i in range(len(rows))]
    docs = table(texts, ids, sources)
    docs = pa.concat_tables([docs, docs.slice(9, 2), docs.slice(9, 1)])
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array([name] * len(docs)))
    labels = [(i, int(i % 4 != 0)) for i in range(80)]
    labels += [(None, 0), (101, None), (100, 0), (999, 1), (1, 1)]
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), docs, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), table([]))
