"""Tests for PII seed detection against reference regexes, bootstrapping and masking. All identifiers are synthetic."""

import random
import time

import pytest

from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents_df
from wattshed.llm.identifiers import (
    find_candidates,
    extract_context_patterns,
    find_known_identifiers,
)
from wattshed.llm.personal_data import BootstrapConfig, find_personal_data
from wattshed.llm.spans import mask_spans


def find_learned_identifiers(
    spark, texts, config=BootstrapConfig()
) -> set[tuple[str, str]]:
    spans_by_id = collect_by_id(
        find_personal_data(make_documents_df(spark, texts), config), "spans"
    )
    return {
        (texts[doc_id][span.start : span.end], span.resembles)
        for doc_id, spans in spans_by_id.items()
        for span in spans
        if span.kind == "learned"
    }


def test_seed_identifiers_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"ab_@@..-- +(é",
        "1.",
        "25",
        "256.",
        "007",
        "4111 1111 1111 1111",
        "+49 30",
        "123456",
        "x@y.z",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_known_identifiers(text) == brute_force.identifiers(text), text


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1", "a@", "@a.a", "1 ", "(1", "a1\n", "0" * 5000 + "."]
)
def test_scans_repetitive_input_in_linear_time(unit):
    text = unit * (300_000 // len(unit))
    start_time = time.process_time()
    list(find_candidates(text, find_known_identifiers(text)))
    assert time.process_time() - start_time < 5


def test_context_patterns_stay_within_line_and_mask_numbers():
    assert extract_context_patterns("x\nRoom 12, Tel: 555 today.\ny", 16, 19) == [
        ", tel : _",
        "_ today .",
        "tel : _",
    ]


def test_learned_identifiers_seed_new_patterns_in_later_rounds(spark):
    local_numbers = [f"030 555 01{i:02d}" for i in range(8)]
    texts = [f"Please call me on +49 30 555 02{i:02d}" for i in range(60)]
    texts += [f"Or call me on {number}" for number in local_numbers] + [
        f"Hotline {number}" for number in local_numbers
    ]
    texts += [
        "Hotline (089) 555-0999",
        "It was (089) 555-0999 all along",
        "Invoice 20240117",
        "call me on Monday",
    ]
    first_round = {(number, "phone") for number in local_numbers}
    overrides = {"min_confidence": 0.6}
    assert (
        find_learned_identifiers(spark, texts, BootstrapConfig(rounds=1, **overrides))
        == first_round
    )
    assert find_learned_identifiers(
        spark, texts, BootstrapConfig(**overrides)
    ) == first_round | {("(089) 555-0999", "phone")}


def test_does_not_learn_from_duplicates_or_generic_contexts(spark):
    texts = ["fax +49 30 555 0100"] * 50 + [
        "fax 12345678",
        "the 87654321",
        "write to kim[at]example.org",
    ]
    texts += [
        f"the 10.0.0.{i}\nthe +49 30 555 02{i:02d}\nwrite to user{i}@example.org"
        for i in range(20)
    ]
    assert find_learned_identifiers(spark, texts) == {("kim[at]example.org", "email")}


def test_masking_merges_overlapping_spans(spark):
    docs = make_documents_df(spark, ["😀 a@b.co and +1 10.20.30.40!", "nothing", None])
    masked_df = mask_spans(docs, find_personal_data(docs), "#")
    assert collect_by_id(masked_df, "text") == {0: "😀 # and #!", 1: "nothing", 2: ""}


def test_masks_every_identifier_in_long_text(spark):
    docs = make_documents_df(spark, ["é a@b.co\n" * 40_000])
    (masked_row,) = mask_spans(docs, find_personal_data(docs), "#").collect()
    assert (masked_row.text, masked_row.n_chars, masked_row.source) == (
        "é #\n" * 40_000,
        160_000,
        "web",
    )
