"""Tests for the quality classifier and decision list on held-out texts, and the statistics the rules use."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_junk_text,
    make_labels_df,
    generate_prose,
)
from wattshed.llm import quality_classifier
from wattshed.llm.decision_list import Condition, Rule, learn_rules
from wattshed.llm.documents import sample_labelled_documents
from wattshed.llm.quality_classifier import (
    ClassifierConfig,
    load_model,
    save_model,
    score_quality,
    train_quality_model,
)
from wattshed.llm.quality_rules import (
    drop_rejected,
    evaluate_quality_rules,
    learn_quality_rules,
    load_rules,
    save_rules,
)

SMALL_SETTINGS = ClassifierConfig(buckets=1 << 14, updates=2000)


def make_labelled_corpus(spark, ids: range):
    texts = [
        generate_junk_text(doc_id) if doc_id % 4 == 0 else generate_prose(doc_id)
        for doc_id in ids
    ]
    return make_documents_df(spark, texts, ids=ids), make_labels_df(
        spark, [(doc_id, int(doc_id % 4 != 0)) for doc_id in ids]
    )


def test_classifier_is_reproducible_and_detects_unseen_junk(spark):
    docs, labels = make_labelled_corpus(spark, range(160))
    model, retrained_model = (
        train_quality_model(docs.repartition(num_partitions), labels, SMALL_SETTINGS)
        for num_partitions in (1, 3)
    )
    assert np.array_equal(model.embeddings, retrained_model.embeddings)
    scores = collect_by_id(
        score_quality(make_labelled_corpus(spark, range(1000, 1100))[0], model), "score"
    )
    assert all((score > 0.5) == (doc_id % 4 != 0) for doc_id, score in scores.items())

    texts = [
        generate_prose(1),
        generate_prose(1) + " " + generate_junk_text(3) * 30,
        "x",
        generate_prose(1),
    ]
    scores = collect_by_id(
        score_quality(make_documents_df(spark, texts).coalesce(1), model), "score"
    )
    assert scores[0] == scores[3] > 0.9 and scores[1] < 0.1


def test_training_and_scoring_are_independent_of_hashing_block_size(spark, monkeypatch):
    def train_and_score() -> dict:
        return collect_by_id(
            score_quality(docs, train_quality_model(docs, labels, SMALL_SETTINGS)),
            "score",
        )

    docs, labels = make_labelled_corpus(spark, range(20))
    single_block_scores = train_and_score()
    monkeypatch.setattr(quality_classifier, "_BLOCK_CHARS", 7)
    assert train_and_score() == single_block_scores


def test_scoring_multi_megabyte_word_uses_bounded_memory():
    word = pa.array([random.Random(0).randbytes(2_000_000).hex()])
    tracemalloc.start()
    means = quality_classifier._HashedFeatures(word, SMALL_SETTINGS).means(
        np.ones(SMALL_SETTINGS.buckets)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert means.tolist() == [1] and peak < 15 * word.nbytes


def test_missing_labels_produce_neutral_scores_and_no_rules(spark):
    docs = make_documents_df(spark, [generate_prose(1), generate_junk_text(3), None])
    unusable_labels = make_labels_df(spark, [(7, 0), (0, None)])
    assert set(
        collect_by_id(
            score_quality(
                docs, train_quality_model(docs, unusable_labels, SMALL_SETTINGS)
            ),
            "score",
        ).values()
    ) == {0.5}
    assert learn_quality_rules(docs, unusable_labels) == []


def test_model_round_trip_preserves_settings_and_scores(spark, tmp_path):
    docs, labels = make_labelled_corpus(spark, range(20))
    model = train_quality_model(docs, labels, SMALL_SETTINGS)
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert loaded.settings == SMALL_SETTINGS
    assert collect_by_id(score_quality(docs, loaded), "score") == collect_by_id(
        score_quality(docs, model), "score"
    )


def test_rules_round_trip_preserves_order_and_thresholds(spark, tmp_path):
    rules = [
        Rule((Condition("n_words", False, 1 / n), Condition("digit_share", True, 1e-9)))
        for n in range(1, 13)
    ]
    for count in (0, 12):
        save_rules(spark, rules[:count], str(tmp_path / f"first{count}"))
        assert load_rules(spark, str(tmp_path / f"first{count}")) == rules[:count]


def test_training_sample_respects_max_rows(spark):
    assert (
        sample_labelled_documents(
            *make_labelled_corpus(spark, range(50)), max_rows=7
        ).count()
        == 7
    )


def test_rules_reject_unseen_junk_and_report_reasons(spark):
    rules = learn_quality_rules(*make_labelled_corpus(spark, range(200)))
    held_out_docs, _ = make_labelled_corpus(spark, range(1000, 1100))
    reasons = collect_by_id(evaluate_quality_rules(held_out_docs, rules), "rejected_by")
    assert {doc_id for doc_id, reason in reasons.items() if reason} == set(
        range(1000, 1100, 4)
    )
    assert set(reasons.values()) == {None, *map(str, rules)}
    assert drop_rejected(held_out_docs, rules).count() == 75


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (features.a > 0.6) & (features.b <= 0.3) | (features.c > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    rules = learn_rules(
        features[:3000], noisy_labels[:3000], min_precision=0.8, max_conditions=4
    )
    assert {
        frozenset(condition.feature for condition in rule.conditions)
        for rule in rules[:2]
    } == {
        frozenset("ab"),
        frozenset("c"),
    }
    predicted = np.any([rule.covers(features[3000:]) for rule in rules], axis=0)
    assert (predicted == true_labels[3000:]).mean() > 0.98


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((2000, 5)), columns=list("abcde"))
    assert (
        learn_rules(
            features,
            pd.Series(rng.random(2000) < 0.15),
            min_precision=0.8,
            max_conditions=4,
        )
        == []
    )


def test_statistics_match_brute_force_on_consecutive_repetitive_texts(spark):
    rng = random.Random(5)
    texts = [
        "".join(
            rng.choices(["a ", "é# ", "a\n", "\n"], [9, 2, 2, 1], k=rng.randrange(40))
        )
        for _ in range(400)
    ]
    texts += ["a b c d e"] * 4 + ["a " * 8, "a " * 9, generate_prose(1, 150_000) * 2]
    columns = list(brute_force.statistics(""))
    stats_rows = (
        evaluate_quality_rules(make_documents_df(spark, texts), [])
        .orderBy("doc_id")
        .select(columns)
        .collect()
    )
    assert [row.asDict() for row in stats_rows] == list(
        map(brute_force.statistics, texts)
    )
