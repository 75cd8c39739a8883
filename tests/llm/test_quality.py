"""Tests that learned quality rules and the weak-label classifier reject junk and keep prose."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import plans, quality_rules, weak_labels
from logweir.llm.examples import labelled_texts
from logweir.llm.quality_rules import Condition, Rule
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def mixed():
    """Rows of `(doc_id, text)` where every fourth text is junk."""
    rng = random.Random(1)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(30, 200)))
        for doc_id in range(400)
    ]


def test_example_sampling_is_bounded_and_independent_of_partitioning(spark):
    labelled_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'text' AS text", "id % 2 AS quality"
    )
    samples = [
        collect_rows(labelled_texts(df, df, "quality", 100))
        for df in (labelled_df, labelled_df.repartition(5))
    ]
    assert len(samples[0]) == 100 and sorted(samples[0]) == sorted(samples[1])


def test_recovers_known_rules_from_noisy_labels():
    rng = np.random.default_rng(2)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    is_bad = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.95)
    rules = quality_rules.learn_rules(features, is_bad ^ (rng.random(6000) < 0.03))
    learned = {
        frozenset(
            (c.feature, c.above, round(c.threshold * 20) / 20) for c in rule.conditions
        )
        for rule in rules
    }
    assert learned == {
        frozenset({("a", True, 0.7), ("b", False, 0.4)}),
        frozenset({("c", True, 0.95)}),
    }


@pytest.mark.parametrize(
    "is_bad", [[], [True], [False] * 9, [True] * 9, [True, False] * 9]
)
def test_indistinguishable_examples_produce_no_rules(is_bad):
    assert (
        quality_rules.learn_rules({"a": np.ones(len(is_bad))}, np.array(is_bad, bool))
        == []
    )


def test_rejects_by_base_check_then_first_matching_rule(spark):
    words = [f"w{i}" for i in range(100)]
    thirty_percent_repeated = words[:15] + words[:85]
    cases = {
        " ".join(words[:19]): "base",
        " ".join(words[:20]): "n_words <= 20",
        " ".join(words[:21]): "n_words <= 30 AND digit_share > 0.1",
        " ".join(thirty_percent_repeated): None,
        " ".join(thirty_percent_repeated[:-1]): "base",
        None: "base",
    }
    too_short = Condition("n_words", False, 20)
    too_many_digits = Condition("digit_share", True, 0.1)
    rules = [
        Rule((too_short,), 1, 0),
        Rule((Condition("n_words", False, 30), too_many_digits), 1, 0),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, ((1, text) for text in cases)),
        "n_words",
        "kept",
        "digit_share",
    )
    result_df = quality_rules.apply_quality_rules(docs_df, rules).select(
        "text", "rejected_by", "base_failed", "kept"
    )
    assert_rows_equal(
        result_df,
        (
            (text, reason, reason == "base", reason is None)
            for text, reason in cases.items()
        ),
    )


def test_learned_rules_generalize_to_held_out_documents(spark, mixed):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (0, 0),
        (201, None),
        (None, 0),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, mixed + mixed[:3]), "label", "example"
    )
    rules = quality_rules.fit_quality_rules(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    result_df = quality_rules.apply_quality_rules(docs_df.where("doc_id >= 200"), rules)
    assert_rows_equal(
        result_df.select("doc_id", "kept"),
        ((doc_id, doc_id % 4 > 0) for doc_id in range(200, 400)),
    )
    assert (
        quality_rules.fit_quality_rules(
            docs_df.limit(0), spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        == []
    )


def test_sample_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = plans.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "rejected_by"), plans.BASE_STATISTICS_SQL, sample_dir
    )
    labelled_df = verdicts_df.where("NOT base_failed").join(
        plans.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.where("kept != (quality = 1)").count() <= 2


def test_label_model_estimates_accuracies_from_votes_alone():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55, 0.2])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((50_000, 6)) < accuracies, 1, -1)
        * (rng.random((50_000, 6)) < 0.6)
    )
    model = weak_labels.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.good_share, *model.accuracies], [0.7, *accuracies], atol=0.02
    )
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (true_labels > 0))
        > np.mean(majority_preds == (true_labels > 0)) + 0.1
    )


def test_classifier_trains_without_labels_and_scores_edge_case_rows(spark, mixed):
    train_df = documents(
        spark,
        [
            *mixed[:300],
            mixed[1],
            (2, None),
            (None, "no id"),
            (-1, None),
            (-2, "x" * 99_999),
        ],
    )
    model = weak_labels.fit_quality_model(
        add_conflicting_columns(train_df, "votes", "text_hash", "n_words"),
        max_examples=250,
    )
    assert model.accuracies["symbols"] > 0.9
    held_out_df = add_conflicting_columns(
        documents(spark, [*mixed[300:], (-1, None), (-1, " ")]), "score", "kept"
    )
    expected = [(doc_id, doc_id % 4 > 0) for doc_id in range(300, 400)] + [
        (-1, False)
    ] * 2
    assert_rows_equal(
        weak_labels.score_quality(held_out_df, model).select("doc_id", "kept"), expected
    )
    edge_case_df = weak_labels.score_quality(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    assert_rows_equal(
        edge_case_df.select(F.col("score").between(0, 1)),
        [(True,)] * len(EDGE_CASE_TEXTS),
    )


def test_classifier_trained_on_clean_or_empty_corpus_keeps_clean_documents(
    spark, mixed
):
    clean_df = documents(spark, mixed[1::4])
    for train_df in (clean_df, clean_df.limit(0)):
        assert (
            weak_labels.score_quality(clean_df, weak_labels.fit_quality_model(train_df))
            .where("NOT kept")
            .isEmpty()
        )


def test_classifier_agrees_with_unseen_sample_labels(spark, sample_dir):
    labels_df = plans.read_corpus_table(spark, sample_dir, "labels")
    scored_pdf = (
        plans.weak_quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        scored_pdf[scored_pdf.quality == 1].kept.mean() >= 0.99
        and scored_pdf[scored_pdf.quality == 0].kept.mean() <= 0.05
    )
