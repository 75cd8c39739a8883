"""Tests that block-max search is exact and neighbour voting detects toxic texts. The insults are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm import plans, toxicity
from logweir.llm.batches import lengths_to_offsets
from logweir.llm.block_max import BlockMaxIndex
from logweir.llm.terms import TermCounts
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def build_index(matrix, block_size):
    rows, terms = np.nonzero(matrix)
    return BlockMaxIndex(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        terms,
        matrix[rows, terms],
        matrix.shape[1],
        block_size,
    )


@pytest.fixture(scope="module")
def texts():
    """400 texts where every fifth is toxic, followed by 100 copies of one more toxic text."""
    rng = random.Random(1)
    return [(prose if i % 5 else insulting)(rng, 60) for i in range(400)] + [
        insulting(rng, 60)
    ] * 100


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(100, 500)
    ]
    edge_case_labels = [(100, 1), (100, 0), (1, None), (None, 1), (9999, 1)]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (100, texts[100]), (None, None)]),
        "label",
        "terms",
    )
    return toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_search_matches_brute_force(block_size):
    rng = np.random.default_rng(2)
    matrix = (
        rng.integers(1, 4, (600, 40))
        / 4
        * (rng.random((600, 40)) < np.linspace(0, 0.3, 40))
    )
    index = build_index(matrix, block_size)
    for query in (*matrix[:150], np.eye(40)[0], np.zeros(40)):
        scores = matrix @ query
        terms = np.flatnonzero(query)
        expected = np.argsort(-scores, kind="stable")[
            : min(10, np.count_nonzero(scores))
        ]
        top_indices, top_scores = index.search(terms, query[terms], 10)
        assert (
            top_indices.tolist() == expected.tolist()
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 3200)[:, None], 32)
    scored_groups = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda groups, factors: scored_groups.extend(groups)
        or original_score(groups, factors),
    )
    assert index.search(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        3199,
        3198,
        3197,
    ]
    assert len(scored_groups) <= 4


def test_term_counts_use_first_matching_term_and_flag_isolated_matches():
    vocabulary = pa.array(["snarfed", "snarf*", "sna*"])
    filler = " word" * 100
    texts = [
        "Snarfed, snarfing SNARF snag sn",
        "",
        f"snag{filler}",
        f"snag{filler} snarf snarf",
        f"{filler[5:]} snag",
    ]
    offsets, feature_indices, counts = TermCounts.of(pa.array(texts), vocabulary)
    actual = [
        dict(zip(feature_indices[start:stop], counts[start:stop], strict=True))
        for start, stop in pairwise(offsets)
    ]
    assert actual == [
        {0: 1, 1: 1, 3: 2, 4: 2, 6: 1, 7: 1},
        {},
        {6: 1, 8: 1},
        {3: 2, 4: 2, 6: 1, 8: 1},
        {6: 1},
    ]


def test_selects_only_discriminative_terms_and_computes_idf_over_all_documents(
    model, texts
):
    terms = model.vocabulary.to_pylist()
    assert all(
        any(toxic_word.startswith(term.rstrip("*")) for toxic_word in TOXIC_WORDS)
        for term in terms
    )
    for toxic_word in TOXIC_WORDS:
        doc_freq = sum(toxic_word in text for text in [*texts, texts[100]])
        assert model.idf[3 * terms.index(f"{toxic_word}*")] == pytest.approx(
            1 + np.log((1 + 502) / (1 + doc_freq))
        )
    assert len(set(model.example_ids)) == len(model.example_ids) == 61


def test_learns_rare_toxic_word_among_thousands_of_higher_ranked_terms(spark):
    rng = random.Random(4)
    common_terms = sorted({"".join(rng.choices("cfhjqwy", k=8)) for _ in range(2_100)})
    toxic_texts = [
        " ".join(rng.sample(common_terms, len(common_terms))) for _ in range(30)
    ]
    toxic_texts += [f"{prose(rng, 60)} snarf" for _ in range(15)]
    rows = list(enumerate([*toxic_texts, *(prose(rng, 60) for _ in range(60))]))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity(documents(spark, rows), labels_df)
    scored = model.score_texts(pa.array(["What a snarf", *common_terms]))
    assert scored["score"][0] > 0.9 and all(scored["terms"])


def test_vocabulary_excludes_terms_covered_by_higher_ranked_stem(model):
    for higher_ranked, lower_ranked in combinations(model.vocabulary.to_pylist(), 2):
        assert not (
            higher_ranked.endswith("*") and lower_ranked.startswith(higher_ranked[:-1])
        )


def test_classifies_unlabelled_texts_correctly_with_evidence(spark, model, texts):
    for row in toxicity.score_toxicity(
        documents(spark, enumerate(texts[:100])), model
    ).collect():
        if row.doc_id % 5:
            assert row.score < 0.05 and row.terms == row.neighbours == []
        else:
            assert row.score > 0.9 and set(row.terms) <= {
                f"{toxic_word}*" for toxic_word in TOXIC_WORDS
            }
            assert [neighbour.toxic for neighbour in row.neighbours] == [True] * 3


def test_edge_case_texts_are_not_toxic_and_toxic_word_at_end_of_long_text_is_detected(
    spark, model
):
    long_text = prose(random.Random(3), 800_000) + " “SNARF”!"
    docs_df = add_conflicting_columns(
        documents(spark, [*((1, text) for text in EDGE_CASE_TEXTS), (2, long_text)]),
        "score",
        "terms",
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    assert_rows_equal(
        scored_df.select("doc_id", F.col("score") >= 0.3),
        [(1, False)] * len(EDGE_CASE_TEXTS) + [(2, True)],
    )


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "fine"), (2, None)], [(1, 0), (2, 0)])]
)
def test_scores_are_near_zero_without_toxic_examples(spark, rows, labels):
    model = toxicity.fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_df = toxicity.score_toxicity(documents(spark, rows), model)
    assert_rows_equal(
        scored_df.select(F.col("score").between(0, 0.001)), [(True,)] * len(rows)
    )


def test_scores_held_out_sample_documents_accurately_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels_df = plans.read_corpus_table(spark, large_dir, "labels")
    scored_df = plans.toxicity_scores(spark, large_dir)
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        held_out_pdf.toxic.sum() >= 50
        and (held_out_pdf.toxic == held_out_pdf.predicted).mean() >= 0.98
    )
    assert ((held_out_pdf.toxic - held_out_pdf.score) ** 2).mean() <= 0.02

    flipped_label = F.when(plans.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    rescored_df = plans.toxicity_scores(spark, str(tmp_path))
    assert_rows_equal(
        rescored_df.select("doc_id", "score"),
        collect_rows(scored_df.select("doc_id", "score")),
    )
