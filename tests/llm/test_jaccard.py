"""Tests that the Jaccard join produces the same links and classes as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import jaccard, plans, tiles
from logweir.llm.circles import circles
from logweir.llm.minhash import (
    Banding,
    majority_ngrams,
    jaccard_matrix,
    guaranteed_similar_mask,
)
from logweir.llm.words import DictionaryEncodedWords
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
)


def ngram_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_expected_classes(rows):
    ngram_sets = {doc_id: set(map(hash, ngram_set(text))) for doc_id, text in rows}
    links = {
        a: [
            b
            for b in ngram_sets
            if a != b and similarity(ngram_sets[a], ngram_sets[b]) >= 0.8
        ]
        for a in ngram_sets
    }
    classes = {}
    for root in sorted(ngram_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in classes:
                classes[node] = root
                stack += links[node]
    return [(doc_id, classes[doc_id], len(links[doc_id])) for doc_id in ngram_sets]


@pytest.fixture(scope="module")
def rows():
    """Rows with a near-threshold cluster, an edit chain, duplicates, and short and long texts with shared prefixes."""
    rng = random.Random(1)
    original = prose(rng, 120)
    passage = prose(rng, 60)
    long_text = prose(rng, 9000)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], rng.choices(WORDS)))
    texts = [
        replace_random_words(rng, original, rng.choices(WORDS, k=rng.randrange(4)))
        for _ in range(120)
    ]
    texts += [*chain, *chain[:3] * 9, original.upper(), *EDGE_CASE_TEXTS]
    texts += [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(80)]
    texts += [
        long_text,
        f"{long_text} {prose(rng, 900)}",
        f"{long_text} {prose(rng, 9000)}",
    ]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))


def test_selects_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding == (24, 5) and banding.recall(0.8) >= 0.9999 > Banding(23, 5).recall(
        0.8
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collisions_match_theoretical_mean_and_variance():
    rng = random.Random(2)
    word_lists = [rng.choices(WORDS, k=104) for _ in range(2000)]
    pairs = pa.array(
        [
            " ".join(words[span])
            for words in word_lists
            for span in (slice(94), slice(10, None))
        ]
    )
    hashes = Banding(24, 5).hashes(*DictionaryEncodedWords.of(pairs).ngram_hashes(5))
    collisions = (hashes[::2] == hashes[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.8**5, rel=0.03)
    assert collisions.var() == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.15)


@pytest.mark.parametrize("step", [1, 9])
def test_similarities_within_a_tile_are_exact(rows, step):
    texts = [text or "" for _, text in rows[::step]]
    actual = jaccard_matrix(*DictionaryEncodedWords.of(pa.array(texts)).ngram_hashes(5))
    ngram_sets = list(map(ngram_set, texts))
    np.fill_diagonal(actual, 1)
    assert actual.tolist() == [
        [similarity(left, right) for right in ngram_sets] for left in ngram_sets
    ]


def test_links_and_classes_match_brute_force(spark, rows):
    docs_df = documents(spark, [*rows, rows[0], rows[1], (None, rows[0][1])])
    conflicting_df = add_conflicting_columns(
        docs_df, "digest", "bands", "size", "anchor", "class_id", "n_links", "copies"
    )
    assert_rows_equal(
        jaccard.jaccard_classes(conflicting_df), compute_expected_classes(rows)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_small_tiles_and_shuffle_joins_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(tiles, "BROADCAST_VALUES", -1)
    assert_rows_equal(
        jaccard.jaccard_classes(documents(spark, rows), block_texts=16),
        compute_expected_classes(rows),
    )


def test_classes_are_unchanged_when_link_counting_is_disabled(spark, rows):
    classes_df = jaccard.jaccard_classes(
        documents(spark, rows), block_texts=3, count_links=False
    )
    assert_rows_equal(classes_df, (row[:2] for row in compute_expected_classes(rows)))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_texts_close_to_majority_ngrams_are_pairwise_similar(threshold):
    rng = random.Random(5)
    original = prose(rng, 300)
    texts = [
        replace_random_words(rng, original, rng.choices(WORDS, k=rng.randrange(16)))
        for _ in range(300)
    ]
    ngrams = DictionaryEncodedWords.of(pa.array(texts)).ngram_hashes(5)
    mask = guaranteed_similar_mask(*ngrams, majority_ngrams(*ngrams), threshold)
    similarities = jaccard_matrix(*ngrams)
    np.fill_diagonal(similarities, 1)
    assert (
        20 < mask.sum() < len(texts)
        and similarities[np.ix_(mask, mask)].min() >= threshold
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_cluster_of_forty_blocks_uses_few_tiles_per_text(
    spark, monkeypatch, count_links
):
    rng = random.Random(4)
    tiles_per_text = []
    original_paired = tiles._paired
    original = prose(rng, 200)
    texts = [
        replace_random_words(rng, original, [f"edit{i}"] * (1 if i % 100 else 5))
        for i in range(800)
    ]
    cluster_rows = list(enumerate(texts + texts[:3]))

    def paired_spy(*args):
        assignments_df = original_paired(*args)
        tiles_per_text.append(
            assignments_df.groupBy("anchor", "doc_id")
            .count()
            .agg({"count": "avg"})
            .first()[0]
            or 0
        )
        return assignments_df

    monkeypatch.setattr(tiles, "_paired", paired_spy)
    classes_df = jaccard.jaccard_classes(
        documents(spark, cluster_rows), block_texts=20, count_links=count_links
    )
    assert_rows_equal(
        classes_df,
        (
            row[: len(classes_df.columns)]
            for row in compute_expected_classes(cluster_rows)
        ),
    )
    assert 0 < max(tiles_per_text) <= 3


def test_buckets_skewed_by_shared_passage_are_split_without_losing_links(
    spark, monkeypatch
):
    rng, max_bucket_sizes = random.Random(6), []
    passage = prose(rng, 100)
    texts = [f"{passage} {prose(rng, rng.randint(16, 40))}" for _ in range(500)]
    texts += [
        replace_random_words(rng, text, rng.choices(WORDS, k=rng.randint(1, 3)))
        for text in texts[:60]
    ]

    def tiling_spy(texts_df, candidates_df, *args):
        bucket_sizes_df = (
            candidates_df.selectExpr("posexplode(anchors)")
            .dropna()
            .groupBy("pos", "col")
            .count()
        )
        max_bucket_sizes.append(bucket_sizes_df.agg({"count": "max"}).first()[0])
        return tiles.Tiling(texts_df, candidates_df, *args)

    monkeypatch.setattr(jaccard, "Tiling", tiling_spy)
    classes_df = jaccard.jaccard_classes(
        documents(spark, enumerate(texts)), block_texts=6
    )
    assert_rows_equal(classes_df, compute_expected_classes(enumerate(texts)))
    unsplit_sizes = np.unique_counts(
        Banding(24, 5).hashes(
            *DictionaryEncodedWords.of(pa.array(texts)).ngram_hashes(5)
        )
    ).counts
    assert (
        max_bucket_sizes[0] <= 6 * jaccard.MAX_BUCKET_BLOCKS < 200 < unsplit_sizes.max()
    )


def test_circles_groups_texts_at_threshold_but_not_below(spark):
    words = random.Random(7).sample(WORDS, 420)
    prefix_at, prefix_below, shifted_at, shifted_below = (
        words[start : start + 105] for start in range(0, 420, 105)
    )
    at_threshold = [
        prefix_at[:104],
        prefix_at[:84],
        shifted_at[:94],
        shifted_at[10:104],
    ]
    below_threshold = [
        prefix_below[:104],
        prefix_below[:83],
        shifted_below[:94],
        shifted_below[11:],
        [],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, at_threshold + below_threshold)))
    assert_rows_equal(circles(docs_df, 5, 0.8), [(0, 0), (1, 0), (2, 2), (3, 2)])


def test_deduplication_keeps_one_row_per_class_with_inclusive_threshold(spark):
    words = random.Random(3).sample(WORDS, 208)
    at_threshold = words[:104]
    below_threshold = words[104:]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (1, texts[1]),
        (5, None),
        (6, ""),
        (None, texts[0]),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "id", "stays", "row", "digest")
    )
    expected = [rows[0], rows[2], rows[3], (5, None), rows[-1]]
    assert_rows_equal(
        deduplicated_df, ((*row, *["the caller's"] * 4) for row in expected)
    )


def test_empty_input_returns_no_classes(spark):
    assert jaccard.jaccard_classes(documents(spark, [])).collect() == []


def test_sample_document_classes_match_brute_force(spark, data_root):
    small_dir = str(data_root / "sf0.001")
    doc_rows = collect_rows(
        plans.read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        plans.near_copy_classes(spark, small_dir), compute_expected_classes(doc_rows)
    )
