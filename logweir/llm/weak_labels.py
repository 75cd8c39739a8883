"""A weakly supervised quality classifier: the weighted votes of labelling functions train a linear model.

Expectation-maximisation estimates each labeller's accuracy from their agreement (Dawid and Skene, 1979;
Ratner et al., 2016). The classifier is then trained on hashed words and word shapes, which the labellers do not use,
so it generalises to texts on which all of them abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import (
    add_text_columns,
    count_pairs,
    logistic,
    reduce_segments,
    split_batches,
    sanitize_text,
)
from logweir.llm.examples import sample_by_doc_id
from logweir.llm.text_stats import add_text_stats
from logweir.llm.words import DictionaryEncodedWords, hash_strings, window_hashes
from logweir.scratch import materialize, temporary_space

GOOD, BAD, ABSTAIN = 1, -1, 0

Features = tuple[np.ndarray, np.ndarray, np.ndarray]


class LabellingFunction(NamedTuple):
    """A heuristic defined by SQL predicates on the text statistics. `bad` takes precedence over `good`."""

    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
            .cast("byte")
        )


# Several labellers cover each quality issue, since accuracies can be estimated only where labellers overlap. A GOOD
# vote requires more than the absence of a single issue.
LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction("symbols_per_word > 0.1"),
    "shouting": LabellingFunction("capital_share > 0.5"),
    "exclamations": LabellingFunction("exclamations_per_word > 0.3"),
    "stutter": LabellingFunction("echo_word_share > 0.2"),
    "repeated_passages": LabellingFunction("repeat_word_share > 0.5"),
    "repeated_lines": LabellingFunction("dup_line_share > 0.5"),
    "numbers": LabellingFunction("digit_share > 0.4"),
    "dominant_word": LabellingFunction("top_word_share > 0.25 AND n_top_word > 3"),
    "word_length": LabellingFunction("mean_word_length NOT BETWEEN 2.5 AND 12"),
    "letters": LabellingFunction(
        "letter_share < 0.78", "letter_share > 0.93 AND distinct_word_share > 0.4"
    ),
    "plain_words": LabellingFunction(
        "plain_word_share < 0.7", "plain_word_share > 0.85 AND repeat_word_share < 0.3"
    ),
    "variety": LabellingFunction(
        "distinct_word_share < 0.2",
        "distinct_word_share > 0.35 AND plain_word_share > 0.8",
    ),
}

# Each labeller's accuracy is initialised to this prior and smoothed towards it with this many pseudo-votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 5
_EXAMPLES_PER_LANE, _TRAINING_STEPS = 2_500, 200
# Word-shape placeholders for runs of uppercase letters, other letters and digits.
_WORD_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{Lt}\pM]+", "a"),
    (r"\pN+", "0"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> LabelModel:
        """Fit the model by EM. `votes` has one column per labeller, and `counts` gives each row's frequency."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
        for _ in range(max_iter):
            good_counts = counts * model.posterior(votes)
            n_correct = good_counts @ (votes == GOOD) + (counts - good_counts) @ (
                votes == BAD
            )
            accuracies = (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
                counts @ (votes != ABSTAIN) + _PRIOR_VOTES
            )
            prev_model = model
            model = cls(
                float(good_counts.sum() + 1) / float(counts.sum() + 2), accuracies
            )
            if np.allclose(prev_model._log_odds, model._log_odds, rtol=0, atol=1e-8):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of `votes`."""
        return logistic(self._log_odds[0] + votes @ self._log_odds[1:])

    @property
    def _log_odds(self) -> np.ndarray:
        probabilities = np.append(self.good_share, self.accuracies)
        return np.log(probabilities / (1 - probabilities))


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, and the estimated `accuracies` of its training labellers."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    def score_texts(self, texts: pa.Array) -> dict:
        offsets, buckets, values = hash_features(texts, len(self.weights))
        margins = self.intercept + reduce_segments(
            np.add, self.weights[buckets] * values, offsets
        )
        return {"score": np.where(np.diff(offsets) > 0, logistic(margins), 0.0)}


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score`, the probability that the whole `text` is good, and `kept` (`score >= threshold`).

    Null or blank texts score 0. All rows are preserved, identical texts get identical scores, and no shuffle is needed.
    """
    scored = add_text_columns(documents, "score DOUBLE", model.score_texts)
    return scored.withColumn("kept", F.col("score") >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 16,
    regularization: float = 1e-4,
) -> QualityModel:
    """Estimate labeller accuracies on all `documents`, then train the classifier on at most `max_examples` of them.

    Only distinct vote patterns are collected to the driver, at most `3 ** len(labellers)`. The examples are
    hash-partitioned into groups, a logistic regression is fitted to each group's posteriors, and the weights are
    averaged (Zhang, Duchi and Wainwright, 2013).

    Rows with a null `doc_id` contribute votes but are not used as examples, and duplicate ids count as one example.
    With no examples, every text that contains words scores 0.5.
    """
    votes = F.array(*(labeller.vote() for labeller in labellers.values())).alias(
        "votes"
    )
    with temporary_space(documents.sparkSession):
        doc_votes = materialize(
            add_text_stats(documents.select("doc_id", "text")).select(
                "doc_id", _text_hash(), votes
            )
        )
        patterns = sorted(doc_votes.groupBy("votes").count().collect())
        counts = np.array([count for _, count in patterns], np.int64)
        label_model = LabelModel.fit(
            np.array([pattern for pattern, _ in patterns]).reshape(-1, len(labellers)),
            counts,
        )

        deduplicated = (
            doc_votes.dropna()
            .groupBy("doc_id")
            .agg(F.min(F.struct("text_hash", "votes")).alias("first"))
        )
        sampled = F.broadcast(
            sample_by_doc_id(deduplicated, max_examples).select("doc_id", "first.*")
        )
        texts = documents.select("doc_id", _text_hash(), sanitize_text().alias("text"))
        examples = texts.join(sampled, ["doc_id", "text_hash"]).dropDuplicates(
            ["doc_id"]
        )
        n_groups = min(max_examples, int(counts.sum())) // _EXAMPLES_PER_LANE + 1
        weights = _fit_averaged_weights(
            examples, n_groups, label_model, n_buckets, regularization
        )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist(), strict=True))
    return QualityModel(weights[:-1], float(weights[-1]), accuracies)


def hash_features(texts: pa.Array, n_buckets: int) -> Features:
    """Return hashed features in CSR form: per-text offsets, bucket indices and values.

    Each word contributes three features: its lowercase form, its shape, and the shape bigram it forms with the next
    word. The bigram feature also encodes whether the same word pair occurred earlier in the text. A bucket's value
    is the square root of its count per word, which normalizes for text length.
    """
    words = DictionaryEncodedWords.of(texts)
    shapes = words.spellings
    for pattern, symbol in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    text_indices = words.owners
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(pc.utf8_lower(words.spellings))[words.codes]

    is_same_text = text_indices[1:] == text_indices[:-1]
    bigram_ids = (
        pa.array(window_hashes((text_indices << 32 | words.codes).view(np.uint64), 2))
        .dictionary_encode()
        .indices
    )
    is_repeat = np.diff(np.maximum.accumulate(bigram_ids.to_numpy()), prepend=-1) == 0
    bigram_hashes = (window_hashes(shape_hashes, 2) + is_repeat)[is_same_text]

    buckets = np.concatenate([word_hashes, shape_hashes, bigram_hashes]) % np.uint64(
        n_buckets
    )
    row_indices = np.concatenate(
        [text_indices, text_indices, text_indices[1:][is_same_text]]
    )
    offsets, buckets, counts = count_pairs(row_indices, buckets, len(texts))
    return (
        offsets,
        buckets,
        np.sqrt(counts / np.repeat(words.lengths, np.diff(offsets))),
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _fit_averaged_weights(
    examples: DataFrame,
    n_groups: int,
    label_model: LabelModel,
    n_buckets: int,
    regularization: float,
) -> np.ndarray:
    """Fit one model per group of examples and return the averaged weights. The last element is the intercept."""

    def train(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        features = [
            hash_features(batch["text"], n_buckets)
            for batch in split_batches(group.to_batches())
        ]
        targets = label_model.posterior(
            pc.list_flatten(group["votes"]).to_numpy().reshape(len(group), -1)
        )
        weights = _fit_logistic_regression(features, targets, n_buckets, regularization)
        return pa.table(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    partitioned = examples.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(n_groups))
    ).repartition(4 * n_groups, "lane")
    group_weights = partitioned.groupBy("lane").applyInArrow(
        train, "bucket BIGINT, weight DOUBLE"
    )
    buckets, sums = group_weights.groupBy("bucket").sum("weight").toArrow().columns
    return (
        np.bincount(buckets.to_numpy(), sums.to_numpy(), minlength=n_buckets + 1)
        / n_groups
    )


def _fit_logistic_regression(
    features: list[Features], targets: np.ndarray, n_buckets: int, regularization: float
) -> np.ndarray:
    """Minimise cross-entropy against soft `targets` using Nesterov accelerated gradient descent.

    Feature vectors, including the intercept, have an L2 norm of at most 2, so a step size of 1 is safe.
    """
    weights = lookahead = np.zeros(n_buckets + 1)
    for step in range(_TRAINING_STEPS):
        gradient = regularization * np.append(lookahead[:-1], 0)
        remaining_targets = targets
        for offsets, buckets, values in features:
            batch_targets, remaining_targets = np.split(
                remaining_targets, [len(offsets) - 1]
            )
            errors = (
                logistic(
                    lookahead[-1]
                    + reduce_segments(np.add, lookahead.take(buckets) * values, offsets)
                )
                - batch_targets
            )
            errors /= len(targets)
            gradient[:-1] += np.bincount(
                buckets, errors.repeat(np.diff(offsets)) * values, n_buckets
            )
            gradient[-1] += errors.sum()
        prev_weights = weights
        weights = lookahead - gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
