"""Toxicity scoring by k-nearest neighbours on TF-IDF cosine similarity, with the neighbours returned as evidence.

Vectors are built by the `terms` module. The search is exact, and clean examples that use the same terms also vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import (
    add_text_columns,
    flatten_lists,
    list_array,
    logistic,
    reduce_segments,
)
from logweir.llm.block_max import BlockMaxIndex
from logweir.llm.examples import labelled_texts
from logweir.llm.terms import (
    COORDINATES_PER_TERM,
    TermCounts,
    inverse_document_frequencies,
    select_discriminative_terms,
)
from logweir.llm.words import DictionaryEncodedWords
from logweir.scratch import materialize, temporary_space

SCORES_SCHEMA = "score DOUBLE, terms ARRAY<STRING>, neighbours ARRAY<STRUCT<doc_id: BIGINT, toxic: BOOLEAN, cosine: DOUBLE>>"
_REPORTED_TERMS = _REPORTED_NEIGHBOURS = 3
_SHINGLE_WORDS = 5
_SEARCHES_PER_TASK = 500


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with logistic coefficients that map their vote to a probability."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    k: int
    intercept: float = 0.0
    slope: float = 0.0

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted share of toxic votes. Weights range from 10 for identical vectors to 0 for orthogonal.

        A clean vote of weight 1 is always added as a prior, so a few distant neighbours cannot produce a high score.
        """
        weights = similarities**2 / (1.1 - similarities)
        return float(weights @ self.is_toxic[neighbours] / (1 + weights.sum()))

    def score_texts(self, texts: pa.Array) -> dict:
        counts = TermCounts.of(texts, self.vocabulary)
        weights = counts.unit_weights(self.idf)
        votes = np.zeros(len(texts))
        terms = [[]] * len(texts)
        evidence = [[]] * len(texts)
        for i in np.flatnonzero(np.diff(counts.offsets)):
            span = slice(*counts.offsets[i : i + 2])
            neighbours, similarities = self.index.search(
                counts.coordinates[span], weights[span], self.k
            )
            votes[i] = self.vote(neighbours, similarities)
            ranked_ids = (
                counts.coordinates[span][np.argsort(-weights[span], kind="stable")]
                // COORDINATES_PER_TERM
            )
            terms[i] = [
                self.vocabulary[term_id].as_py()
                for term_id in list(dict.fromkeys(ranked_ids))[:_REPORTED_TERMS]
            ]
            nearest = neighbours[:_REPORTED_NEIGHBOURS]
            evidence[i] = list(
                zip(
                    self.example_ids[nearest],
                    self.is_toxic[nearest],
                    similarities,
                    strict=False,
                )
            )
        return {
            "score": logistic(self.intercept + self.slope * votes),
            "terms": terms,
            "neighbours": evidence,
        }


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the whole `text` is toxic, and its evidence columns.

    The evidence is the text's three highest-weighted `terms` and its three nearest `neighbours`. A text with no
    vocabulary terms, such as a null or empty one, has no evidence and gets the toxicity base rate for such
    texts. All rows are preserved, identical texts get identical scores, and no shuffle is needed.
    """
    return add_text_columns(documents, SCORES_SCHEMA, model.score_texts)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    k: int = 15,
    max_examples: int = 50_000,
    min_lift: float = 4.0,
) -> ToxicityModel:
    """Fit a `k`-nearest-neighbours toxicity model. `labels` must have `doc_id` and the column named by `label_col`.

    Examples are sampled from at most `max_examples` labelled ids, and exact duplicates and most near-duplicates are
    removed within each label. `min_lift` is passed to `select_discriminative_terms`. The vocabulary comes from the
    examples, so they bound the model size. Document frequencies are computed over all `documents`. Votes are
    calibrated by Platt scaling on leave-one-out predictions.

    Null ids and labels are ignored, and duplicate ids count as one example. If no term qualifies, as with no labels
    or only one class, the score is constant: the examples' smoothed toxicity rate, or almost 0 if none is toxic.
    """
    with temporary_space(documents.sparkSession):
        examples, n_toxic, n_clean = _deduplicate_examples(
            labelled_texts(documents, labels, label_col, max_examples)
        )
        vocabulary = select_discriminative_terms(examples, n_toxic, n_clean, min_lift)
        idf = inverse_document_frequencies(documents, vocabulary)
        vectors = materialize(_vectors(examples, vocabulary, idf))
        return _calibrate_model(_build_index(vectors, vocabulary, idf, k), vectors)


def _deduplicate_examples(examples: DataFrame) -> tuple[DataFrame, int, int]:
    """Keep one example per label and MinHash value, since duplicates would make all their terms look discriminative."""

    def compute_minhash(texts: pa.Array) -> dict:
        offsets, hashes = DictionaryEncodedWords.of(texts).ngram_hashes(_SHINGLE_WORDS)
        return {"family": reduce_segments(np.minimum, hashes, offsets).view(np.int64)}

    duplicate_groups = add_text_columns(
        examples, "family BIGINT", compute_minhash
    ).groupBy("family", "label")
    representatives = materialize(duplicate_groups.agg(F.min("doc_id").alias("doc_id")))
    n_toxic, n_clean = representatives.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    return (
        examples.join(F.broadcast(representatives), "doc_id", "semi"),
        n_toxic,
        n_clean,
    )


def _vectors(examples: DataFrame, vocabulary: pa.Array, idf: np.ndarray) -> DataFrame:
    """Return one sparse TF-IDF vector per id, as `doc_id, label, coordinates, weights`."""

    def vectorize(texts: pa.Array) -> dict:
        counts = TermCounts.of(texts, vocabulary)
        columns = {
            "coordinates": counts.coordinates.astype(np.int32),
            "weights": counts.unit_weights(idf),
        }
        return {
            name: list_array(counts.offsets, values) for name, values in columns.items()
        }

    vectors = add_text_columns(
        examples, "coordinates ARRAY<INT>, weights ARRAY<DOUBLE>", vectorize
    )
    deduplicated = vectors.groupBy("doc_id", "label").agg(
        F.max(F.struct("coordinates", "weights")).alias("vector")
    )
    return deduplicated.select("doc_id", "label", "vector.*")


def _build_index(
    vectors: DataFrame, vocabulary: pa.Array, idf: np.ndarray, k: int
) -> ToxicityModel:
    """Index the examples, sorted by highest-weighted coordinate, its weight and an id hash, which also breaks ties."""
    max_entry = F.array_max(F.arrays_zip("weights", "coordinates"))
    sort_keys = {
        "peak": max_entry["coordinates"],
        "height": max_entry["weights"],
        "lot": F.xxhash64("doc_id"),
    }
    table = vectors.filter(F.size("weights") > 0).withColumns(sort_keys).toArrow()
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    offsets, coordinates = flatten_lists(table["coordinates"].combine_chunks())
    index = BlockMaxIndex(
        offsets,
        coordinates,
        flatten_lists(table["weights"].combine_chunks())[1],
        len(idf),
    )
    # Treat coordinates that appear in no example as out of vocabulary.
    idf = np.where(np.bincount(coordinates, minlength=len(idf)) > 0, idf, 0)
    return ToxicityModel(
        vocabulary, idf, index, table["doc_id"].to_numpy(), table["label"].to_numpy(), k
    )


def _calibrate_model(model: ToxicityModel, vectors: DataFrame) -> ToxicityModel:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (offsets, coordinates), (_, weights) = flatten_lists(
                batch["coordinates"]
            ), flatten_lists(batch["weights"])
            doc_ids = batch["doc_id"].to_numpy()
            votes = np.zeros(len(batch))
            for i in np.flatnonzero(np.diff(offsets)):
                span = slice(*offsets[i : i + 2])
                neighbours, similarities = model.index.search(
                    coordinates[span], weights[span], model.k + 1
                )
                other_indices = np.flatnonzero(
                    model.example_ids[neighbours] != doc_ids[i]
                )[: model.k]
                votes[i] = model.vote(
                    neighbours[other_indices], similarities[other_indices]
                )
            yield pa.record_batch({"vote": votes.round(3), "label": batch["label"]})

    # The vectors are small enough that Spark would read them in one task, but each indexed vector requires a search.
    repartitioned = vectors.repartition(
        len(model.example_ids) // _SEARCHES_PER_TASK + 1
    )
    counts = (
        repartitioned.mapInArrow(score_leave_one_out, "vote DOUBLE, label BOOLEAN")
        .groupBy("vote", "label")
        .count()
        .collect()
    )
    intercept, slope = _fit_platt_scaling(
        *np.array(sorted(counts), float).reshape(-1, 3).T
    )
    return replace(model, intercept=intercept, slope=slope)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of a logistic fit to smoothed labels (Platt, 1999), using clipped Newton steps."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not n_toxic:
        return -20.0, 0.0
    targets = np.where(labels > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([np.ones_like(votes), votes])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = logistic(inputs @ coefficients)
        hessian = inputs.T * (
            counts * predicted * (1 - predicted)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - predicted)))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
