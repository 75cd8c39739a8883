"""Multinomial naive Bayes on sparse tables, with no limit on the number of features or labels.

Likelihoods are smoothed towards each feature's overall frequency (Jelinek-Mercer). A label's score then has
terms only for features seen with that label, so training is a count and scoring is an equi-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import lookup_join
from logweir.scratch import materialize, materialize_with_sum


@dataclass(frozen=True)
class NaiveBayes:
    """A trained classifier. `evidence` has one row per (feature, label) pair observed in training."""

    evidence: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, smoothing: float = 0.1) -> NaiveBayes:
        """Train a model on rows of `label, feature, weight`."""
        pairs = examples.groupBy("label", "feature").agg(
            F.sum("weight").alias("together")
        )
        pairs, total = materialize_with_sum(pairs, F.col("together"))
        label_totals = pairs.groupBy("label").agg(
            F.sum("together").alias("label_total")
        )
        feature_totals = pairs.groupBy("feature").agg(
            F.sum("together").alias("feature_total")
        )
        prior = F.col("label_total") / F.lit(total)
        lift = F.col("together") / F.col("feature_total") / prior
        evidence = lookup_join(
            pairs.join(feature_totals, "feature"), label_totals, ["label"], "inner"
        ).select(
            "feature",
            "label",
            F.log1p(lift * (1 - smoothing) / smoothing).alias("gain"),
            F.log(prior).alias("log_prior"),
        )
        return cls(materialize(evidence))

    def predict(self, items: DataFrame) -> DataFrame:
        """Predict `item, label` from rows of `item, feature, weight`. Items with no known features are dropped."""
        terms = lookup_join(items, self.evidence, ["feature"], "inner")
        score = F.sum(F.col("weight") * F.col("gain")) + F.max("log_prior")
        scores = terms.groupBy("item", "label").agg(score.alias("score"))
        # Round the scores so that floating-point summation order does not affect tie-breaking.
        best_label = F.min(F.struct(-F.round("score", 9), "label"))["label"]
        return scores.groupBy("item").agg(best_label.alias("label"))
