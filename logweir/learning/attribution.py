"""Predict which service wrote a log row from its message text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.aggregates import most_frequent
from logweir.learning.naive_bayes import NaiveBayes
from logweir.operators.filters import filter_not_null
from logweir.operators.joins import Lookup
from logweir.scratch import materialize


def predict_missing_ident(history: DataFrame, first_scored_shard: str) -> DataFrame:
    """Return a `predicted_ident` for each distinct message that has a null ident or is in a scored shard.

    The model is trained on the shards before `first_scored_shard`. Messages are normalized to a `shape` by masking
    numbers and ids, so each shape is counted and scored once regardless of how many messages share it.
    """
    rows = filter_not_null(history, "message", "time_stamp")
    is_scored = F.col("ident").isNull() | (F.col("shard") >= first_scored_shard)
    shape = _normalize_message(F.col("message")).alias("shape")
    shape_counts = materialize(
        rows.groupBy(shape, F.when(~is_scored, F.col("ident")).alias("label")).count()
    )
    labeled = shape_counts.filter(F.col("label").isNotNull())
    unlabeled = shape_counts.filter(F.col("label").isNull())

    feature = F.explode(_extract_features(F.col("shape"))).alias("feature")
    model = NaiveBayes.train(
        labeled.select("label", feature, F.col("count").alias("weight"))
    )
    items = unlabeled.withColumn("item", F.xxhash64("shape")).select(
        "item", feature, F.lit(1).alias("weight")
    )
    predictions = Lookup.store(model.predict(items))
    fallback_ident = (
        labeled.groupBy("label")
        .agg(F.sum("count").alias("count"))
        .agg(most_frequent("label"))
        .scalar()
    )

    to_score = (
        rows.filter(is_scored)
        .groupBy("message", "ident")
        .agg(F.count("*").alias("row_count"))
    )
    predicted = predictions.join(
        to_score.withColumn("item", F.xxhash64(shape)), ["item"]
    )
    return predicted.select(
        *to_score.columns, F.coalesce("label", fallback_ident).alias("predicted_ident")
    )


def _normalize_message(message: Column) -> Column:
    """Replace every alphanumeric token that contains a digit with `0`."""
    return F.regexp_replace(message, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*", "0")


def _extract_features(shape: Column) -> Column:
    """Return the distinct words, plus a separate feature for the first word, which is the most informative."""
    first_word_feature = F.concat(
        F.lit("starts with "), F.substring_index(shape, " ", 1)
    )
    return F.array_append(F.array_distinct(F.split(shape, " ")), first_word_feature)
