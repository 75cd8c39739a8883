"""Deterministically sample a bounded set of training examples without shuffling text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 40


def sample_by_doc_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows, choosing those with the lowest `doc_id` hashes."""
    sample_hash = F.pmod(
        F.xxhash64("doc_id", F.lit("example")), F.lit(_SAMPLE_HASH_RANGE)
    )
    # Filter out hashes far above the expected cutoff first, so that few rows reach the final sort.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id, text, label` for at most `max_examples` labelled ids. Nonzero labels are cast to true.

    Null ids and labels are ignored. An id with multiple labels gets the maximum.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = sample_by_doc_id(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), max_examples
    )
    return documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
