"""Corpus pipeline: filter out toxic, low-quality and duplicate documents, then pack the rest into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `labels`
tables. Every stage except the last returns the filtered documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import jaccard, plans, quality_rules, toxicity
from logweir.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including those with null or empty text."""
    labels = plans.read_corpus_table(spark, sf_dir, "labels").filter(
        ~plans.is_held_out()
    )
    scored = toxicity.score_toxicity(
        _wrap_rows(docs), toxicity.fit_toxicity(docs, labels)
    )
    return scored.filter(F.col("score") < plans.TOXICITY_THRESHOLD).select("document.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base check and the learned quality rules. Null or empty text is dropped."""
    rules = quality_rules.fit_quality_rules(
        docs, plans.read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        quality_rules.apply_quality_rules(_wrap_rows(docs), rules)
        .filter("kept")
        .select("document.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Identical rows are kept once."""
    return jaccard.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each document chunk."""
    return plans.list_pieces(plans.pack(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so operator output cannot overwrite the original columns."""
    return docs.select("text", F.struct("*").alias("document"))
