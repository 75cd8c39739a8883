"""Split buckets skewed by a shared passage, without pairwise comparisons and without losing near-duplicate pairs.

Uses prefix filtering (Xiao et al., 2008). Each text's n-grams are ranked by descending document frequency. Near
duplicates share most of their n-grams, so their rarest shared n-gram ranks late in both. Boilerplate ranks first,
so it does not group texts that otherwise differ enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.batches import add_text_columns, list_array
from logweir.llm.minhash import ROUNDING_MARGIN
from logweir.llm.words import DictionaryEncodedWords
from logweir.operators.graphs import connected_components
from logweir.operators.joins import Lookup
from logweir.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def circles(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return `doc_id, circle`, assigning any two near duplicates in `texts` to the same candidate group (`circle`).

    `texts` has one `doc_id, text` row per id. Texts omitted from the result have no near duplicate in the input.
    Cost scales with the number of n-grams, not the number of pairs.
    """
    rare_ngrams = materialize(
        _ranked_ngrams(texts, n).filter(
            F.col("rank") + ROUNDING_MARGIN >= threshold * F.col("size")
        )
    )
    ngram_stats = rare_ngrams.groupBy("ngram").agg(
        F.min("doc_id").alias("dst"), F.min("size").alias("least_size")
    )
    candidates = Lookup.store(ngram_stats).join(rare_ngrams, ["ngram"], "inner")
    # If this is a pair's rarest shared n-gram, their overlap is at most `rank`. The smallest text needs the least overlap.
    min_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("least_size"))
    edges = (
        candidates.filter(F.col("rank") + ROUNDING_MARGIN >= min_overlap)
        .selectExpr("doc_id AS src", "dst")
        .filter("src != dst")
    )
    return connected_components(edges).selectExpr(
        "node AS doc_id", "component AS circle"
    )


def _ranked_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """Return `doc_id, size, ngram, rank` for shared n-grams. `size` also counts unshared ones, which rank last."""

    def hash_ngrams(batch: pa.Array) -> dict:
        offsets, hashes = DictionaryEncodedWords.of(batch).ngram_hashes(n)
        return {"ngrams": list_array(offsets, hashes.view(np.int64))}

    with_ngrams = add_text_columns(texts, "ngrams ARRAY<BIGINT>", hash_ngrams)
    ngram_sets = materialize(
        with_ngrams.select("doc_id", F.array_distinct("ngrams").alias("ngrams"))
    )
    with_size = ngram_sets.withColumn("size", F.size("ngrams").cast("long"))
    exploded = with_size.select("doc_id", "size", F.explode("ngrams").alias("ngram"))
    shared = Lookup.store(exploded.groupBy("ngram").count().filter("count > 1")).join(
        exploded, ["ngram"], "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "ngram")
    )
    return shared.select("doc_id", "size", "ngram", rank.alias("rank"))
