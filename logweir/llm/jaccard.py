"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH (Broder, 1997).

1. Exact duplicates are collapsed into one representative, which is used in all later steps.
2. Document ids, without the text, are shuffled by band hash. A bucket with multiple texts is identified by its
   minimum id, the *anchor*. Near duplicates share many buckets but few anchors, so a text is sent once per anchor,
   not per band. Oversized buckets, e.g. from boilerplate, are first split without losing links; see `circles`.
3. Each anchor's texts are compared on their full n-gram sets, in tasks of bounded size; see `tiles`.
4. Tasks return each text's link count and a spanning forest, whose connected components are the classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import add_text_columns, list_array, sanitize_text
from logweir.llm.circles import circles
from logweir.llm.minhash import Banding
from logweir.llm.tiles import (
    Tiling,
    blocks_needed,
    digest,
    broadcast_if_small,
    join_texts,
)
from logweir.llm.words import DictionaryEncodedWords
from logweir.scratch import keeps_only_its_result, materialize, materialize_counting

# Tiling may shuffle a text once per block in its bucket. Ranking its n-grams costs about as much as this many blocks.
MAX_BUCKET_BLOCKS = 8

_BUCKET_KEYS = ["band", "bucket"]


@keeps_only_its_result
def jaccard_classes(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    block_texts: int = 768,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates, returning one `doc_id, class_id, n_links` row per document.

    Two documents are linked if their sets of word `n`-grams have a Jaccard similarity of at least `threshold`.
    Words are split on ASCII whitespace, case is ignored, and n-grams are compared by 64-bit hash. A class is a
    connected component, identified by its minimum id. There are no false positives. A pair exactly at the threshold
    is found with probability `recall`, and more similar pairs more reliably, using up to `max_hashes` MinHash values.
    `block_texts` bounds the work per task and does not affect the result. If `count_links` is false, `n_links` is
    omitted and the same classes are found without comparing texts that are already connected.

    A text with fewer than `n` words is a single n-gram, so null and blank texts are all linked to each other. Rows
    are deduplicated by `doc_id`, keeping the text with the lowest digest, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    signatures = materialize(_compute_signatures(texts, n, banding))
    by_digest = signatures.groupBy("digest").agg(
        F.min(F.struct("doc_id", "size", "bands")).alias("first"), F.count("*")
    )
    unique_docs = materialize(
        by_digest.toDF("digest", "first", "copies").select(
            "digest", "copies", "first.*"
        )
    )

    assignments = _assign_buckets(texts, unique_docs, n, threshold, block_texts)
    tiling = Tiling(
        texts,
        _candidates(assignments, unique_docs, banding.bands),
        banding.bands,
        n,
        threshold,
        block_texts,
    )
    components = tiling.classes_with_counts() if count_links else tiling.classes()

    copy_counts = unique_docs.selectExpr(
        "digest", "doc_id AS node", "copies - 1 AS n_copies"
    )
    duplicates = copy_counts.join(components, "node", "left").filter(
        "n_copies > 0 OR component IS NOT NULL"
    )
    n_links = (
        [(F.zeroifnull("n_copies") + F.zeroifnull("n_near")).alias("n_links")]
        if count_links
        else []
    )
    with_components = signatures.select("doc_id", "digest").join(
        duplicates, "digest", "left"
    )
    return with_components.select(
        "doc_id", F.coalesce("component", "node", "doc_id").alias("class_id"), *n_links
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate class. `options` are passed to `jaccard_classes`.

    All columns are preserved. Rows are deduplicated by `doc_id`, except that all rows with a null id are kept.
    """
    classes = jaccard_classes(documents, count_links=False, **options)
    near_duplicates = classes.filter("doc_id != class_id").selectExpr(
        "doc_id", "false AS stays"
    )
    repeated_ids = (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .dropna()
        .selectExpr("doc_id", "true AS stays")
    )
    flagged_ids, n_flagged = materialize_counting(
        near_duplicates.union(repeated_ids)
        .groupBy("doc_id")
        .agg(F.min("stays").alias("stays"))
    )
    flagged_ids = flagged_ids.withColumnRenamed("doc_id", "id")
    join_condition = documents["doc_id"] == flagged_ids["id"]
    unflagged_docs = documents.join(
        broadcast_if_small(flagged_ids, n_flagged), join_condition, "anti"
    )
    if flagged_ids.filter("stays").isEmpty():
        return unflagged_docs
    repeated_docs = documents.join(
        broadcast_if_small(flagged_ids.filter("stays"), n_flagged),
        join_condition,
        "semi",
    )
    with_digest = repeated_docs.select(
        "doc_id", digest(sanitize_text()), F.struct("*").alias("row")
    )
    return unflagged_docs.union(
        with_digest.groupBy("doc_id")
        .agg(F.min_by("row", "digest").alias("row"))
        .select("row.*")
    )


def _compute_signatures(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Return one `doc_id, digest, size, bands` row per id."""

    def compute_band_hashes(batch: pa.Array) -> dict:
        hashes = banding.hashes(*DictionaryEncodedWords.of(batch).ngram_hashes(n))
        return {
            "bands": list_array(
                np.arange(len(batch) + 1) * banding.bands, hashes.ravel()
            )
        }

    signature = F.struct(
        digest(F.col("text")), F.octet_length("text").alias("size"), "bands"
    ).alias("signature")
    signatures = add_text_columns(
        texts, "bands ARRAY<BIGINT>", compute_band_hashes
    ).select("doc_id", signature)
    return (
        signatures.groupBy("doc_id")
        .agg(F.min("signature").alias("signature"))
        .select("doc_id", "signature.*")
    )


def _assign_buckets(
    texts: DataFrame, unique_docs: DataFrame, n: int, threshold: float, block_texts: int
) -> DataFrame:
    """Return `doc_id, band, anchor` for each text in a shared bucket, splitting oversized buckets with `circles`."""
    entries = unique_docs.select(
        "doc_id", "size", F.posexplode("bands").alias(*_BUCKET_KEYS)
    )
    shared_buckets, n_shared = _find_shared_buckets(entries, block_texts)
    oversized = shared_buckets.filter(F.col("blocks") > MAX_BUCKET_BLOCKS).select(
        _BUCKET_KEYS
    )
    if not (n_oversized := oversized.count()):
        return _join_bucket_anchors(entries, shared_buckets, n_shared)

    oversized = broadcast_if_small(oversized, 2 * n_oversized)
    skewed_entries = materialize(entries.join(oversized, _BUCKET_KEYS, "semi"))
    members, n_members = materialize_counting(
        unique_docs.select("doc_id", "digest").join(skewed_entries, "doc_id", "semi")
    )
    with_groups = skewed_entries.join(
        circles(join_texts(members, 3 * n_members, texts), n, threshold), "doc_id"
    )
    rebucketed = materialize(
        with_groups.withColumn("bucket", F.xxhash64("bucket", "circle"))
    )
    regular_assignments = _join_bucket_anchors(
        entries.join(oversized, _BUCKET_KEYS, "anti"), shared_buckets, n_shared
    )
    return regular_assignments.union(
        _join_bucket_anchors(rebucketed, *_find_shared_buckets(rebucketed, block_texts))
    )


def _find_shared_buckets(entries: DataFrame, block_texts: int) -> tuple[DataFrame, int]:
    """Return `band, bucket, anchor, blocks` for buckets with multiple texts, and the number of such buckets."""
    buckets = entries.groupBy(_BUCKET_KEYS).agg(
        F.min("doc_id").alias("anchor"),
        blocks_needed(block_texts).alias("blocks"),
        F.count("*").alias("texts"),
    )
    return materialize_counting(buckets.filter("texts > 1").drop("texts"))


def _join_bucket_anchors(
    entries: DataFrame, shared_buckets: DataFrame, n_shared: int
) -> DataFrame:
    return entries.join(
        broadcast_if_small(shared_buckets.drop("blocks"), 3 * n_shared), _BUCKET_KEYS
    ).select("doc_id", "band", "anchor")


def _candidates(
    assignments: DataFrame, unique_docs: DataFrame, n_bands: int
) -> DataFrame:
    """Return the documents that share a bucket, with `anchors`: one anchor per band, or null for singleton buckets."""
    by_doc = assignments.groupBy("doc_id")
    anchor_maps = by_doc.agg(
        F.map_from_entries(F.collect_list(F.struct("band", "anchor"))).alias("by_band")
    )
    anchors = F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda band: F.col("by_band")[band]
    )
    return anchor_maps.select("doc_id", anchors.alias("anchors")).join(
        unique_docs.drop("bands"), "doc_id"
    )
