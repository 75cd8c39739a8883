"""Predefined corpus pipelines over a directory of Parquet tables, each a function of `(spark, data_dir)`.

Where an operator's output is large, such as token ids, the pipeline returns digests that can be used to verify it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm import (
    bpe,
    chat,
    jaccard,
    licenses,
    neighbours,
    packing,
    quality_rules,
    token_files,
    toxicity,
    weak_labels,
)
from logweir.llm.batches import split_batches
from logweir.llm.tokens import tokenizer_path
from logweir.scratch import new_scratch_path
from logweir.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: `documents`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the location of each document piece."""
    return list_pieces(pack(read_corpus_table(spark, data_dir, "documents")))


def pack(documents: DataFrame) -> DataFrame:
    return packing.pack_documents(
        documents, tokenizer_path(TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a checksum of the token ids stored at its offset."""
    ids_expr = "substring(ids, CAST(4 * piece.offset + 1 AS INT), CAST(4 * piece.length AS INT))"
    pieces_expr = f"inline(transform(pieces, piece -> named_struct('piece', piece, 'ids_crc32', crc32({ids_expr}))))"
    return sequences.selectExpr("sequence_id", pieces_expr).select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "terms",
        "neighbours",
    )


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the labels, and return each document's statistics and the rule that rejects it, if any."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rules = quality_rules.fit_quality_rules(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.apply_quality_rules(documents, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


# The columns of `quality_verdicts` that do not depend on learned rules.
BASE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS run FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 7 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place - 7, place + 1)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and the text under the loss mask back out, and return digests of both.

    Hashing is sequential, so a single task streams through all parts of a conversation in small batches.
    """
    spark_schema = StructType.fromDDL(
        "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, formatted_chars LONG, "
        "rewrites_history BOOLEAN"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in split_batches(batches, "formatted")
            for row in batch.to_pylist()
        )
        digests = (
            {"conv_id": conv_id, **_compute_digests(group)}
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    formatted = chat.format_conversations(turns).repartition("conv_id")
    return formatted.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    ).mapInArrow(digest_partition, spark_schema)


def _compute_digests(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted = part["formatted"]
        messages = chat.parse_tagged(formatted)
        loss_spans = (
            formatted[turn["content_start"] : turn["content_end"]]
            for turn in part["turns"]
            if turn["loss"]
        )
        loss_text = "".join(map(chat.unescape, loss_spans))
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(messages)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= part["rewrites_history"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def weak_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a weakly supervised classifier, trained on heuristics instead of labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = weak_labels.fit_quality_model(documents)
    return weak_labels.score_quality(documents, model).select("doc_id", "score", "kept")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of similar documents."""
    return jaccard.jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read them back and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, path, tokenizer_path(TOKENIZER_FILE), END_ID
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the span and wording differences of every notice."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "findings")
