"""Tests that each corpus pipeline stage removes exactly the documents it targets."""

from __future__ import annotations

import random

import corpus_pipeline
from logweir.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    insulting,
    junk,
    prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def test_stages_apply_in_order_and_preserve_extra_columns(spark, tmp_path, library_ids):
    rng = random.Random(1)
    clean = [(doc_id, prose(rng, rng.randint(100, 300))) for doc_id in range(200)] + [
        (200, prose(rng, 40_000))
    ]
    toxic = [(doc_id, insulting(rng, 80)) for doc_id in range(300, 380)]
    low_quality = [(doc_id, junk(rng, 80)) for doc_id in range(400, 480)] + [
        (490, None),
        (491, ""),
        (492, "too short"),
    ]
    duplicates = [
        (500 + doc_id, replace_random_words(rng, text, ["changed"] * (doc_id % 2)))
        for doc_id, text in clean[:30]
    ] + clean[:1]
    labels = [
        (doc_id, int(doc_id < 400), int(300 <= doc_id < 400))
        for doc_id, _ in clean + toxic[:70] + low_quality[:70]
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df = add_conflicting_columns(
        documents(spark, clean + toxic + low_quality + duplicates),
        "score",
        "kept",
        "n_words",
        "document",
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        filters,
        (clean + low_quality + duplicates, clean + duplicates, clean),
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert_rows_equal(
            docs_df, ((*row, *["the caller's"] * 4) for row in expected_rows)
        )
    token_counts_df = (
        pack(spark, docs_df, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert_rows_equal(
        token_counts_df,
        ((doc_id, len(library_ids(text)) + 1) for doc_id, text in clean),
    )


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
