"""Tests that token files round-trip losslessly."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import pfor, plans, token_files
from logweir.llm.batches import lengths_to_offsets
from logweir.session import default_settings
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import inject_task_failures
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def build_token_stream_rows(rows, tokenize):
    """Yield `(doc_id, start, n_tokens, ids)` for each row. The input must already be sorted."""
    start = 0
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 2], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 1500),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 0.01, 0.2]),
    st.integers(0, 9),
)
def test_blocks_round_trip_for_any_bit_width_and_outliers(
    count, base_bits, outlier_bits, outlier_fraction, seed
):
    rng = np.random.default_rng(seed)
    upper_bounds = np.where(
        rng.random(count) < outlier_fraction, 1 << outlier_bits, 1 << base_bits
    )
    values = (rng.integers(upper_bounds) + seed).astype(np.uint32)
    words, sizes = pfor.encode_blocks(values)
    assert (
        pfor.decode_blocks(words, lengths_to_offsets(sizes)[:-1])[:count] == values
    ).all()


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK) % 16
    values[[3, 200]] = 2_000_000
    words, _ = pfor.encode_blocks(values)
    assert (words[0], *divmod(words[1], 256)) == (1_000_000, 2, 4)
    assert len(words) == 2 + pfor.BLOCK * 4 // 32 + 2


def test_reader_supports_range_reads_and_rejects_truncated_shard():
    rng = np.random.default_rng(1)
    buffer = io.BytesIO()
    token_arrays = [
        rng.integers(50_000, size=size).astype("<u4") for size in (3, 700, 1, 320)
    ]
    batches = (
        (pa.array([doc_id]), np.array([0, len(ids)]), ids)
        for doc_id, ids in enumerate(token_arrays)
    )
    assert token_files.write_token_shard(buffer, batches) == (4, 1024)
    reader = token_files.TokenShardReader(buffer)
    stream = np.concatenate(token_arrays)
    for start, stop in (
        (0, 1024),
        (0, 0),
        (255, 257),
        (256, 512),
        (1023, 1024),
        (1024, 1024),
    ):
        assert reader.tokens(start, stop).tolist() == stream[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        token_files.TokenShardReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_edge_case_rows_are_sorted_across_shards_despite_task_failures(
    spark, tmp_path, vocabulary, library_ids
):
    rng = random.Random(2)
    path = tmp_path / "token files"
    rows = [
        (None, "no id"),
        (-5, prose(rng, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
    ]
    rows += [(2**40 + i, prose(rng, 30)) for i in range(100)]
    docs_df = add_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))),
        "ids",
        "start",
        "file",
        "place",
        "end",
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            inject_task_failures(docs_df), str(path), vocabulary, end_id=2
        )
    assert len(list(path.glob("shards/*.pfor"))) > 2
    (path / "shards" / "0-left-by-a-lost-executor.pfor").write_bytes(b"half a shard")
    assert_rows_equal(
        token_files.read_token_files(spark, str(path)),
        build_token_stream_rows(rows, library_ids),
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, str(path), vocabulary, end_id=2)


def test_large_partition_is_split_into_multiple_shards(
    spark, tmp_path, vocabulary, library_ids
):
    rows = [(doc_id, "a b" + " " * 3_000_000) for doc_id in range(3)]
    token_files.write_token_files(
        documents(spark, rows),
        str(tmp_path / "t"),
        vocabulary,
        end_id=2,
        shard_tokens=2,
    )
    assert len(list(tmp_path.glob("t/shards/*.pfor"))) == 3
    expected = build_token_stream_rows(
        ((doc_id, "a b") for doc_id in range(3)), library_ids
    )
    assert_rows_equal(
        token_files.read_token_files(spark, str(tmp_path / "t")), expected
    )


def test_empty_input_produces_no_rows(spark, tmp_path, vocabulary):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path / "t"), vocabulary, end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path / "t")).collect() == []


def test_sample_documents_round_trip_with_matching_checksums(
    spark, sample_dir, library_ids
):
    doc_rows = sorted(
        collect_rows(
            plans.read_corpus_table(spark, sample_dir, "documents").select(
                "doc_id", "text"
            )
        )
    )
    expected = (
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in build_token_stream_rows(doc_rows, library_ids)
    )
    assert_rows_equal(plans.stored_tokens(spark, sample_dir), expected)
