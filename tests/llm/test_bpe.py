"""Tests that byte-pair encoding exactly matches the `tokenizers` library."""

from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import bpe, plans
from logweir.llm.tokens import (
    CachedWordEncoder,
    make_encoder_factory,
    read_tokenizer_json,
    tokenizer_path,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.Codec(read_tokenizer_json(path))


def test_merge_symbols_skips_stale_entries_and_prefers_leftmost_pair():
    a, b, c, bc, ab, aa = range(6)
    ranks = {(b, c): 0, (a, b): 1, (a, a): 2}
    merged_ids = [bc, ab, aa]
    assert bpe.merge_symbols([a, b, c], ranks, merged_ids) == [a, bc]
    assert bpe.merge_symbols([a] * 5, ranks, merged_ids) == [aa, aa, a]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.text(max_size=8) | st.sampled_from(EDGE_CASE_TEXTS[1:10]), max_size=6
        ).map("".join),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(doc_tokens, skip_special_tokens=False) for doc_tokens in expected
    ]


def test_library_encoder_handles_significant_whitespace(spark, path, library):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = make_encoder_factory(spark, path)()(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    rng = random.Random(1)
    encode = CachedWordEncoder(encode_as_bytes, capacity=50)
    for _ in range(20):
        texts = [prose(rng, 40), "", prose(rng, 9)]
        assert encode(pa.array(texts)).to_pylist() == [
            list("".join(text.split()).encode()) for text in texts
        ]


def test_round_trip_of_edge_case_rows_preserves_other_columns(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(2), 50_000)]
    df = add_conflicting_columns(
        documents(spark, ((7, text) for text in texts)), "ids", "decoded", "extra"
    )
    decoded_df = bpe.decode(bpe.encode(df, path), path)
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_rows(
        decoded_df.select("doc_id", "text", "extra", "ids", "decoded")
    ) == [
        (
            7,
            text,
            "the caller's",
            doc_tokens,
            library.decode(doc_tokens, skip_special_tokens=False),
        )
        for text, doc_tokens in zip(texts, expected_ids, strict=True)
    ]
    assert bpe.encode(df.limit(0), path).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, path, library):
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 127],)], "ids ARRAY<INT>"
    )
    assert [row.decoded for row in bpe.decode(df, path).collect()] == [
        "",
        "",
        library.decode([64, 127]),
    ]


def test_encode_rejects_unsupported_tokenizer_config(spark, vocabulary, tmp_path):
    config = json.loads(Path(vocabulary).read_text())
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_sample_document_digests_match_reference_tokenizer(
    spark, sample_dir, vocabulary, library_ids
):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text, *_ in collect_rows(
        plans.read_corpus_table(spark, sample_dir, "documents")
    ):
        ids = library_ids(text)
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_rows_equal(plans.bpe_round_trip(spark, sample_dir), expected)
