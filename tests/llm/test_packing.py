"""Tests that sequence packing preserves all tokens, limits padding and follows the sum-of-squares heuristic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from logweir.llm import packing, plans
from logweir.llm.packing import Piece, SumOfSquaresPacker
from tests.compare import collect_rows
from tests.faults import inject_task_failures
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def test_piece_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(1), 24
    packer, level_counts = SumOfSquaresPacker(capacity), Counter()

    def simulate_placement(level, size):
        counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {level: count for level, count in counts.items() if level < capacity}
        )

    for piece in make_pieces(rng.choices([2, 5, 7, 9, 13, 17, 24], k=3000)):
        size = len(piece.ids)
        feasible_levels = [
            level for level in {0, *level_counts} if level + size <= capacity
        ]
        best_level = min(
            feasible_levels,
            key=lambda level, size=size: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        assert (packer.place(piece) is not None) == (best_level + size == capacity)
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize("max_padding", [0, 0.01, 1])
@pytest.mark.parametrize("choices", [range(1, 200), [40], [1], [64, 128, 129]])
def test_every_token_is_packed_into_exactly_one_window(
    monkeypatch, choices, max_padding
):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 64 * 300)
    sizes = random.Random(2).choices(choices, k=1000)
    windows = list(packing.pack_windows(make_pieces(sizes), 64, max_padding))
    pieces = sorted(
        (piece for window in windows for piece in window),
        key=lambda piece: (piece.doc_id, piece.start),
    )
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert np.concatenate([piece.ids for piece in pieces]).tolist() == [
        n for size in sizes for n in range(size)
    ]
    assert max(sum(len(piece.ids) for piece in window) for window in windows) <= 64
    if max_padding == 1:
        assert len(pieces) == sum(-(-size // 64) for size in sizes)
    else:
        assert len(windows) <= (1 + max_padding) * sum(sizes) / 64 + 4


def test_sequences_preserve_edge_case_token_ids_despite_task_failures(
    spark, vocabulary, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (-1, prose(random.Random(3), 3000)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "ids", "pieces", "partition", "sequence_id"
    )
    sequences_df = packing.pack_documents(
        docs_df, vocabulary, end_id=2, capacity=96, pad_id=9
    )
    actual = defaultdict(list)
    sequence_rows = collect_rows(sequences_df)
    for _, n_tokens, token_bytes, pieces in sequence_rows:
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (96 - n_tokens)
        )
        assert [piece["offset"] for piece in pieces] + [n_tokens] == [
            0,
            *np.cumsum([p["length"] for p in pieces]),
        ]
        for piece in pieces:
            piece_tokens = ids[piece["offset"] :][: piece["length"]]
            actual[piece["doc_id"], piece["doc_tokens"]] += enumerate(
                piece_tokens, piece["start"]
            )

    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id, len(library_ids(text)) + 1] += enumerate(
            [*library_ids(text), 2]
        )
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    assert len({row[0] for row in sequence_rows}) == len(sequence_rows)
    assert (
        collect_rows(inject_task_failures(sequences_df))
        == collect_rows(sequences_df.coalesce(1))
        == sequence_rows
    )
    assert (
        packing.pack_documents(docs_df.limit(0), vocabulary, end_id=2).collect() == []
    )


def test_sample_documents_are_packed_losslessly_with_little_padding(
    spark, sample_dir, library_ids
):
    doc_rows = collect_rows(
        plans.read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: np.array([*library_ids(text), 2], "<u4") for doc_id, text in doc_rows
    }
    pieces_pdf = plans.packed_pieces(spark, sample_dir).toPandas()
    for piece in pieces_pdf.itertuples():
        assert (
            zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
            == piece.ids_crc32
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pdf = pieces_pdf.sort_values([group_col, offset_col])
        assert (
            sorted_pdf.groupby(group_col).length.cumsum() - sorted_pdf.length
            == sorted_pdf[offset_col]
        ).all()
    assert pieces_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequence_lengths = pieces_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 4096 and sequence_lengths.mean() >= 0.99 * 4096
