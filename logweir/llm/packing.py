"""Pack documents into training sequences with online sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.batches import flatten_lists, split_batches, sanitize_text
from logweir.llm.tokens import Encoder, make_encoder_factory, append_end_ids

SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, ids BINARY, "
    "pieces ARRAY<STRUCT<doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)
# To bound memory usage, a task flushes its open windows once their total capacity reaches this many tokens.
OPEN_TOKENS = 16 << 20
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    max_padding: float = 0.002,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, as rows of `sequence_id, n_tokens, ids, pieces`.

    Each `text` is tokenized and terminated with `end_id`. It fills as many whole sequences as it can, and
    `SumOfSquaresPacker` places the remainder as one piece. Documents are split further only to fill windows that
    are flushed with a padding ratio above `max_padding`; set it to 1 to disable this. `ids` holds little-endian
    unsigned 32-bit integers, padded to `capacity` with `pad_id` unless the token count is a power of two.
    `pieces` maps each document's token range to its offset in the sequence.

    Partitions are packed independently, which avoids a shuffle, and in `doc_id` order, which makes task retries
    deterministic. Sequence ids are unique but not consecutive.

    Null or empty text produces only the end id. Every row is treated as a document, even if its `doc_id` is null or
    duplicated. Other columns are ignored, and an empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequence_ids = count(first_batch["partition"][0].as_py() << 32)
        tokenized = _tokenize_batches(
            chain([first_batch], batches), get_encoder(), end_id
        )
        del first_batch
        windows = pack_windows(tokenized, capacity, max_padding)
        while window_batch := list(islice(windows, _TOKENS_PER_BATCH // capacity + 1)):
            rows = [
                _build_sequence_row(next(sequence_ids), window, capacity, pad_id)
                for window in window_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def pack_windows(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[Window]:
    """Pack a stream of documents, yielding each window as soon as it is full."""
    packer = SumOfSquaresPacker(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        # Copy the ids so that an open window does not keep the entire source batch in memory.
        if full_window := packer.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if packer.open_count * capacity >= OPEN_TOKENS:
            yield from _compact_windows(
                packer.open_windows(), capacity, max_padding * packer.placed_tokens
            )
            packer = SumOfSquaresPacker(capacity)
    yield from _compact_windows(
        packer.open_windows(), capacity, max_padding * packer.placed_tokens
    )


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimize the sum of squared open-window counts per fill level.

    This keeps a few windows open at many different levels, so later pieces often find an exact fit.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.open_count = self.placed_tokens = 0
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for `size` tokens, preferring the fullest on ties; 0 means a new window."""
        sources = self.counts[: self.capacity - size + 1]
        targets = self.counts[size:]
        # Removing a window from a level with n windows changes the sum by 1 - 2n; adding one changes it by 2n + 1.
        deltas = np.where(
            sources > 0, 2 * (targets - sources + 1), np.iinfo(np.int32).max
        )
        deltas[0] = 2 * targets[0] + 1
        # Full windows are not counted.
        deltas[-1] -= 1
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window, and return the window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        self.placed_tokens += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        self.open_count += 1
        return None

    def open_windows(self) -> list[Window]:
        """Return the partially filled windows in ascending order of fill level."""
        return [
            window for level in sorted(self._windows) for window in self._windows[level]
        ]

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.open_count -= 1
        return self._windows[level].pop()


def _compact_windows(
    sorted_windows: list[Window], capacity: int, allowed_padding: float
) -> Iterator[Window]:
    """Redistribute the emptiest windows into the largest gaps while padding is too high and a window can be removed.

    `sorted_windows` must be in ascending order of fill level.
    """
    windows = deque(sorted_windows)
    padding = sum(capacity - _count_tokens(window) for window in windows)
    while padding > allowed_padding and padding >= capacity:
        pending_pieces = windows.popleft()
        padding -= capacity
        while pending_pieces:
            free_capacity = capacity - _count_tokens(windows[0])
            head, remainder = pending_pieces.pop().cut(free_capacity)
            windows[0].append(head)
            if len(remainder.ids):
                pending_pieces.append(remainder)
            if len(head.ids) == free_capacity:
                yield windows.popleft()
    yield from windows


def _count_tokens(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[Piece]:
    for batch in split_batches(batches):
        offsets, ids = append_end_ids(*flatten_lists(encode(batch["text"])), end_id)
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
        ):
            yield Piece(doc_id, len(token_ids), 0, token_ids)


def _build_sequence_row(
    sequence_id: int, window: Window, capacity: int, pad_id: int
) -> dict:
    n_tokens = _count_tokens(window)
    offset = 0
    pieces = []
    ids = np.full(n_tokens if n_tokens.bit_count() == 1 else capacity, pad_id, "<u4")
    for piece in window:
        ids[offset : offset + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids.tobytes(),
        "pieces": pieces,
    }
