"""Binary storage for a corpus as a single stream of token ids, with random access to any range.

A dataset directory contains `shards/*.pfor` and `manifest`, a Parquet table of the shards and their stream offsets.
A shard consists of encoded blocks (see `pfor`) followed by an index of little-endian signed 64-bit integers:

    block offsets, in words | document offsets, in tokens | document ids | null id flags | block count, document count

Both offset arrays include the end offset of their last item. The file ends with `MAGIC`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.folders import HadoopPath
from logweir.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
    split_batches,
    sanitize_text,
)
from logweir.llm.pfor import BLOCK, WORD, decode_blocks, encode_blocks
from logweir.llm.tokens import make_encoder_factory, append_end_ids
from logweir.operators.ordered import add_running_aggregate
from logweir.scratch import materialize

MAGIC = b"PFORIDS1"
MANIFEST_SCHEMA = "file STRING, start BIGINT, n_tokens BIGINT, n_documents BIGINT"

_INT64_DTYPE = np.dtype("<i8")
_TOKENS_PER_READ = 1 << 20
_PARTITIONS_PER_BLOCK = 1024

# A batch of consecutive documents: (document ids, token offsets, token ids).
TokenBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 256 << 20,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    `path` must be new and on a file system accessible to both Spark and PyArrow. A shard is closed at the end of its
    partition or soon after reaching `shard_tokens`. Each task attempt writes uniquely named files. The manifest is
    written last and lists only files from successful attempts, so executor loss causes no data loss or duplication.

    A null or empty text produces only `end_id`. Every row is written as a document: null ids sort first, and
    duplicate ids are ordered by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    shards_uri = (HadoopPath.of(spark, path).claim() / "shards").make_folder().uri
    get_encoder = make_encoder_factory(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = (
            (
                batch["doc_id"],
                *append_end_ids(*flatten_lists(get_encoder()(batch["text"])), end_id),
            )
            for batch in split_batches(batches)
        )
        file_system, root = FileSystem.from_uri(shards_uri)
        for first_batch in token_batches:
            file_name = f"{first_batch[0][0]}-{uuid.uuid4().hex}.pfor"
            with file_system.open_output_stream(f"{root}/{file_name}") as file:
                n_documents, n_tokens = write_token_shard(
                    file, _take_runs(shard_tokens, chain([first_batch], token_batches))
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_tokens": [n_tokens],
                    "n_documents": [n_documents],
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(
        write_partition, "file STRING, n_tokens BIGINT, n_documents BIGINT"
    )
    block = F.floor(F.spark_partition_id() / _PARTITIONS_PER_BLOCK)
    shards = materialize(
        shards.withColumns({"place": F.monotonically_increasing_id(), "block": block})
    )
    with_offsets = add_running_aggregate(
        shards, [], F.col("place"), F.col("block"), "n_tokens", F.sum, "end"
    )
    with_offsets.selectExpr(
        "file", "`end` - n_tokens AS start", "n_tokens", "n_documents"
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids` (32-bit little-endian)."""
    shards_uri = (HadoopPath.of(spark, path) / "shards").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{shard['file']}") as file:
                yield from TokenShardReader(file).documents(shard["start"])

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def write_token_shard(file: BinaryIO, batches: Iterable[TokenBatch]) -> tuple[int, int]:
    """Stream `batches` to a single shard and return its document and token counts."""
    block_sizes, lengths, doc_ids, null_flags = (
        [np.zeros(0, np.int64)] for _ in range(4)
    )

    def write_blocks(values: np.ndarray) -> None:
        if len(values):
            words, sizes = encode_blocks(values)
            file.write(words.tobytes())
            block_sizes.append(sizes)

    buffer = np.zeros(0, WORD)
    for batch_doc_ids, offsets, ids in batches:
        lengths.append(np.diff(offsets))
        doc_ids.append(batch_doc_ids.fill_null(0).to_numpy().copy())
        null_flags.append(batch_doc_ids.is_null().to_numpy(zero_copy_only=False))
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK * BLOCK])
        write_blocks(full_blocks)
    write_blocks(buffer)

    block_offsets = lengths_to_offsets(np.concatenate(block_sizes))
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    index = np.concatenate(
        [
            block_offsets,
            doc_offsets,
            *doc_ids,
            *null_flags,
            [len(block_offsets) - 1, len(doc_offsets) - 1],
        ]
    )
    file.write(index.astype(_INT64_DTYPE).tobytes() + MAGIC)
    return len(doc_offsets) - 1, int(doc_offsets[-1])


class TokenShardReader:
    """Random-access reader for a shard in any seekable binary file. Training data loaders can use it without Spark."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(-2 * _INT64_DTYPE.itemsize - len(MAGIC), 2)
        index_end, footer = file.tell(), file.read()
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete shard of token ids")
        n_blocks, n_documents = np.frombuffer(footer, _INT64_DTYPE, 2).tolist()
        section_ends = np.cumsum(
            [n_blocks + 1, n_documents + 1, n_documents, n_documents]
        )
        index = self._read(
            index_end - section_ends[-1] * _INT64_DTYPE.itemsize,
            section_ends[-1],
            _INT64_DTYPE,
        )
        self._block_starts, self.starts, doc_ids, null_flags = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=null_flags > 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in `[start, stop)`, reading only the blocks that contain them."""
        block_offsets = self._block_starts[start // BLOCK : -(-stop // BLOCK) + 1]
        words = self._read(
            block_offsets[0] * WORD.itemsize, block_offsets[-1] - block_offsets[0], WORD
        )
        return decode_blocks(words, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK :
        ][: stop - start]

    def documents(self, shard_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield record batches in the `read_token_files` schema for a shard at stream offset `shard_start`."""
        lengths = np.diff(self.starts)
        for chunk in slice_by_size(lengths, _TOKENS_PER_READ):
            doc_offsets = self.starts[chunk]
            ids = np.split(
                self.tokens(doc_offsets[0], self.starts[chunk.stop]),
                doc_offsets[1:] - doc_offsets[0],
            )
            metadata = {
                "doc_id": self.doc_ids[chunk],
                "start": shard_start + doc_offsets,
                "n_tokens": lengths[chunk],
            }
            yield pa.record_batch(
                {**metadata, "ids": [doc_tokens.tobytes() for doc_tokens in ids]}
            )

    def _read(self, position: int, count: int, dtype: np.dtype) -> np.ndarray:
        self._file.seek(int(position))
        return np.frombuffer(self._file.read(int(count) * dtype.itemsize), dtype)


def _take_runs(
    token_budget: int, batches: Iterator[TokenBatch]
) -> Iterator[TokenBatch]:
    """Yield batches until their total token count reaches or exceeds `token_budget`."""
    for batch in batches:
        yield batch
        if (token_budget := token_budget - len(batch[2])) <= 0:
            return
