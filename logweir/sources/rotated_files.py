"""Split whole-file copies, plain or gzipped, into lines.

On a corrupt file, Spark's built-in gzip reader either fails the job or keeps the lines read so far. Here a
corrupt file produces no lines and is reported as rejected, so it can be copied again and reloaded without
duplicates. Python only decompresses and computes line offsets; splitting and parsing run in the JVM.
"""

from __future__ import annotations

import codecs
import gzip
import io
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.tags import SYSTEM_LOGS
from logweir.functions.text import split_lines
from logweir.operators.joins import lookup_join
from logweir.scratch import materialize

# Decompress in line-aligned chunks so that memory use does not depend on a file's uncompressed size.
CHUNK_BYTES = 16 << 10

_CHUNKS_PER_BATCH = 256
_ROTATION_SUFFIX_PATTERN = r"\.[0-9]+(?:\.gz)?\z"
_CHUNK_SCHEMA = pa.schema(
    {"chunk": pa.binary(), "byte_offset": pa.list_(pa.int64()), "reason": pa.string()}
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnpackedFiles(NamedTuple):
    """The files' other columns, with `byte_offset` and `line` for each line, or the `reason` why there are none."""

    lines: DataFrame
    rejects: DataFrame


def filter_system_logs(files: DataFrame) -> DataFrame:
    """Keep the copies of the system logs, current or rotated, and add their `tag`."""
    tags = F.create_map(
        *(F.lit(value) for entry in SYSTEM_LOGS.items() for value in entry)
    )
    tagged = files.withColumn(
        "tag",
        F.try_element_at(
            tags, F.regexp_replace("file_path", _ROTATION_SUFFIX_PATTERN, "")
        ),
    )
    return tagged.filter(F.col("tag").isNotNull())


def filter_rotated_system_logs(files: DataFrame) -> DataFrame:
    """Keep the rotated copies of the system logs, such as `syslog.1` and `kern.log.2.gz`."""
    return (
        filter_system_logs(files)
        .filter(F.col("file_path").rlike(_ROTATION_SUFFIX_PATTERN))
        .drop("tag")
    )


def unpack_files(files: DataFrame) -> UnpackedFiles:
    """Read and decompress each file's `content` once. Byte offsets refer to the decompressed file.

    Gzip is not splittable, and corruption may only be detected at the end of a file. Chunks are therefore
    materialized to shared storage, so the much more expensive parsing of valid files can run in parallel.
    """
    files_with_id = files.withColumn("_file", F.monotonically_increasing_id())
    chunk_exprs = (
        "CAST(NULL AS BINARY) AS chunk",
        "CAST(NULL AS ARRAY<BIGINT>) AS byte_offset",
        "STRING(NULL) AS reason",
    )
    chunks = materialize(
        files_with_id.mapInArrow(
            _unpack_batches,
            files_with_id.drop("content").selectExpr("*", *chunk_exprs).schema,
        )
    )
    rejects = chunks.filter(F.col("reason").isNotNull())
    metadata_cols = files.drop("content").columns
    valid_chunks = lookup_join(chunks, rejects.select("_file"), ["_file"], "anti")
    split_chunks = valid_chunks.withColumn(
        "line", split_lines(F.make_valid_utf8(F.col("chunk").cast("string")))
    )
    lines = split_chunks.select(
        *metadata_cols, F.inline(F.arrays_zip("byte_offset", "line"))
    )
    return UnpackedFiles(lines, rejects.select(*metadata_cols, "reason"))


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        contents = enumerate(zip(files["file_path"], files["content"], strict=True))
        rows = (
            (index, *chunk)
            for index, (path, content) in contents
            for chunk in _iter_chunks(path.as_py(), content.as_py())
        )
        while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
            file_indices, *columns = zip(*batch_rows, strict=True)
            batch = files.drop_columns("content").take(list(file_indices))
            for field, values in zip(_CHUNK_SCHEMA, columns, strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch


def _iter_chunks(
    file_path: str, content: bytes | None
) -> Iterator[tuple[bytes | None, np.ndarray | None, str | None]]:
    """Yield a file's line-aligned chunks with their line offsets, followed by an error record if reading fails."""
    if content is None:
        yield None, None, "the copy failed"
        return
    is_gzip = file_path.endswith(".gz")
    if is_gzip and not content:
        yield None, None, "damaged gzip data: the file is empty"
    stream = gzip.open(io.BytesIO(content)) if is_gzip else io.BytesIO(content)
    try:
        chunk = stream.read(CHUNK_BYTES).removeprefix(codecs.BOM_UTF8)
        while chunk:
            chunk += stream.readline()
            yield chunk, stream.tell() - len(chunk) + _find_line_offsets(chunk), None
            chunk = stream.read(CHUNK_BYTES)
    except (EOFError, OSError, zlib.error) as error:
        yield None, None, f"damaged gzip data: {error}"


def _find_line_offsets(chunk: bytes) -> np.ndarray:
    preceding_bytes = np.frombuffer(b"\n" + chunk[:-1], np.uint8)
    return np.flatnonzero(preceding_bytes == ord("\n"))
