"""Utilities for vectorized processing of text columns in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A task's working memory is a small multiple of this, or of its longest text.
SLICE_BYTES = 4 << 20

Built = TypeVar("Built")


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `SLICE_BYTES` of text, or a single oversized row."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _text_slices(batch[column])
    )


def add_text_columns(
    documents: DataFrame, schema: str, compute: Callable[[pa.Array], dict]
) -> DataFrame:
    """Add the columns in `schema` using `compute`, which maps an array of texts to a dict of columns by name.

    Only `text` is sent to Python, and there is no shuffle. Existing columns with the same names are replaced.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @F.arrow_udf(result_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _text_slices(texts):
                columns = compute(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    # Wrapping the UDF in a generator (`inline`) stops Spark from re-evaluating it for each filter on its result.
    return documents.drop(*result_schema.names).select(
        "*", F.inline(F.array(compute_udf(sanitize_text())))
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result for the job."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array, which must not contain nulls."""
    return (
        lengths_to_offsets(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of `values` between consecutive `offsets`. Empty segments reduce to 0."""
    is_nonempty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def count_pairs(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each 32-bit value per group. Return offsets, distinct values (ascending) and counts."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | values.astype(np.int64), return_counts=True
    )
    return (
        np.searchsorted(pairs, np.arange(n_groups + 1) << 32),
        pairs & 0xFFFFFFFF,
        counts,
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
