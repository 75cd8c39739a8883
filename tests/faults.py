"""Fault injection helpers that make a job fail at a chosen point."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame


@contextmanager
def crash_after(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise after its `call`th invocation completes, and assert that the block fails as a result."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise RuntimeError("staged crash")
        return result

    with patch.object(owner, method, failing_wrapper), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_first_attempt(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)
