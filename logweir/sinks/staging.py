"""Idempotent writes that stage rows before making them visible to readers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from logweir.folders import ScratchDirectory, HadoopPath

_COMPLETE = "_COMPLETE"
_PARALLEL_MOVES = 16


def list_completed_writes(parent: HadoopPath) -> list[HadoopPath]:
    """List the completed write directories under `parent`, oldest first, excluding interrupted attempts."""
    return [
        write_dir for write_dir in parent.children() if (write_dir / _COMPLETE).exists()
    ]


def stage_once(
    rows: DataFrame,
    parent: HadoopPath,
    write_id: str,
    partition_by: str | None = None,
    before_completion: Callable[[HadoopPath], None] | None = None,
    **options: str,
) -> HadoopPath:
    """Write `rows` to a new numbered directory under `parent`, unless `write_id` is already fully staged.

    `options` are passed to Spark's writer and may override `format`, which defaults to Parquet.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", write_id):
        raise ValueError(
            f"the write id {write_id!r} must consist of letters, digits, underscores and dashes"
        )
    existing_writes = [
        (staging_dir, *staging_dir.name.split("-", 1))
        for staging_dir in parent.children()
    ]
    for staging_dir, _, existing_id in existing_writes:
        if existing_id == write_id and (staging_dir / _COMPLETE).exists():
            return staging_dir
    seq_num = 1 + max((int(seq_num) for _, seq_num, _ in existing_writes), default=0)
    staging_dir = (parent / f"{seq_num:012}-{write_id}").claim()
    rows.write.save(
        str(staging_dir),
        mode="append",
        partitionBy=partition_by,
        **{"format": "parquet", **options},
    )
    if before_completion:
        before_completion(staging_dir)
    (staging_dir / _COMPLETE).make_folder()
    return staging_dir


def append_files(
    rows: DataFrame,
    output_dir: HadoopPath,
    write_id: str | None = None,
    partition_by: str | None = None,
    plain_names: bool = False,
    **options: str,
) -> HadoopPath:
    """Append `rows` as files in `output_dir`. Retrying with the same `write_id` only completes the original write.

    With `partition_by`, partition directories are named `<column>=<value>`, or `<value>` if `plain_names` is set.
    Returns the emptied staging directory, which serves as the commit marker.
    """
    staging_dir = stage_once(
        rows,
        output_dir / "_appends",
        write_id or uuid.uuid4().hex,
        partition_by,
        **options,
    )
    targets = {staging_dir: output_dir}
    if partition_by:
        names = {
            path: path.name.partition("=")[2] if plain_names else path.name
            for path in staging_dir.children()
        }
        targets = {
            path: (output_dir / name).make_folder() for path, name in names.items()
        }
    move_files(targets)
    return staging_dir


def move_files(targets: Mapping[HadoopPath, HadoopPath]) -> None:
    """Move each source directory's files to its target, in parallel because object stores move by copying."""
    moves = {
        file: target / file.name
        for source, target in targets.items()
        for file in source.children()
    }
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(HadoopPath.move_to, moves, moves.values()))


def is_retry(staging_dir: HadoopPath) -> bool:
    """Return whether `stage_once` found `staging_dir` already complete and skipped evaluating its DataFrame."""
    return not isinstance(staging_dir, ScratchDirectory)
