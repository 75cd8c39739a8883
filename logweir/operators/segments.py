"""Order-dependent transformations on the lines of log segments.

Segments are partitioned into blocks of `BLOCK_BYTES`, so a single large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.tags import KERNEL_TAG, SYSLOG_TAG
from logweir.functions.text import contains_phrase
from logweir.functions.times import floor_div
from logweir.operators.joins import Lookup, lookup_join
from logweir.operators.ordered import add_lag_lead

BLOCK_BYTES = 1 << 20
COPIES_PER_CHUNK = 10_000

# `line_id` breaks ties when the same line was ingested twice.
LINE_ORDER = ("byte_offset", "line_id")
_REPEAT_NOTICE_PATTERN = r"\Alast message repeated ([0-9]{1,9}) times\z"


def unread_lines(lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the lines at or after their segment's saved read offset, adding that offset as `resumed_at`.

    The most recently saved offset is used even if it decreased, e.g. after a truncation. Ties use the largest offset.
    """
    latest_offsets = (
        positions.filter(F.col("read_bytes").isNotNull())
        .groupBy("segment_id")
        .agg(
            F.max(F.struct("saved_at", "read_bytes"))["read_bytes"].alias("resumed_at")
        )
    )
    with_offsets = lookup_join(lines, latest_offsets, ["segment_id"]).fillna(
        0, "resumed_at"
    )
    return with_offsets.filter(F.col("byte_offset") >= F.col("resumed_at"))


def join_continuation_lines(
    lines: DataFrame, block_bytes: int = BLOCK_BYTES, keep: Sequence[str] = ()
) -> DataFrame:
    """Reassemble multiline records, such as stack traces, into `line_id, line_count, record_text`.

    A line that starts with a space or a tab continues the previous record in the same segment. `keep` lists
    additional columns to take from each record's first line.
    """
    is_start = ~F.substring("line", 1, 1).isin(" ", "\t")
    fragments = lines.withColumns(
        {"starts": is_start, "line_count": F.lit(1), "record_text": F.col("line")}
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct(*LINE_ORDER, "record_text")))[
        "record_text"
    ]
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        F.array_join(sorted_texts, "\n").alias("record_text"),
    ]
    agg_exprs += [F.min_by(name, F.struct(*LINE_ORDER)).alias(name) for name in keep]
    return _merge_runs(fragments, agg_exprs, block_bytes).select(
        "line_id", "line_count", "record_text", *keep
    )


def resolve_repeat_notices(
    records: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Credit each `last message repeated N times` to the record before it, and drop the notices.

    Gives `line_id, ident, message, occurrences`. A notice that opens its segment refers to nothing.
    """
    digits = F.regexp_extract("message", _REPEAT_NOTICE_PATTERN, 1)
    repeats = F.when(F.col("ident").isNull() & (digits != ""), digits.cast("bigint"))
    flagged = records.withColumns(
        {"starts": repeats.isNull(), "occurrences": F.coalesce(repeats, F.lit(1))}
    )
    record_aggs = [
        F.max(F.when(F.col("starts"), F.col(name))).alias(name)
        for name in ("ident", "message")
    ]
    runs = _merge_runs(
        flagged, [*record_aggs, F.sum("occurrences").alias("occurrences")], block_bytes
    )
    return runs.filter("starts").select("line_id", "ident", "message", "occurrences")


def search_lines_with_context(
    lines: DataFrame, phrase: str, context: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return lines containing `phrase`, flagged `is_hit`, plus those within `context` lines in the same segment.

    An initial scan finds the segments with matches, so that only their lines are shuffled.
    """
    flagged = lines.withColumn("is_hit", contains_phrase(F.col("line"), phrase))
    if context == 0:
        return flagged.filter("is_hit")
    matching_segments = Lookup.store(
        flagged.filter("is_hit").select("segment_id").distinct()
    )
    candidates = matching_segments.join(flagged, ["segment_id"], "semi")
    offsets = {
        f"_hit_{context + offset}": offset
        for offset in range(-context, context + 1)
        if offset
    }
    block = floor_div(F.col("byte_offset"), block_bytes)
    with_neighbors = add_lag_lead(
        candidates, ["segment_id"], LINE_ORDER, [block], F.col("is_hit"), offsets
    )
    return with_neighbors.filter(F.greatest("is_hit", *offsets)).select(
        *flagged.columns
    )


def drop_mirrored_lines(
    lines: DataFrame, origin_tag: str = KERNEL_TAG, mirror_tag: str = SYSLOG_TAG
) -> DataFrame:
    """Union two sources into `source_host, tag, line`, deduplicating lines that a machine wrote to both.

    Each `origin_tag` line removes one identical `mirror_tag` line from the same machine, so genuine repeats are
    preserved. This uses counts rather than pairwise matching, and `origin_tag` lines pass through unchanged.
    """
    source_lines = lines.filter(F.col("tag").isin(origin_tag, mirror_tag)).select(
        "source_host", "tag", "line"
    )
    net_counts = source_lines.groupBy("source_host", "line").agg(
        F.sum(F.when(F.col("tag") == mirror_tag, 1).otherwise(-1)).alias("copies")
    )
    mirror_only = repeat_rows(net_counts, "copies").withColumn("tag", F.lit(mirror_tag))
    return source_lines.filter(F.col("tag") == origin_tag).unionByName(mirror_only)


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times. Large counts are split into chunks and repartitioned to avoid skew."""
    df = df.filter(F.col(count_col) > 0)
    chunk_numbers = F.explode(F.sequence(F.lit(1), floor_div(F.col(count_col), chunk)))
    full_chunks = (
        df.filter(F.col(count_col) >= chunk)
        .withColumn("_chunk", chunk_numbers)
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_chunk"
        )
        .drop("_chunk")
    )
    chunks = full_chunks.withColumn(count_col, F.lit(chunk)).unionByName(
        df.withColumn(count_col, F.col(count_col) % chunk)
    )
    return chunks.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    ).drop(count_col)


def _merge_runs(
    df: DataFrame, agg_exprs: Sequence[Column], block_bytes: int
) -> DataFrame:
    """Aggregate consecutive rows of a segment into runs, each beginning at a row where `starts` is true.

    Aggregation has two phases, so `agg_exprs` must support re-aggregating their own output. Runs are first merged
    within blocks. Only a block's last run and the rows before its first start can cross a block boundary, so
    only those are merged again per segment. Rows before a segment's first start form a separate run.
    """

    def aggregate_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*LINE_ORDER)
        runs = rows.withColumns(
            {
                "_run": F.count_if("starts").over(window),
                "_is_last": F.lead("line_id").over(window).isNull(),
            }
        )
        first_line = F.min(F.struct(*LINE_ORDER))
        return runs.groupBy(*keys, "_run").agg(
            *(first_line[name].alias(name) for name in LINE_ORDER),
            F.max("starts").alias("starts"),
            F.max("_is_last").alias("_is_last"),
            *agg_exprs,
        )

    with_blocks = df.withColumn("_block", floor_div(F.col("byte_offset"), block_bytes))
    block_runs = aggregate_runs(with_blocks, ["segment_id", "_block"]).drop("_block")
    is_complete = F.col("starts") & ~F.col("_is_last")
    return block_runs.filter(is_complete).unionByName(
        aggregate_runs(block_runs.filter(~is_complete), ["segment_id"])
    )
