"""Apply an arbitrary chat template to conversations and compute the spans for loss masking.

The template is treated as a black box from messages to a string, and is applied to each prefix of a conversation.
A turn's span is what it appends to the previous output; its content is the range that depends on the turn's text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.batches import SLICE_BYTES, split_batches, sanitize_text
from logweir.operators.ordered import add_running_aggregate
from logweir.scratch import materialize

FORMATTED_SCHEMA = (
    "conv_id BIGINT, block BIGINT, part BIGINT, formatted STRING, rewrites_history BOOLEAN, turns ARRAY<STRUCT<"
    "role: STRING, start: BIGINT, end: BIGINT, content_start: BIGINT, content_end: BIGINT, loss: BOOLEAN>>"
)
# Two placeholder texts that differ at both ends and that no template escapes or trims.
_PROBES = ("a", "z")


class Message(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn and its content in the output. End offsets are exclusive."""

    start: int
    end: int
    content_start: int
    content_end: int


class _Part(NamedTuple):
    """The messages of one output row, keyed by `conv_id, block, part`."""

    key: tuple
    messages: list[Message]


Template = Callable[[Sequence[Message]], str]


@dataclass(frozen=True)
class PerTurnTemplate:
    """A template that renders each message independently, so no turn can affect another turn's output."""

    render: Callable[[Message], str]

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(map(self.render, messages))


def _render_tagged_turn(message: Message) -> str:
    return f"<turn><role>{escape(message.role)}</role>{escape(message.text)}</turn>\n"


# The default template. Escaping `<` in roles and texts prevents tag injection.
render_tagged = PerTurnTemplate(_render_tagged_turn)


def parse_tagged(formatted: str) -> list[Message]:
    """Parse the output of `render_tagged` back into messages."""
    turns = re.findall("<turn><role>([^<]*)</role>([^<]*)</turn>\n", formatted)
    return [Message(unescape(role), unescape(text)) for role, text in turns]


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&amp;", "&")


def format_conversations(
    turns: DataFrame,
    template: Template = render_tagged,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Format `conv_id, turn, role, text` rows as `conv_id, block, part, formatted, rewrites_history, turns`.

    The `turns` column holds each turn's role, `Span`, and whether its content contributes to the loss.
    `rewrites_history` is true if adding a turn changes earlier output, so a model would see different context at
    inference time than in this training example. The spans still refer to `formatted`.

    A conversation of up to `max_turns` turns produces one row, regardless of turn numbering. Longer ones are split by
    position into blocks of that size. Turns with the same number share a block, which overflows into additional parts.
    Concatenating the rows in `block, part` order gives the template's output for the full conversation, and
    `rewrites_history` also applies to the full conversation. If the template reorders texts, it stays a single row.

    With a `PerTurnTemplate`, blocks are formatted in parallel. Any other template must render every prefix of the
    conversation, which runs in a single task and takes time quadratic in the conversation's length.

    Null roles and texts are treated as empty. Null turn numbers sort last. Turns with duplicate numbers are all kept,
    ordered by role and text. Null ids form one conversation, and other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))
    is_per_turn = isinstance(template, PerTurnTemplate)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, parts in groupby(
            _iter_parts(batches, max_turns),
            lambda part: part.key if is_per_turn else part.key[0],
        ):
            for row in _format_parts(template, list(parts), loss_roles):
                rows.append(dict(zip(schema.names, row, strict=True)))
                if (size := size + len(rows[-1]["formatted"])) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    message_cols = (sanitize_text(name).alias(name) for name in Message._fields)
    blocks = _with_blocks(
        turns.select(F.col("conv_id").cast("long"), "turn", *message_cols), max_turns
    )
    partitioned = (
        blocks.repartition("conv_id", "block")
        if is_per_turn
        else blocks.repartition("conv_id")
    )
    sorted_turns = partitioned.sortWithinPartitions(
        "conv_id", "block", F.asc_nulls_last("turn"), *Message._fields
    )
    return sorted_turns.mapInArrow(format_partition, FORMATTED_SCHEMA)


def locate_turns(
    template: Template, messages: Sequence[Message]
) -> tuple[str, list[Span], bool]:
    """Return the rendered text, each message's span, and whether adding a turn ever changed earlier output."""
    output, spans = "", []
    for index in range(len(messages)):
        prefix = messages[: index + 1]
        previous, output = output, template(prefix)
        if not output.startswith(previous):
            return *_locate_in_final_output(template, messages), True
        spans.append(
            Span(
                len(previous),
                len(output),
                *_find_content_span(template, prefix, index, output),
            )
        )
    return output, spans, False


def _locate_in_final_output(
    template: Template, messages: Sequence[Message]
) -> tuple[str, list[Span]]:
    """Compute spans when prefixes are unstable: each turn starts where the previous ends and ends with its content."""
    output = template(messages)
    content_spans = [
        _find_content_span(template, messages, index, output)
        for index in range(len(messages))
    ]
    spans, start = [], 0
    for index, (content_start, content_end) in enumerate(content_spans):
        if content_start == content_end:
            content_start = content_end = start
        end = len(output) if index == len(messages) - 1 else max(start, content_end)
        spans.append(Span(start, end, content_start, content_end))
        start = end
    return output, spans


def _find_content_span(
    template: Template, messages: Sequence[Message], index: int, output: str
) -> tuple[int, int]:
    """Return the range of `output` that depends on the text at `index`, which is empty if the template drops it."""
    first, second = (
        template(
            [
                *messages[:index],
                messages[index]._replace(text=probe),
                *messages[index + 1 :],
            ]
        )
        for probe in _PROBES
    )
    start = _common_prefix_length(first[: _common_prefix_length(first, second)], output)
    first, second, reversed_tail = (
        text[start:][::-1] for text in (first, second, output)
    )
    return start, len(output) - _common_prefix_length(
        first[: _common_prefix_length(first, second)], reversed_tail
    )


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(first), len(second))
    if second.startswith(first):
        return high
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first.startswith(second[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _with_blocks(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `block` based on the count of lower-numbered turns in the conversation. Counting does not shuffle text."""
    is_last = F.isnull("turn").alias("is_last")
    join_key = F.struct("conv_id", "turn").alias("place")
    sort_key = F.struct(is_last, "turn")
    bucket = F.struct(is_last, F.floor(F.col("turn") / max_turns).alias("stretch"))
    running_counts = add_running_aggregate(
        turns.groupBy("conv_id", "turn").count(),
        ["conv_id"],
        sort_key,
        bucket,
        "count",
        F.sum,
        "so_far",
    )
    block = F.floor((F.col("so_far") - F.col("count")) / max_turns).alias("block")
    nonzero_blocks = materialize(
        running_counts.select(join_key, block).where("block > 0")
    )
    return (
        turns.select("*", join_key)
        .join(nonzero_blocks, "place", "left")
        .drop("place")
        .fillna(0, "block")
    )


def _format_parts(
    template: Template, parts: list[_Part], loss_roles: Collection[str]
) -> Iterator[tuple]:
    """Render consecutive parts as one conversation and yield each part's slice as a `FORMATTED_SCHEMA` row."""
    messages = [message for part in parts for message in part.messages]
    formatted, spans, rewrites_history = locate_turns(template, messages)
    if any(span.content_start < span.start for span in spans):
        parts = [_Part(parts[0].key, messages)]
    remaining = zip(messages, spans, strict=True)
    for part in parts:
        part_turns = list(islice(remaining, len(part.messages)))
        start, end = part_turns[0][1].start, part_turns[-1][1].end
        turns = [
            (role, *(offset - start for offset in span), role in loss_roles)
            for (role, _), span in part_turns
        ]
        yield *part.key, formatted[start:end], rewrites_history, turns


def _iter_parts(batches: Iterator[pa.RecordBatch], max_turns: int) -> Iterator[_Part]:
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    for key, block_rows in groupby(rows, itemgetter("conv_id", "block")):
        messages = (Message(row["role"], row["text"]) for row in block_rows)
        part_numbers = count()
        while part_messages := list(islice(messages, max_turns)):
            yield _Part((*key, next(part_numbers)), part_messages)
