"""Readers for the topic, the stream of JSON messages between shippers and loaders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.schemas import INPUT_TABLE_SCHEMAS, MESSAGE_KEYS
from logweir.session import configure
from logweir.sources.tables import file_stream_reader, to_glob_pattern

FILE_FORMATS = ("text", "parquet")


class RecordFields(NamedTuple):
    """Field mapping for a broker record's payload, ID and publish time.

    Each is a column name or a SQL expression, such as `concat_ws('-', partition, offset)` for a Kafka ID. `schema`
    is the record schema for sources that do not provide their own, such as file sources.
    """

    payload: str = "value"
    id: str = "NULL"
    time: str = "NULL"
    schema: str | None = None


@dataclass(frozen=True)
class Topic:
    """Location, format and options of a message topic.

    * `text`: `location` is a directory of files with one message per line.
    * `parquet`: `location` is a directory of deliveries. These can hold any payload, and include `delivery_id`,
      `message_id`, `published_at` and `received_at` if they were recorded.
    * Any other format, or any format with `fields` set, names a Spark source of broker records, such as `kafka`.
      Either `options` configures the broker connection, or `location` points to a directory of its records.
    """

    location: str | None
    format: str = "text"
    options: Mapping[str, str] = field(default_factory=dict)
    fields: RecordFields | None = None

    def __post_init__(self) -> None:
        if self.format in FILE_FORMATS and not self.location:
            raise ValueError(f"a {self.format} topic needs a folder")


def read_topic(
    spark: SparkSession, topic: Topic, keep: Sequence[str] = ()
) -> DataFrame:
    """Subscribe to a topic. The stream has `payload`, and a Parquet topic's other columns.

    A broker's records also give `broker_id` and `published_at`, which are null unless `topic.fields` names them,
    and their columns `keep`. Bytes that are not UTF-8 become U+FFFD.
    """
    if topic.fields or topic.format not in FILE_FORMATS:
        return _read_records(spark, topic, topic.fields or RecordFields(), keep)
    reader = file_stream_reader(spark, **topic.options)
    if topic.format == "parquet":
        return reader.schema(INPUT_TABLE_SCHEMAS["topic_messages"]).parquet(
            to_glob_pattern(topic.location)
        )
    return reader.text(topic.location, lineSep="\n").toDF("payload")


def read_deliveries(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read a topic with the `delivery_id`, `message_id` and `received_at` columns that the monitors require.

    When missing, `delivery_id` defaults to a random ID and `received_at` to the current time. `message_id` defaults
    to a hash of the broker ID and publish time, or else to null, which marks the delivery as a distinct message.
    """
    stream = read_topic(spark, topic)
    broker_message_id = F.when(
        F.col("broker_id").isNotNull(), F.xxhash64("broker_id", "published_at")
    )
    defaults = {
        "delivery_id": random_id(),
        "message_id": (
            broker_message_id
            if "broker_id" in stream.columns
            else F.lit(None).cast("bigint")
        ),
        "received_at": F.current_timestamp(),
    }
    for name, value in defaults.items():
        stream = stream.withColumn(
            name, F.coalesce(name, value) if name in stream.columns else value
        )
    return stream


def random_id() -> Column:
    return F.xxhash64(F.expr("uuid()"))


def read_messages(
    spark: SparkSession, topic_dir: str, keys: Sequence[str] = MESSAGE_KEYS
) -> DataFrame:
    """Parse all JSON messages in a text topic into one column per key, with null for missing keys."""
    schema = ", ".join(f"`{key}` STRING" for key in keys)
    return configure(spark).read.schema(schema).json(topic_dir, lineSep="\n")


def _read_records(
    spark: SparkSession, topic: Topic, fields: RecordFields, keep: Sequence[str]
) -> DataFrame:
    reader = (
        file_stream_reader(spark, **topic.options)
        if topic.location
        else configure(spark).readStream
    )
    return reader.load(
        topic.location, topic.format, fields.schema, **topic.options
    ).select(
        F.make_valid_utf8(F.expr(fields.payload).cast("string")).alias("payload"),
        F.expr(fields.id).cast("string").alias("broker_id"),
        F.expr(fields.time).cast("timestamp").alias("published_at"),
        *keep,
    )
