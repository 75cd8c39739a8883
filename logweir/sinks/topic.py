"""Writer that publishes messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.sinks.control import FLUSH_INTERVAL
from logweir.sinks.files import write_output
from logweir.sources.topic import Topic, random_id


def publish_topic(
    messages_df: DataFrame,
    topic: Topic,
    checkpoint: str | None = None,
    interval: str | None = FLUSH_INTERVAL,
) -> StreamingQuery | None:
    """Publish each `payload` in a batch or streaming DataFrame as one message.

    For a Parquet topic, add the message ID and publish timestamp that a broker would assign.
    """
    if topic.format == "parquet":
        output_df = messages_df.select("payload").withColumns(
            {"message_id": random_id(), "published_at": F.now()}
        )
    else:
        output_df = messages_df.select(F.col("payload").alias("value"))
    return write_output(
        output_df,
        topic.format,
        topic.location,
        checkpoint,
        interval,
        options=topic.options,
    )
