"""The web servers' access messages as a table of requests, and the traffic that it shows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.escaping import unescape
from logweir.operators.filters import extract_matching_messages
from logweir.operators.percentiles import nearest_rank_percentiles

WEB_IDENT = "webd"
REQUEST_SCHEMA = (
    "time_stamp TIMESTAMP, host STRING, environment STRING, client STRING, section STRING, "
    "status INT, bytes BIGINT, duration_ms BIGINT"
)

_REQUEST_PATTERN = r'\A([^ ]+) "[A-Z]+ /([^ /?]*+)[^ ]* HTTP/[0-9.]+" ([0-9]{3}) ([0-9]{1,10}) ([0-9]{1,10})ms'
_NUMERIC_FIELD_TYPES = {"status": "int", "bytes": "bigint", "duration_ms": "bigint"}


def parse_web_requests(history: DataFrame) -> DataFrame:
    """`shard` and a `REQUEST_ROW` for each access message, such as `192.0.2.1 "GET /shop/cart HTTP/1.1" 200 512 8ms`.

    The `section` is the first part of the path, here `shop`. Client and section are plain, unescaped text.
    """
    # Behind a generator, the unescaping is not repeated for the filter and for each group.
    unescaped = F.explode(F.array(unescape(F.col("message"))))
    plain = history.filter(F.col("ident") == WEB_IDENT).withColumn("message", unescaped)
    requests = extract_matching_messages(
        plain, _REQUEST_PATTERN, ["client", "section", *_NUMERIC_FIELD_TYPES]
    )
    numbers = (F.col(name).cast(kind) for name, kind in _NUMERIC_FIELD_TYPES.items())
    return requests.select(
        "shard", "time_stamp", "host", "environment", "client", "section", *numbers
    )


def traffic_by_section(
    requests: DataFrame, percentiles: Sequence[int] = (50, 99)
) -> DataFrame:
    """Per event day, environment and section: requests, clients, errors, bytes and exact percentiles of latency."""
    # As a struct the key is never null, so a null day or environment joins like any other.
    keyed = requests.withColumn(
        "key",
        F.struct(
            F.to_date("time_stamp").alias("request_day"), "environment", "section"
        ),
    )
    totals = keyed.groupBy("key").agg(
        F.count("*").alias("requests"),
        F.count_distinct("client").alias("client_count"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.sum("bytes").alias("bytes_sent"),
    )
    latencies = nearest_rank_percentiles(
        keyed, "key", "duration_ms", {f"p{p}_ms": p for p in percentiles}
    )
    return totals.join(latencies.drop("rows"), "key").select("key.*", "*").drop("key")
