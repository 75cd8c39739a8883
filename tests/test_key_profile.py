"""Tests that the key profile handles payloads of any size, using synthetic oversized and malformed payloads."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from logweir.analysis.delivery import payload_key_profile
from tests.compare import assert_rows_equal

JSON_TYPE_NAMES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
TYPICAL_FIELDS = r""""host": 1, "host" : "a\": [", "up":true,"down":false, "":null, "tags":["x:"], "geo":{"in":-1}"""
OVERSIZED_FIELDS = {
    '"pid":' + "9" * 1001: ("pid", "number"),
    '"deep":' + "[" * 1001 + "]" * 1001: ("deep", "array"),
    f'"{"k" * 50_001}":-0.5': ("k" * 50_001, "number"),
}


def test_profiles_payloads_exceeding_parser_limits(spark):
    valid = [f" {{{TYPICAL_FIELDS}, {field}}}\n" for field in OVERSIZED_FIELDS]
    malformed = [
        text
        for payload in valid
        for text in (payload[:-2], f"{payload}x", f"[{payload}]")
    ]
    payloads = [f"{{{TYPICAL_FIELDS}}}", *valid, *malformed, None]
    deliveries = spark.createDataFrame(
        [(payload, datetime(2024, 1, 1)) for payload in payloads],
        "payload STRING, received_at TIMESTAMP",
    )

    typical_key_types = [
        (key, JSON_TYPE_NAMES[type(value)])
        for key, value in json.loads(f"{{{TYPICAL_FIELDS}}}", parse_int=float).items()
    ]
    expected = Counter([*typical_key_types * 4, *OVERSIZED_FIELDS.values()])
    profile = payload_key_profile(deliveries).select(
        "key_name", "json_type", "deliveries"
    )
    assert_rows_equal(profile, ((*key, count) for key, count in expected.items()))
