"""Tests for converting payloads to log rows. All malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logweir.analysis.delivery import payload_key_profile
from logweir.functions.escaping import escape, unescape
from logweir.operators import rows, sharding
from logweir.schemas import LOG_COLUMNS, LOG_ROW_SCHEMA
from tests import awkward, by_hand
from tests.compare import assert_rows_equal, collect_rows

MALFORMED_JSON_ERROR = ("parse_error", None, "ParseException", "malformed JSON")
HOST_TYPE_ERROR = ("type_error", None, "Exception", "host is not a string")


def make_payload_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload STRING")


def generate_random_texts(count):
    rng = random.Random(1)
    alphabet = [
        *'ab /\\"nu0209AF\n\t\x00\x1f\x7f\x80\x9f\xa0é\u1fff\u2000\u2028\u20ff\u2100😀',
        "\\u2014",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


def test_payloads_are_classified_by_first_error(spark):
    cases = [
        ('{"host":"a","pid":7}', "ok", None),
        ("{}", "ok", None),
        ('{"host":"5","message":"[1]","role":"true"}', "ok", None),
        ('{"host":"a","parsed_time":{}}', "ok", None),
        ('{"host":5}', "type_error", "host is not a string"),
        ('{"role":true,"time":1}', "type_error", "time is not a string"),
        ('[{"host":"a"}]', "type_error", "root is not an object"),
        ("null", "type_error", "root is not an object"),
        ('{"host":"a"} x', "parse_error", "malformed JSON"),
        ('{"host":"a"},0]', "parse_error", "malformed JSON"),
        ('{"host":5,}', "parse_error", "malformed JSON"),
        ("", "parse_error", "malformed JSON"),
        (None, "parse_error", "malformed JSON"),
    ]
    decoded_df = rows.decode_json(make_payload_df(spark, [case[0] for case in cases]))
    assert_rows_equal(decoded_df.select("payload", "status", "error"), cases)


def test_format_rows_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(2)
    seeds = [
        payload
        for payload in awkward.EDGE_CASE_PAYLOADS
        if payload and "ud83d" not in payload
    ]
    seeds += [
        json.dumps({"parsed_time": time, "x": [{"y": "z"}], "message": "a/b"})
        for time in awkward.EDGE_CASE_TIMESTAMPS
    ]
    mutations = [
        *"{}[]\",:\\ \t\n\f/*#-+.0159eEZT'x\x00\xa0",
        "",
        "",
        "null",
        "true",
        '"host":',
        "NaN",
        "-Infinity",
    ]
    payloads = set(seeds)
    while len(payloads) < 30_000:
        text = rng.choice(seeds)
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(mutations) + text[pos + rng.randrange(2) :]
        payloads.add(text)
    formatted_df = rows.format_rows(
        make_payload_df(spark, sorted(payloads)), keep=["payload"]
    )
    assert_rows_equal(
        formatted_df, ((payload, *by_hand.log_row(payload)) for payload in payloads)
    )


def test_duplicate_keys_keep_last_value_even_in_wide_objects(spark):
    rng = random.Random(11)
    keys = [
        *by_hand.TEXT_KEYS,
        "parsed_time",
        "corrupt",
        "Host",
        "",
        "é",
        "\uff21",
        "😀",
        *map(str, range(40)),
    ]
    types = {
        '"x"': "string",
        '"7"': "string",
        '"[]"': "string",
        "null": "null",
        "7": "number",
        "1e400": "number",
    }
    types |= {"false": "boolean", "[{}]": "array", '{"host":1,"host":2}': "object"}
    weights = [10] * 4 + [1] * 5
    objects = [
        [(rng.choice(keys), *rng.choices(list(types), weights)) for _ in range(n % 150)]
        for n in range(900)
    ]
    payloads = [
        "{" + ",".join(f"{json.dumps(key)}:{value}" for key, value in entries) + "}"
        for entries in objects
    ]
    df = make_payload_df(spark, payloads).withColumn(
        "received_at", F.lit(awkward.BASE_TIME)
    )

    assert_rows_equal(rows.format_rows(df), map(by_hand.log_row, payloads))
    expected_counts = Counter(
        (key, types[value])
        for entries in objects
        for key, value in dict(entries).items()
    )
    profile_df = payload_key_profile(df).select("key_name", "json_type", "deliveries")
    assert_rows_equal(
        profile_df, ((*entry, count) for entry, count in expected_counts.items())
    )


def test_phrase_filter_matches_regardless_of_json_escaping(spark):
    matches = [
        '{"message":"ERROR"}',
        '{"message":"an \\u0045RROR"}',
        '{"message":"a/b"}',
        '{"message":"a\\/b"}',
    ]
    non_matches = [
        '{"message":"error"}',
        '{"host":"ERROR","message":"\\n"}',
        '{"message":"ERROR"',
        '{"x":"ERROR"}',
        None,
    ]
    filtered_df = rows.extract_valid_rows(
        make_payload_df(spark, matches + non_matches), ["payload"], ["ERROR", "a/b"]
    )
    assert_rows_equal(
        filtered_df.select("payload"), ((payload,) for payload in matches)
    )


def test_event_times_are_truncated_to_microseconds_and_null_when_out_of_range(spark):
    cases = {
        '"2016-03-05T14:02:11+13:00"': datetime(2016, 3, 5, 1, 2, 11),
        '"2016-03-05 14:02:11.1234569"': datetime(2016, 3, 5, 14, 2, 11, 123456),
        '"0001-01-01"': datetime.min,
        '"0001-01-01T00:00:00+00:01"': None,
        "1457186531.9999999": datetime(2016, 3, 5, 14, 2, 11, 999999),
        "1.457186531e9": datetime(2016, 3, 5, 14, 2, 11),
        "-0.0000019": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "253402300799.9999999": datetime.max,
        "253402300800": None,
        "1e999": None,
        "1.4571865319999999e9": datetime(2016, 3, 5, 14, 2, 11, 999999),
        "1457186531." + "9" * 2000: datetime(2016, 3, 5, 14, 2, 11, 999999),
        "0." + "0" * 1500 + "15E+1501": datetime(1970, 1, 1, 0, 0, 1, 500000),
        "-0e99999999999999999999": datetime(1970, 1, 1),
        "1e-99999999999999999999": datetime(1970, 1, 1),
    }
    payloads = {
        f'{{"parsed_time":{value}}}': expected_time
        for value, expected_time in cases.items()
    }
    coerced_df = rows.coerce_timestamp(
        rows.decode_json(make_payload_df(spark, payloads))
    )
    assert_rows_equal(coerced_df.select("payload", "time_stamp"), payloads.items())


def test_very_long_values_are_not_truncated(spark):
    message = "x/€" * 700_000
    formatted_df = rows.format_rows(
        make_payload_df(spark, [json.dumps({"message": message})])
    )
    assert collect_rows(formatted_df.select("message")) == [(by_hand.escape(message),)]


def test_deep_nesting_does_not_fail_load(spark):
    payloads = {
        f'{{"{key}":{opening * depth}1{closing * depth}}}': status
        for opening, closing in (("[", "]"), ('{"a":', "}"))
        for key, depth, status in (
            ("x", 900, "ok"),
            ("host", 900, "type_error"),
            ("host", 50_000, "type_error"),
        )
    }
    formatted_df = rows.format_rows(make_payload_df(spark, payloads), keep=["payload"])
    assert_rows_equal(formatted_df.select("payload", "status"), payloads.items())


def test_payload_size_and_depth_do_not_affect_parse_result(spark):
    nested = "[" * 1001 + '"]"' + "]" * 1001
    long_key = "k\\n" * 25_001
    fragments = {
        f'"pid":{"9" * 1001}': True,
        f'"x":{nested}': True,
        f'"host":{nested},"parsed_time":{nested}': True,
        f'"{long_key}" :{{"{long_key}":"{long_key}"}}': True,
        f'"x":{nested[:-1]}}}': False,
        f'"x":{nested.replace("]", ",]", 2)}': False,
        f'"{long_key}\\x":1': False,
    }
    expected = [(nested, "type_error", None, "Exception", "root is not an object")]
    for fragment, is_valid in fragments.items():
        for host, outcome in (
            ('"5"', ("ok", datetime(1970, 1, 1, 0, 0, 9), "5", None)),
            ("5", HOST_TYPE_ERROR),
        ):
            expected.append(
                (
                    f'{{{fragment},"host":{host},"parsed_time":9}}',
                    *(outcome if is_valid else MALFORMED_JSON_ERROR),
                )
            )
    formatted_df = rows.format_rows(
        make_payload_df(spark, [case[0] for case in expected]), keep=["payload"]
    )
    assert_rows_equal(
        formatted_df.select("payload", "status", "time_stamp", "host", "environment"),
        expected,
    )


def test_escape_produces_valid_json_and_round_trips(spark):
    texts = [None, *generate_random_texts(3000), "".join(map(chr, range(0x2200)))]
    df = spark.createDataFrame([(text,) for text in texts], "text STRING").withColumn(
        "out", escape(F.col("text"))
    )
    assert_rows_equal(
        df.withColumn("back", unescape(F.col("out"))),
        ((t, by_hand.escape(t), t) for t in texts),
    )
    assert all(json.loads(f'"{by_hand.escape(text)}"') == text for text in texts[1:])


def test_unescape_preserves_sequences_not_produced_by_escape(spark):
    cases = [("\\\\n", "\\n"), ("\\", "\\"), ("\\x\\/", "\\x/"), ("\\u20AC", "€")]
    cases += [(text, text) for text in ("\\u20ac", "\\u000A", "\\u0041", "\\u20")]
    df = spark.createDataFrame(cases, "text STRING, expected STRING")
    assert_rows_equal(df.select("text", unescape(F.col("text"))), cases)


def test_restored_messages_round_trip_to_same_rows(spark):
    valid_rows = [
        (datetime(2024, 1, 1, 1, 2, 3, 45), *[by_hand.escape(text)] * 6)
        for text in generate_random_texts(200)
    ]
    valid_rows += [
        (None,) * 7,
        (
            datetime(2024, 1, 1),
            None,
            "Exception",
            "Exception",
            None,
            None,
            "a real host",
        ),
    ]
    error_row = by_hand.log_row("not json")[1:]
    messages_df = rows.restore_messages(
        spark.createDataFrame([*valid_rows, error_row], LOG_ROW_SCHEMA)
    )
    assert_rows_equal(rows.format_rows(messages_df).select(*LOG_COLUMNS), valid_rows)


def test_suffix_determines_shard_granularity(spark):
    df = spark.createDataFrame(
        [(datetime(2016, 3, 6, 1, 0, 4),)], "received_at TIMESTAMP"
    )
    assert sharding.add_shard_name(df).first().table_name == "daily_20160306"
    assert (
        sharding.add_shard_name(df, prefix="p", suffix="yyyyMMdd_HH").first().table_name
        == "p_20160306_01"
    )


@pytest.mark.parametrize(
    "suffix", ["", "yyyy-MM-dd", "YYYYww", "yyyy'", "yyyy MM", "bb", "'../x'"]
)
def test_invalid_suffixes_are_rejected(spark, suffix):
    with pytest.raises(ValueError, match="suffix"):
        sharding.validate_suffix(spark, suffix)
