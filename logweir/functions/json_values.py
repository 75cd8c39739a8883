"""Strict JSON (RFC 8259) parsing for input of any size, built on Spark's lenient, size-limited parsers.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is parsed as the
first element of an array whose second element is a random sentinel that the input cannot predict. Finding the
sentinel in the second position proves that exactly one value preceded it.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.text import contains_any

# Type tags that `extract_type_tagged_values` prepends to strings and numbers.
STRING_MARK, NUMBER_MARK = "s", "n"

_SENTINEL = f"s{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# The two parser limits that are not configurable: key length, and nesting depth of a value read as a string.
_LONGEST_KEY, _DEEPEST_VALUE = 50_000, 1_000
# The variant parser takes no options. Of its limits, this digit limit takes the shortest input to reach.
_MAX_NUMBER_LENGTH = 1_000

# Matches Spark's output for a boolean, number, array or object that was read as a string.
_NON_STRING_VALUE_PATTERN = (
    r'(?s)\A(?:true|false|-?[0-9][-+.0-9eE]*|"?-?Infinity"?|\[.*\]|\{.*\})\z'
)
# These patterns never backtrack, so they run in linear time without growing the stack.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\(?s:.))*+"?'
_VALID_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_PATTERN = f'"{_STRING_TAIL_PATTERN}'
# Captures a key and its value's first character, which identifies the type: a placeholder's type, or else a number.
_MEMBER_PATTERN = rf"({_STRING_PATTERN})\s*+:\s*+(?=(.))(?:{_STRING_PATTERN}|.)"
_TYPE_PLACEHOLDERS = ('""', "true", "false", "null", "[]", "{}")


def parse_value(text: Column) -> Column:
    """Parse exactly one JSON value into a variant. Return SQL null if it is invalid or exceeds the parser's limits."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))
    is_single_value = F.try_variant_get(parsed, "$[1]", "string") == _SENTINEL
    return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value. Nothing else parses both after a key and inside an array."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"":{prefix}'), text, F.lit(f'{suffix},"{_SENTINEL}":true}}')
        )
        parsed = F.from_json(
            wrapped, f"{_SENTINEL} boolean, corrupt string", _STRICT_JSON_OPTIONS
        )
        return parsed["corrupt"].isNull() & parsed[_SENTINEL].isNotNull()

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse exactly one JSON object into a struct of `keys`. Return null for any other input.

    This is twice as fast as `parse_value`, but converts every value to a string; see `extract_type_tagged_values`.
    Keys are case-sensitive, and duplicate keys resolve to the last occurrence.
    """
    fields = ", ".join(f"`{key}`: string" for key in keys)
    schema = (
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, corrupt string"
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    is_single_object = (
        parsed["corrupt"].isNull() & F.get(parsed[_SENTINEL], 1)[_SENTINEL]
    )
    return F.when(is_single_object, F.get(parsed[_SENTINEL], 0))


def may_be_non_string(value: Column) -> Column:
    """Check whether a value from `parse_object` could have had a non-string JSON type. This is rarely the case."""
    return value.rlike(_NON_STRING_VALUE_PATTERN)


def extract_type_tagged_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of `keys` from a valid JSON object as strings that preserve their JSON type.

    Strings are prefixed with `STRING_MARK`, and numbers are kept verbatim and prefixed with `NUMBER_MARK`.
    Booleans are `true` and `false`, and arrays and objects start with their opening bracket.
    """
    tagged = F.regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', f'"{STRING_MARK}$1')
    tagged = F.regexp_replace(
        tagged,
        rf'\G((?:{_STRING_PATTERN}|[^-"0-9]++)*+)([-+.0-9eE]++)',
        f'$1"{NUMBER_MARK}$2"',
    )
    fields, tagged_fields = (
        ", ".join(f"`{tag}{key}`: string" for key in keys) for tag in ("", STRING_MARK)
    )
    return F.from_json(tagged, f"struct<{tagged_fields}>", _STRICT_JSON_OPTIONS).cast(
        f"struct<{fields}>"
    )


def may_exceed_limits(text: Column) -> Column:
    """Check whether `text` is long enough to need `prune_to_limits`."""
    return F.octet_length(text) > 2 * _DEEPEST_VALUE


def prune_to_limits(text: Column) -> Column:
    """Blank out oversized keys and empty all nested arrays and objects. Return null for invalid JSON."""
    stripped = _strip_long_keys(text)
    return F.when(is_json_value(stripped), _empty_nested_containers(stripped))


def extract_key_types(text: Column) -> Column:
    """Map each key of a JSON object that may exceed the `parse_value` limits to a placeholder variant of its type.

    Duplicate keys resolve to the last occurrence. Return null if the input is not a valid JSON object or is too
    short to reach a parser limit.
    """

    def parse_member(member: Column, index: Column) -> Column:
        quoted_key, first_char = (
            F.regexp_extract(member, _MEMBER_PATTERN, group) for group in (1, 2)
        )
        key = F.from_json(
            F.concat(F.lit("["), quoted_key, F.lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )[0]
        placeholder = F.coalesce(
            *(F.when(first_char == value[0], value) for value in _TYPE_PLACEHOLDERS),
            F.lit("0"),
        )
        return F.struct(
            key.alias("key"), index.alias("place"), placeholder.alias("example")
        )

    def build_entry_if_last(member: Column, next_member: Column) -> Column:
        entry = F.struct(member["key"], F.parse_json(member["example"]))
        return F.when(~member["key"].eqNullSafe(next_member["key"]), entry)

    members = F.sort_array(
        F.transform(
            F.regexp_extract_all(
                _empty_nested_containers(text), F.lit(_MEMBER_PATTERN), 0
            ),
            parse_member,
        )
    )
    entries = F.array_compact(
        F.zip_with(members, F.slice(members, 2, F.length(text)), build_entry_if_last)
    )
    is_long_object = (F.octet_length(text) > _MAX_NUMBER_LENGTH) & text.rlike(
        r"\A\s*+\{"
    )
    return F.when(
        is_long_object & is_json_value(_strip_long_keys(text)),
        F.map_from_entries(entries),
    )


def may_contain_any(text: Column, phrases: Sequence[str]) -> Column:
    """Prefilter JSON `text` without parsing it. Return false only if none of its strings can contain any of `phrases`.

    JSON without a backslash has no escape sequences, so a substring search cannot miss a match.
    """
    return contains_any(text, ["\\", *phrases])


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return (
        F.when(type_prefix == "STR", "string")
        .when(type_prefix == "OBJ", "object")
        .when(type_prefix == "ARR", "array")
        .when(type_prefix == "BOO", "boolean")
        .when(type_prefix != "VOI", "number")
        .otherwise("null")
    )


def _strip_long_keys(text: Column) -> Column:
    long_key_pattern = (
        rf'(")(?>{_VALID_CHAR_PATTERN}{{{_LONGEST_KEY // 2},}}+)(")(?=[ \t\n\r]*+:)'
    )
    return F.regexp_replace(text, f"{long_key_pattern}|({_STRING_PATTERN})", "$1$2$3")


def _empty_nested_containers(text: Column) -> Column:
    """Replace the nested arrays and objects in valid JSON with empty ones."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|[\[\]{{}}]'), 0
    )

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        output = F.when(
            F.least(depth, state["depth"]) <= 1, F.concat(state["kept"], token)
        ).otherwise(state["kept"])
        return F.struct(depth.alias("depth"), output.alias("kept"))

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))
    return F.aggregate(tokens, initial_state, consume_token)["kept"]
