"""Route lines by tag. If several rules match, the one with the lowest id takes precedence.

Rules are a table of `rule_id, rule_set, tag_pattern, route`, of any size. They are matched against the distinct
tags only, and the result is joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.tags import tag_matches
from logweir.operators.joins import Lookup
from logweir.scratch import materialize

# The shipper's built-in steps: the tags they emit, and their tag patterns mapped to actions in priority order.
ENRICH_PREFIX, SHIP_TAG = "enrich", "ship"
SHIPPER_RULES = {"enrich**": "enrich", "ship": "publish", "**": "parse_time"}

# Maximum number of characters of a pattern's literal prefix or suffix to use as its join key.
_JOIN_KEY_LENGTH = 64


def retag(
    df: DataFrame,
    prefix: str | None = None,
    tag: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Prepend `prefix` to each row's tag, or replace it with `tag`; `only` selects the rows to update."""
    if (prefix is None) == (tag is None):
        raise ValueError("give either a prefix or a tag")
    new_tag = F.lit(tag) if prefix is None else F.concat(F.lit(prefix), "tag")
    return df.withColumn(
        "tag",
        new_tag if only is None else F.when(only, new_tag).otherwise(F.col("tag")),
    )


def route_by_tag(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `rule_id` and `route` of the matching rule with the lowest id; both are null if no rule matches."""
    return (
        _build_first_match_lookup(df, rules, ["tag"])
        .join(df, ["tag"])
        .select(*df.columns, "rule_id", "route")
    )


def route_by_rule_sets(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply `route_by_tag` for every rule set in one pass, returning one row per input row and `rule_set`."""
    keys = ["tag", "rule_set"]
    with_rule_sets = df.withColumn(
        "rule_set",
        materialize(rules.agg(F.collect_set("rule_set").alias("names"))).scalar(),
    )
    routed = _build_first_match_lookup(df, rules, keys).join(
        with_rule_sets.withColumn("rule_set", F.explode("rule_set")), keys
    )
    return routed.select(*df.columns, "rule_set", "rule_id", "route")


def join_matching_rules(tags: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of `tags` to every rule that matches its `tag`.

    Each pattern has a literal prefix and suffix. An equi-join on the longer of the two finds the candidate
    rules, so the remaining rules add almost no cost.
    """
    prefix, suffix = (F.substring_index("tag_pattern", "*", side) for side in (1, -1))
    use_prefix = F.length(prefix) >= F.length(suffix)
    affix = F.when(use_prefix, prefix).otherwise(suffix)
    keyed_rules = rules.withColumn(
        "_key", _key(use_prefix, affix, F.lit(_JOIN_KEY_LENGTH))
    )
    probes = tags.withColumn(
        "_length",
        F.explode(
            F.sequence(F.lit(0), F.length(F.left("tag", F.lit(_JOIN_KEY_LENGTH))))
        ),
    )
    keys = (
        _key(F.lit(is_prefix), F.col("tag"), F.col("_length"))
        for is_prefix in (True, False)
    )
    candidates = probes.withColumn("_key", F.explode(F.array(*keys))).join(
        keyed_rules, "_key"
    )
    return candidates.filter(tag_matches(F.col("tag"), F.col("tag_pattern"))).drop(
        "_key", "_length"
    )


def trace_shipper_passes(tags: DataFrame) -> DataFrame:
    """Trace each row's `tag` through `SHIPPER_RULES` until it is published.

    Returns one row per pass, with `source_tag, pass_no, tag_in, action, tag_out` in place of the tag.
    """
    traced = tags.withColumn("source_tag", F.col("tag"))
    passes = {
        f"_pass_{pass_no}": pass_no for pass_no in range(1, len(SHIPPER_RULES) + 1)
    }
    for column, pass_no in passes.items():
        step = F.struct(
            F.lit(pass_no).alias("pass_no"),
            "tag_in",
            "action",
            F.col("tag").alias("tag_out"),
        )
        traced = (
            _apply_shipper_pass(traced)
            .withColumn(column, step)
            .drop("tag_in", "action")
        )
    exploded = traced.select(
        "source_tag", F.inline(F.array(*passes)), *tags.drop("tag").columns
    )
    return exploded.filter(F.col("tag_in").isNotNull())


def _apply_shipper_pass(df: DataFrame) -> DataFrame:
    """Add `tag_in` and its `action`, and set `tag` to the action's output tag, or null once published."""
    matched_actions = (
        F.when(tag_matches(F.col("tag"), F.lit(pattern)), name)
        for pattern, name in SHIPPER_RULES.items()
    )
    df = df.withColumns(
        {"tag_in": F.col("tag"), "action": F.coalesce(*matched_actions)}
    )
    action = F.col("action")
    df = retag(df, prefix=ENRICH_PREFIX, only=action == "parse_time")
    df = retag(df, tag=SHIP_TAG, only=action == "enrich")
    return df.withColumn("tag", F.when(action != "publish", F.col("tag")))


def _key(is_prefix: Column, text: Column, length: Column) -> Column:
    affix = F.when(is_prefix, F.left(text, length)).otherwise(F.right(text, length))
    return F.struct(is_prefix.alias("at_start"), affix.alias("text"))


def _build_first_match_lookup(
    df: DataFrame, rules: DataFrame, keys: Sequence[str]
) -> Lookup:
    matches_by_key = join_matching_rules(df.select("tag").distinct(), rules).groupBy(
        *keys
    )
    return Lookup.store(
        matches_by_key.agg(F.min(F.struct("rule_id", "route")).alias("rule")).select(
            *keys, "rule.*"
        )
    )
