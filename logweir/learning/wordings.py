"""Cluster messages of equal length by format (`wording`) using divisive hierarchical clustering.

A format's fixed words always co-occur, whereas a variable's value is independent of the surrounding words.
Groups are therefore split repeatedly on their most frequent words until most positions are fixed. A split finds
a *phrase* if it fixes more additional words than chance would explain. A group is a *mixture* if most of its
messages reach a phrase deeper in the tree. Starting from the root, each message is assigned to the first group that
has a fixed word and is not a mixture, unless the next split isolates a phrase or a majority.

Every word in a group can start a child group in the same pass, so neither the number of formats nor their rarity
matters. Group size at least halves every two passes, which bounds the number of passes.

Split statistics are computed once per group. A message only stores its ancestor nodes (`trail`) and selects its child
node from a short list of the group's most frequent words, so the messages of a large group are never shuffled by word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.joins import Lookup, estimate_row_bytes
from logweir.scratch import materialize, materialize_counting, materialize_with_sum

# Margin, in natural log units, by which a phrase must be rarer than one chance occurrence in the parent group.
MIN_PHRASE_EVIDENCE = 3.0
# Maximum candidate words per group and position. Messages that match none fall back to a per-word lookup.
LISTED_WORDS = 64

_WORD_POSITION_KEYS = ["node", "position", "word"]
_SPLIT_CANDIDATE_COLUMNS = ["node", "size", "majorities", "choices", "unlisted"]


def group_by_wording(messages: DataFrame) -> DataFrame:
    """Add a `wording` number to distinct messages, given as their `text`, `length` in words and number of `rows`."""
    active_rows = messages.withColumns(
        {
            "trail": F.array().cast("array<bigint>"),
            "node": F.col("length").cast("bigint"),
        }
    )
    word_counts = []
    groups = []
    leaf_rows = []
    is_active = ~F.col("is_settled")
    while True:
        word_counts.append(Lookup.store(_count_words(active_rows)))
        stats = _describe_groups(active_rows, word_counts[-1].table)
        stats, active_bytes = materialize_with_sum(
            stats,
            F.when(
                is_active, estimate_row_bytes(stats.select(_SPLIT_CANDIDATE_COLUMNS))
            ),
        )
        groups.append(stats)
        if not active_bytes:
            leaf_rows.append(active_rows)
            break
        split_candidates = Lookup(
            stats.filter(is_active).select(_SPLIT_CANDIDATE_COLUMNS), active_bytes
        )
        assigned, unmatched_count = materialize_counting(
            _assign_child_nodes(active_rows, split_candidates), F.isnull("node")
        )
        leaf_rows.append(assigned.filter(~is_active).select(active_rows.columns))
        child_rows = assigned.filter(is_active)
        active_rows = (
            _assign_unmatched_messages(child_rows, word_counts[-1])
            if unmatched_count
            else child_rows
        ).select(active_rows.columns)
    # Each group is compared with its parent; root groups are compared with themselves.
    parents = word_counts[:-1] or word_counts
    parent_counts = Lookup(
        reduce(DataFrame.union, (lookup.table for lookup in parents)),
        sum(lookup.size for lookup in parents),
    )
    wordings = _choose_groups(
        materialize(_build_split_paths(reduce(DataFrame.union, groups), parent_counts))
    )
    clustered = Lookup.store(wordings).join_stored(
        reduce(DataFrame.union, leaf_rows), ["node"], "inner"
    )
    return clustered.select(*messages.columns, "wording")


def split_words() -> Column:
    """Split single-spaced `text` into `length` words. The last element holds the remainder of the text."""
    return F.slice(F.split("text", " ", F.col("length")), 1, F.col("length"))


def _message_weight() -> Column:
    """Log-scale the row count: duplicates are evidence of co-occurrence, but must not dominate their group."""
    return F.floor(F.log2("rows")) + 1


def _words_with_sentinel() -> Column:
    """Prepend an empty sentinel to the words. Every message has it, so its count equals the group size."""
    return F.concat(F.array(F.lit("")), split_words())


def _count_words(messages: DataFrame) -> DataFrame:
    """Sum message weights as `holders` per group, position and word, keeping only totals above 1."""
    words = messages.select(
        "node", "rows", F.posexplode(_words_with_sentinel()).alias("position", "word")
    )
    return (
        words.groupBy(_WORD_POSITION_KEYS)
        .agg(F.sum(_message_weight()).alias("holders"))
        .filter("holders > 1")
    )


def _describe_groups(messages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute each group's `size`, `fixed` words and, unless it is a leaf (`is_settled`), split candidates (`choices`).

    Candidates are hashed and sorted by descending frequency, so the `majorities` come first. They include every
    non-fixed word whose weighted count exceeds the `unlisted` cutoff.
    """
    rank = F.row_number().over(
        Window.partitionBy("node", "position").orderBy(F.desc("holders"))
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        F.col("rank") <= LISTED_WORDS + 1
    )
    word_lists = top_words.groupBy("node").agg(
        F.sort_array(
            F.collect_list(F.struct("holders", "position", "word")), asc=False
        ).alias("places"),
        F.max(
            F.when(F.col("rank") > LISTED_WORDS, F.col("holders")).otherwise(0)
        ).alias("unlisted"),
    )
    groups = (
        messages.groupBy("node", "trail", "length")
        .agg(F.sum(_message_weight()).alias("size"))
        .join(word_lists, "node", "left")
    )
    size, length = F.col("size"), F.col("length")
    groups = groups.withColumn(
        "fixed", F.filter("places", lambda entry: entry["holders"] == size)
    )
    groups = groups.withColumn(
        "is_settled", (size == 1) | (length == 0) | (2 * (F.size("fixed") - 1) > length)
    )

    def candidate_hashes(threshold: Column) -> Column:
        entries = F.filter(
            "places",
            lambda entry: (entry["holders"] > threshold) & (entry["holders"] < size),
        )
        hashes = F.transform(
            entries, lambda entry: F.xxhash64(entry["position"], entry["word"])
        )
        return F.when(~F.col("is_settled"), hashes)

    return groups.withColumns(
        {
            "majorities": candidate_hashes(size / 2),
            "choices": candidate_hashes(F.col("unlisted")),
        }
    ).drop("places")


def _assign_child_nodes(messages: DataFrame, split_candidates: Lookup) -> DataFrame:
    """Assign each message in a non-leaf group to a child `node` by its majority words, or else its most frequent word.

    A message that matches no candidate may still share an unlisted word. It gets a null `node` and its parent's `size`.
    """
    rows = split_candidates.join_stored(messages, ["node"]).withColumn(
        "is_settled", F.isnull("size")
    )
    is_active = ~F.col("is_settled")
    rows = rows.withColumn(
        "items",
        F.when(
            is_active,
            F.transform(
                _words_with_sentinel(),
                lambda word, position: F.xxhash64(position, word),
            ),
        ),
    )
    ranks = F.transform(
        "items", lambda word_hash: F.array_position("choices", word_hash)
    )
    majority_words = F.sort_array(F.array_intersect("majorities", "items"))
    rows = rows.withColumns(
        {"majorities": majority_words, "rank": F.array_min(F.array_remove(ranks, 0))}
    )
    node = (
        F.when(~is_active, F.col("node"))
        .when(F.size("majorities") > 0, F.xxhash64("node", "majorities"))
        .when(F.col("rank").isNotNull(), F.xxhash64("node", "rank"))
        .when(F.col("unlisted") == 0, F.xxhash64("node", "text"))
    )
    ancestors = F.when(is_active, F.array_append("trail", F.col("node"))).otherwise(
        F.col("trail")
    )
    assigned = rows.withColumns({"trail": ancestors, "node": node})
    return assigned.select(
        *messages.columns,
        "is_settled",
        F.when(F.isnull("node"), F.col("size")).alias("size"),
    )


def _assign_unmatched_messages(messages: DataFrame, word_counts: Lookup) -> DataFrame:
    """Fill each null `node` from the message's most frequent non-fixed word, using the full word counts."""
    unmatched = (
        messages.filter("node IS NULL")
        .withColumn("id", F.xxhash64("text"))
        .drop("node")
    )
    exploded_words = F.posexplode(_words_with_sentinel()).alias("position", "word")
    words = unmatched.select(
        "id", "size", F.element_at("trail", -1).alias("node"), exploded_words
    )
    candidates = word_counts.join_stored(words, _WORD_POSITION_KEYS, "inner").filter(
        "holders < size"
    )
    best_nodes = candidates.groupBy("id").agg(
        F.max_by(
            F.xxhash64(*_WORD_POSITION_KEYS), F.struct("holders", "position")
        ).alias("node")
    )
    assigned = (
        unmatched.join(best_nodes, "id", "left")
        .withColumn("node", F.coalesce("node", "id"))
        .drop("id")
    )
    return messages.filter("node IS NOT NULL").unionByName(materialize(assigned))


def _build_split_paths(groups: DataFrame, parent_counts: Lookup) -> DataFrame:
    """Return each leaf group's `id`, `weight` and root-to-leaf `path`, including the flags for each split."""
    parent = F.coalesce(F.try_element_at("trail", F.lit(-1)), "node").alias("node")
    fixed_words = groups.select(
        F.col("node").alias("id"), parent, "size", "length", F.inline("fixed")
    ).drop("holders")
    entries = F.sort_array(
        F.collect_list(F.struct("position", "word", F.col("holders").alias("above")))
    )
    splits = (
        parent_counts.join_stored(fixed_words, _WORD_POSITION_KEYS, "inner")
        .groupBy("id", "size", "length")
        .agg(entries.alias("fixed"))
    )
    splits = splits.withColumn("size_above", F.col("fixed")[0]["above"])
    splits = splits.withColumn(
        "news", F.filter("fixed", lambda entry: entry["above"] < F.col("size_above"))
    )
    fixed_word_count = F.size("fixed") - 1
    is_majority = (2 * F.col("size") > F.col("size_above")) & (
        fixed_word_count < F.col("length")
    )
    flag_columns = {
        "has_words": fixed_word_count > 0,
        "is_phrase": _is_phrase(),
        "is_majority": is_majority,
    }
    split_flags = Lookup.store(
        splits.withColumns(flag_columns).select(
            F.col("id").alias("node"), *flag_columns
        )
    )

    path_nodes = F.posexplode(F.array_append("trail", F.col("node"))).alias(
        "depth", "node"
    )
    steps = groups.filter("is_settled").select(
        F.col("node").alias("id"), F.col("size").alias("weight"), path_nodes
    )
    # A group of weight 1 has no counted words, and is neither a phrase nor a majority.
    steps = split_flags.join_stored(steps, ["node"]).fillna(False, list(flag_columns))
    path = F.sort_array(F.collect_list(F.struct("depth", "node", *flag_columns)))
    return steps.groupBy("id", "weight").agg(path.alias("path"))


def _is_phrase() -> Column:
    """Check whether the newly fixed words (`news`), excluding the split word, are statistically significant."""
    size = F.col("size")
    parent_size = F.col("size_above")

    def surprisal(entry: Column) -> Column:
        """Return the negative log-probability that all other group members have the word if sampled at random."""
        return _log_permutations(parent_size - 1, size - 1) - _log_permutations(
            entry["above"] - 1, size - 1
        )

    surprisals = F.transform("news", surprisal)
    evidence = F.aggregate(
        surprisals, F.lit(0.0), lambda acc, x: acc + x
    ) - F.array_max(surprisals)
    # Treat two words as a single variable if one contains the other, such as a username and its home directory.
    first, second = (F.get("news", index)["word"] for index in (0, 1))
    is_single_variable = (F.size("news") == 2) & (
        first.contains(second) | second.contains(first)
    )
    return (
        (F.size("news") > 1)
        & ~is_single_variable
        & (evidence >= F.log(parent_size) + MIN_PHRASE_EVIDENCE)
    )


def _log_permutations(n: Column, k: Column) -> Column:
    """Approximate the log of the number of permutations of `k` items out of `n`."""
    return _log_factorial(n) - _log_factorial(n - k)


def _log_factorial(n: Column) -> Column:
    """Approximate log(n!) with Stirling's series, accurate to two decimal places even for n = 0."""
    return (
        (n + 0.5) * F.log1p(n)
        - (n + 1)
        + math.log(2 * math.pi) / 2
        + 1 / (12 * (n + 1))
    )


def _choose_groups(paths: DataFrame) -> DataFrame:
    """Map each leaf `node` to its `wording`: the group on its path that is selected as the final cluster."""
    last_phrase_depth = F.array_max(
        F.transform(
            "path", lambda step, depth: F.when(step["is_phrase"], depth).otherwise(0)
        )
    )
    steps = paths.withColumn("last", last_phrase_depth).select("*", F.inline("path"))
    net_weight = F.sum(
        F.when(F.col("depth") < F.col("last"), F.col("weight")).otherwise(
            -F.col("weight")
        )
    )
    mixtures = Lookup.store(
        steps.groupBy("node")
        .agg(net_weight.alias("balance"))
        .filter("balance >= 0")
        .drop("balance")
    )
    next_step = F.get("path", F.col("depth") + 1)
    is_candidate = next_step.isNull() | (
        F.col("has_words") & ~next_step["is_phrase"] & ~next_step["is_majority"]
    )
    candidates_by_leaf = mixtures.join_stored(
        steps.filter(is_candidate), ["node"], "anti"
    ).groupBy("id")
    return candidates_by_leaf.agg(F.min_by("node", "depth")).toDF("node", "wording")
