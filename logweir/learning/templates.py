"""Mine log templates from message text alone, without masking rules.

Distinct messages are clustered by format (see `wordings`). Each cluster yields a template with wildcards wherever
its messages differ, and each row is assigned to the matching template with the most fixed words.

Variable-length messages, such as stack traces and lists, are detected by a prefix that occurs with many different
word counts. Anything beyond the typical length is merged into the last word. Their templates end in `TAIL_WILDCARD`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.text import WILDCARD
from logweir.learning.wordings import group_by_wording, split_words
from logweir.operators.filters import filter_not_null
from logweir.operators.joins import Lookup
from logweir.operators.rows import is_error_row
from logweir.scratch import keeps_only_its_result, materialize, tight_compression

REJECTED_PAYLOAD = "<rejected payload>"
NO_MESSAGE = "<no message>"
# Matches one or more trailing words, whereas WILDCARD matches exactly one.
TAIL_WILDCARD = "<...>"

# A position with at most MAX_ALTERNATIVES values, each in MIN_ROWS or more rows, separates events (`opened`/`closed`).
MAX_ALTERNATIVES, MIN_ROWS = 2, 3
# A prefix of OPENING_WORDS words marks variable-length messages if it has at least OPEN_ENDED_LENGTHS distinct lengths.
OPENING_WORDS, OPEN_ENDED_LENGTHS = 2, 12
# A length is typical for a prefix if it has at least 1/N as many rows as the most frequent length.
TYPICAL_LENGTH_ONE_IN = 4
# Positions with more distinct pattern words than this are left unmasked. This does not affect results.
OUTLINE_WORDS = 256

_SHAPE_COLUMNS = ["text", "length", "is_open_ended"]
_TRAILING_WILDCARDS_PATTERN = rf"(?: {re.escape(WILDCARD)})++\z"


@dataclass(frozen=True)
class Templates:
    """A learned set of templates. Save the `rules` table to assign new rows to the same templates.

    Each rule is either a maximum `_length` for a prefix (`_opening`) or a `_pattern`: a word array with nulls for
    wildcards. Every pattern has at least one fixed word and is indexed by the hash (`_item`) of its least shared one.
    """

    rules: DataFrame

    @classmethod
    def learn(cls, history: DataFrame) -> Templates:
        """Learn templates from the messages in `history`, excluding error rows."""
        return cls(
            _learn_rules(filter_not_null(history, "message").filter(~is_error_row()))
        )

    def assign(self, history: DataFrame) -> DataFrame:
        """Add `template_id` and `template` to every row. An unmatched message is used as its own template.

        Words that appear in no pattern at their position cannot affect matching, so they are masked. Only the distinct
        masked messages (*outlines*) are matched, and the results are joined back to the rows on the outline hash.
        """
        masked = self._with_outlines(
            history.select(F.struct(*history.columns).alias("_row"), "message")
        )
        best_matches = Lookup.store(
            self._best_fits(masked.select(_SHAPE_COLUMNS).distinct())
        )
        hashed = masked.select("_row", F.xxhash64(*_SHAPE_COLUMNS).alias("_outline"))
        rows = best_matches.join_stored(hashed, ["_outline"]).select(
            "_row.*", "_template"
        )
        template = F.coalesce("_template", "message", F.lit(NO_MESSAGE))
        assigned = rows.withColumn(
            "template", F.when(is_error_row(), REJECTED_PAYLOAD).otherwise(template)
        )
        return assigned.select(
            *history.columns, F.xxhash64("template").alias("template_id"), "template"
        )

    def _with_outlines(self, rows: DataFrame) -> DataFrame:
        """Return each `_row` with its outline: `text` with masked words left empty, `length` and `is_open_ended`."""
        texts = _with_capped_length(
            rows.withColumn("text", _normalize_spaces()),
            self._lookup("_length", "_opening"),
        )

        def mask_unknown_word(word: Column, fixed_hashes: Column) -> Column:
            return F.when(
                fixed_hashes.isNull() | F.array_contains(fixed_hashes, F.hash(word)),
                word,
            )

        with_fixed_words = Lookup.store(self._fixed_words()).join_stored(
            texts, ["length"]
        )
        text = F.array_join(
            F.zip_with(split_words(), "fixed", mask_unknown_word), " ", ""
        ).alias("text")
        return with_fixed_words.select(
            "_row", text, "length", F.col("_length").isNotNull().alias("is_open_ended")
        )

    def _fixed_words(self) -> DataFrame:
        """Return the `fixed` word hashes by position for each pattern `length`, or null above `OUTLINE_WORDS` words."""
        exploded_words = F.posexplode("_pattern").alias("position", "word")
        words = self.rules.select(
            F.size("_pattern").alias("length"), exploded_words
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("length", "position").orderBy("word")
        )
        capped_words = words.withColumn("rank", rank).filter(
            F.col("rank") <= OUTLINE_WORDS + 1
        )
        hashes = F.when(
            F.count("*") <= OUTLINE_WORDS, F.collect_list(F.hash("word"))
        ).alias("hashes")
        ordered_hashes = F.sort_array(F.collect_list(F.struct("position", "hashes")))[
            "hashes"
        ]
        return (
            capped_words.groupBy("length", "position")
            .agg(hashes)
            .groupBy("length")
            .agg(ordered_hashes.alias("fixed"))
        )

    def _best_fits(self, outlines: DataFrame) -> DataFrame:
        """Return the most specific `_template` for each outline with a match, keyed by its hash, `_outline`."""
        unmasked_words = F.transform(
            split_words(), lambda word: F.when(word != "", word)
        )
        word_hashes = outlines.withColumn(
            "_item", F.explode(_positional_word_hashes(unmasked_words))
        )
        candidates = self._lookup("_pattern", "_item").join_stored(
            word_hashes, ["_item"], "inner"
        )
        word_matches = F.zip_with(
            "_pattern",
            split_words(),
            lambda fixed, word: fixed.isNull() | (fixed == word),
        )
        template = F.array_join("_pattern", " ", WILDCARD)
        tail_template = F.when(
            F.col("is_open_ended"),
            F.regexp_replace(
                template, _TRAILING_WILDCARDS_PATTERN, f" {TAIL_WILDCARD}"
            ),
        )
        sort_key = F.struct(
            F.array_size(F.array_compact("_pattern")),
            F.coalesce(tail_template, template).alias("_template"),
        )
        matches = candidates.filter(F.array_min(word_matches)).select(
            *_SHAPE_COLUMNS, sort_key.alias("ranked")
        )
        best_matches = matches.groupBy(_SHAPE_COLUMNS).agg(
            F.max("ranked").alias("ranked")
        )
        return best_matches.select(
            F.xxhash64(*_SHAPE_COLUMNS).alias("_outline"), "ranked._template"
        )

    def _lookup(self, kind: str, key: str) -> Lookup:
        return Lookup.measure(filter_not_null(self.rules, kind).select(key, kind))


def mine_templates(history: DataFrame) -> DataFrame:
    """Learn templates from the log rows and assign a template to each row."""
    return Templates.learn(history).assign(history)


@keeps_only_its_result
@tight_compression()
def _learn_rules(rows: DataFrame) -> DataFrame:
    texts = rows.groupBy(_normalize_spaces().alias("text")).agg(
        F.count("*").alias("rows")
    )
    # Sorting keeps similar texts adjacent, which improves compression each time they are materialized.
    texts = materialize(texts.sortWithinPartitions("text"))
    length_caps = Lookup.store(_typical_lengths(_with_prefix_key(texts)))
    clustered = group_by_wording(
        _with_capped_length(texts, length_caps).select("text", "length", "rows")
    )
    patterns = materialize(_extract_patterns(materialize(clustered))).withColumn(
        "length", F.size("_pattern")
    )
    word_hashes = patterns.select(
        "_pattern", F.explode(_positional_word_hashes(F.col("_pattern"))).alias("_item")
    )
    with_counts = Lookup.store(word_hashes.groupBy("_item").count()).join_stored(
        word_hashes, ["_item"]
    )
    indexed_patterns = with_counts.groupBy("_pattern").agg(
        F.min(F.struct("count", "_item"))["_item"].alias("_item")
    )
    return indexed_patterns.unionByName(length_caps.table, allowMissingColumns=True)


def _normalize_spaces() -> Column:
    """Trim `message` and collapse repeated spaces."""
    return F.array_join(F.array_remove(F.split("message", " "), ""), " ")


def _with_prefix_key(texts: DataFrame) -> DataFrame:
    """Add the word count (`length`) and prefix hash (`_opening`) of each `text`."""
    words = F.array_remove(F.split("text", " "), "")
    return texts.withColumns(
        {
            "length": F.size(words),
            "_opening": F.xxhash64(F.slice(words, 1, OPENING_WORDS)),
        }
    )


def _typical_lengths(messages: DataFrame) -> DataFrame:
    """Return the largest typical word count (`_length`) for each prefix (`_opening`) of variable-length messages."""
    length_counts = messages.groupBy("_opening", "length").agg(
        F.sum("rows").alias("rows")
    )
    is_typical = TYPICAL_LENGTH_ONE_IN * F.col("rows") >= F.max("rows").over(
        Window.partitionBy("_opening")
    )
    by_prefix = length_counts.withColumn(
        "usual", F.when(is_typical, F.col("length"))
    ).groupBy("_opening")
    prefix_stats = by_prefix.agg(
        F.count("*").alias("lengths"), F.max("usual").alias("_length")
    )
    return prefix_stats.filter(F.col("lengths") >= OPEN_ENDED_LENGTHS).drop("lengths")


def _with_capped_length(texts: DataFrame, length_caps: Lookup) -> DataFrame:
    """Add the word count (`length`) of each `text`, capped at its prefix's `_length` if there is one."""
    return length_caps.join_stored(_with_prefix_key(texts), ["_opening"]).withColumn(
        "length", F.least("length", "_length")
    )


def _positional_word_hashes(words: Column) -> Column:
    """Hash each non-null word together with its position and the word count, `length`."""
    hashes = F.transform(
        words,
        lambda word, position: F.when(
            word.isNotNull(), F.xxhash64("length", position, word)
        ),
    )
    return F.array_compact(hashes)


def _extract_patterns(messages: DataFrame) -> DataFrame:
    """Extract each distinct `_pattern` from messages clustered by `wording`, dropping those that cover only one row."""
    words = messages.select(
        "wording", "rows", F.posexplode(split_words()).alias("position", "word")
    )
    word_counts = words.groupBy("wording", "position", "word").agg(
        F.sum("rows").alias("rows")
    )
    is_fixed = (F.count("*") == 1) | (
        (F.count("*") <= MAX_ALTERNATIVES) & (F.min("rows") >= MIN_ROWS)
    )
    positions = word_counts.groupBy("wording", "position").agg(
        is_fixed.alias("is_fixed")
    )
    ordered_flags = F.sort_array(F.collect_list(F.struct("position", "is_fixed")))[
        "is_fixed"
    ]
    masks = Lookup.store(positions.groupBy("wording").agg(ordered_flags.alias("mask")))
    with_masks = masks.join_stored(messages, ["wording"], "inner")
    pattern = F.zip_with(
        split_words(), "mask", lambda word, keep: F.when(keep, word)
    ).alias("_pattern")
    return (
        with_masks.groupBy(pattern)
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
