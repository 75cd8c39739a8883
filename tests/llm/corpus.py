"""Small test corpora. All words, toxic terms and malformed text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ba", "ke", "lo", "mi", "nu", "ru", "ta", "ve", "zo", "dax", "gri", "plo")
WORDS = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ("", *SYLLABLES)
]
TOXIC_WORDS = ("snarf", "grubble", "twerpish", "blorg")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "one",
    "  It's DON'T we'll x'y 12345 3.14 ...!?  ",
    "ΟΔΟΣ İstanbul ǅ ß ﬁn e\u0301 \u0301a \u212b",
    "no\xa0break\u2003em\u2028line\x85next\x1cfile\u200bzero\ufeffmark\x00null",
    "日本語のテキスト 😀👩\u200d👧 \U0010ffff",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof text|> </w>",
    "x" * 20_000,
    "line\nline\n \n \nline\r\n#*$%&|<>",
]


def prose(dice: random.Random, n_words: int) -> str:
    """Generate random text with twelve words per sentence and four sentences per line."""
    words = dice.choices(WORDS, k=n_words)
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def replace_random_words(
    dice: random.Random, text: str, replacements: Iterable[str]
) -> str:
    """Substitute each of `replacements` for a randomly chosen word in `text`."""
    words = text.split(" ")
    for word in replacements:
        words[dice.randrange(len(words))] = word
    return " ".join(words)


def insulting(dice: random.Random, n_words: int) -> str:
    return replace_random_words(
        dice, prose(dice, n_words), dice.choices(TOXIC_WORDS, k=3)
    )


def junk(dice: random.Random, n_words: int) -> str:
    """Generate low-quality text: symbol-heavy, all caps, a navigation menu or repeated words."""
    words = prose(dice, n_words).split()
    variants = (
        "#$ ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:3] * n_words)),
    )
    return dice.choice(variants)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from `(doc_id, text)` rows."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 2), "doc_id BIGINT, text STRING"
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, F.lit("the caller's")))
