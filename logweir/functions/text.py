"""Splitting, searching and masking log text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "<*>"


def split_lines(text: Column) -> Column:
    """Split `text` into an array of lines on line feeds only. The trailing line feed is optional."""
    lines = F.split(text, "\n")
    return F.slice(
        lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
    )


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether `text` contains `phrase`, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + re.escape(phrase))


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether `text` contains any of `phrases` as a case-sensitive substring."""
    return reduce(or_, (text.contains(phrase) for phrase in phrases))


def mask_numbers(text: Column) -> Column:
    """Replace every space-delimited token that contains an ASCII digit with the wildcard."""
    # Matching only from the start of a token, without backtracking, keeps the run time linear on very long tokens.
    return F.regexp_replace(text, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*", WILDCARD)
