"""The log table's text encoding: JSON string escaping without the enclosing quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped with a backslash prefix. The backslash itself must come first.
_BACKSLASH_ESCAPED_CHARS = '\\"/'
# Control characters with a single-letter escape, and the corresponding letters.
_SHORT_ESCAPE_CHARS = "\b\f\n\r\t"
_SHORT_ESCAPE_LETTERS = "bfnrt"
# Characters that are always escaped; those without a single-letter escape use a Unicode escape.
_UNPRINTABLE_PATTERN = r"[\u0000-\u001F\u007F-\u009F\u2000-\u20FF]"
# Matches exactly the sequences that `escape` produces.
_ESCAPE_SEQUENCE_PATTERN = (
    r'\\(?:[\\"/bfnrt]|u(?:000[0-7BEF]|00[189][0-9A-F]|007F|20[0-9A-F]{2}))'
)


def escape(text: Column) -> Column:
    r"""Escape text for storage in the log table, so that `/var` becomes `\/var`. Nulls are preserved."""
    backslash_escaped = text
    for char in _BACKSLASH_ESCAPED_CHARS:
        backslash_escaped = F.replace(
            backslash_escaped, F.lit(char), F.lit("\\" + char)
        )
    unprintable_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_UNPRINTABLE_PATTERN), 0)
    )
    fully_escaped = F.aggregate(
        unprintable_chars,
        backslash_escaped,
        lambda acc, char: F.replace(acc, char, _escape_char(char)),
    )
    # Fast path: nearly all log text is printable ASCII.
    return F.when(text.rlike(r"\A[ -~]*+\z"), backslash_escaped).otherwise(
        fully_escaped
    )


def unescape(text: Column) -> Column:
    """Reverse one level of `escape`, left to right. Sequences that `escape` does not produce are left unchanged."""
    pieces = F.regexp_extract_all(
        text, F.lit(rf"[^\\]+|{_ESCAPE_SEQUENCE_PATTERN}|\\"), 0
    )
    return F.when(
        text.contains("\\"), F.array_join(F.transform(pieces, _unescape_sequence), "")
    ).otherwise(text)


def _escape_char(char: Column) -> Column:
    short_escape = F.concat(
        F.lit("\\"), F.translate(char, _SHORT_ESCAPE_CHARS, _SHORT_ESCAPE_LETTERS)
    )
    unicode_escape = F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(char)), 4, "0"))
    return F.when(char.isin(*_SHORT_ESCAPE_CHARS), short_escape).otherwise(
        unicode_escape
    )


def _unescape_sequence(piece: Column) -> Column:
    return (
        F.when(~piece.startswith("\\") | (piece == "\\"), piece)
        .when(
            piece.startswith("\\u"),
            F.decode(F.unhex(F.substring(piece, 3, 4)), "UTF-16BE"),
        )
        .otherwise(
            F.translate(
                F.substring(piece, 2, 1), _SHORT_ESCAPE_LETTERS, _SHORT_ESCAPE_CHARS
            )
        )
    )
