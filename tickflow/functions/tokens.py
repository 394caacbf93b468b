"""Splitting text lines into words.

White space is exactly space, tab, newline, vertical tab, form feed and
carriage return; no-break, ideographic and other Unicode spaces are word
characters.  A line made only of white space gives no token; otherwise
trailing white space is dropped and the line split at each run of white
space, so leading white space gives one empty first token and an empty line
gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters, as a Java regex character class.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def tokens(line: Column) -> Column:
    """array<string> of the tokens of a line."""
    trimmed = F.regexp_replace(line, WHITESPACE + r"+\z", "")
    return (
        F.when(line.rlike("^" + WHITESPACE + r"+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE + "+", -1))
    )


def letters(word: Column) -> Column:
    """array<string> of the Unicode letters (Lu, Ll, Lt, Lm, Lo) of a word, one per code point."""
    return F.regexp_extract_all(word, F.lit(r"(\p{L})"), 1)


def fold_case(word: Column) -> Column:
    """Locale-independent Unicode lower-case mapping (may lengthen a word)."""
    return F.lower(word)
