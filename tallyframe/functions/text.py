"""Text column expressions: trimming, field splitting, punctuation stripping and tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set a Java-style trim removes from both ends of a field.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Review punctuation turned into a space before tokenizing:  " , . ! ? : ; ( ) [ ] + - * /  CR  LF
REVIEW_PUNCTUATION_PATTERN = r'[",.!?:;()\[\]+\-*/\r\n]'


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_outer(c: str | Column) -> Column:
    """Strip characters up to U+0020 from both ends; tabs and line breaks go too, unlike ``trim``.

    Most values carry no padding, so the trim runs only when the first or last character is at
    most U+0020. The byte comparison is exact: every character above U+007F is encoded with
    bytes above 0x7F.
    """
    c = col_of(c)
    space = F.lit(" ")
    padded = (F.substring(c, 1, 1) <= space) | (F.substring(c, -1, 1) <= space)
    return F.when(padded, F.btrim(c, F.lit(CONTROL_AND_SPACE))).otherwise(c)


def non_empty(c: str | Column) -> Column:
    """True for a non-empty string, false for the empty string, NULL for NULL (a filter drops it)."""
    return F.length(col_of(c)) > 0


def count_char(c: str | Column, ch: str) -> Column:
    """Number of occurrences of the single character ``ch``."""
    c = col_of(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def first_field(c: str | Column, sep: str) -> Column:
    """Text before the first separator (the whole text when there is none)."""
    return F.substring_index(col_of(c), sep, 1)


def last_field(c: str | Column, sep: str) -> Column:
    """Text after the last separator (the whole text when there is none)."""
    return F.substring_index(col_of(c), sep, -1)


def middle_field(c: str | Column, sep: str) -> Column:
    """Text between the first and the last separator, separators inside kept.

    Meant for lines with at least two separators, such as ``id,title, with commas,genres``.
    """
    c = col_of(c)
    head = F.length(first_field(c, sep))
    tail = F.length(last_field(c, sep))
    return F.substring(c, head + 2, F.length(c) - head - tail - 2)


def split_trimmed(c: str | Column, sep_pattern: str) -> Column:
    """Split on a regex, trim each part, drop empty parts; order and repeats are kept."""
    parts = F.transform(F.split(col_of(c), sep_pattern), lambda p: trim_outer(p))
    return F.filter(parts, lambda p: F.length(p) > 0)


def strip_review_punctuation(c: str | Column) -> Column:
    """Replace each review punctuation character, CR and LF by a space."""
    return F.regexp_replace(col_of(c), REVIEW_PUNCTUATION_PATTERN, " ")


def space_tokens(c: str | Column) -> Column:
    """Split on the space character only and drop empty tokens; tabs and emoji stay in tokens."""
    return F.array_remove(F.split(col_of(c), " "), "")


def normalized_review(c: str | Column) -> Column:
    """Review text with punctuation replaced, outer control characters trimmed, lower-cased."""
    return F.lower(trim_outer(strip_review_punctuation(c)))
