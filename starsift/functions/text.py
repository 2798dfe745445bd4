"""Text normalization and tokenization, using Unicode definitions of whitespace and letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rlike,
    rtrim,
    trim,
)

# Code points with the Unicode White_Space property. By default, ``trim`` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return trim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def or_default(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(empty_to_null(text), lit(default))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null input."""
    return coalesce(ltrim(text, lit(WHITE_SPACE)) != "", lit(False))


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains a letter in any script."""
    return rlike(text, lit(r"\p{L}"))


def fold(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim both ends."""
    return trim(regexp_replace(lower(text), r"\p{IsWhite_Space}+", " "))


def fold_sentence(text: Column | str) -> Column:
    """Normalize with ``fold`` and strip trailing periods, returning null if the result is empty."""
    return empty_to_null(rtrim(fold(text), lit(" .")))


def distinct_words(text: Column | str, min_length: int = 1) -> Column:
    """Extract distinct lowercase words (maximal letter runs) of at least ``min_length`` letters."""
    words = regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}+"), 0)
    return array_distinct(words)
