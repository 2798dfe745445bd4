"""Hashed token features for the text models. They cover the full text, in any language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
)

from starsift.functions.evaluation import let

# A run of letters. Scripts from U+2E80 up are treated as unspaced, so each letter is a word.
_WORD = r"[\x{0}-\x{2E7F}&&\p{L}]+|\p{L}"


def words(text: Column | str) -> Column:
    """Split text into lowercase words, in order. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)


def unigrams_and_bigrams(column: str) -> Column:
    """Hash unigrams and bigrams. Bigrams distinguish "let us down" from "never let us down"."""

    def append_bigrams(hashes: Column) -> Column:
        bigrams = transform(
            hashes, lambda word_hash, i: F.hash(word_hash, get(hashes, i + 1))
        )
        return concat(hashes, bigrams)

    return let(
        transform(words(column), lambda word: F.hash(lit(column), word)), append_bigrams
    )


def language_tokens() -> Column:
    """Hash the last four letters of each word, capturing function words and suffixes."""
    return transform(words("text"), lambda word: F.hash(substring(word, -4, 4)))


def content_tokens() -> Column:
    """Return the hashed unigrams and bigrams of a review's title and text."""
    return concat(unigrams_and_bigrams("title"), unigrams_and_bigrams("text"))


def rated_content_tokens() -> Column:
    """Return a review's content tokens plus a token for its star rating."""
    return concat(content_tokens(), array(F.hash("star_rating")))
