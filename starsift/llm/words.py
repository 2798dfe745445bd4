"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm.arrays import binary_array, lengths_to_offsets, raw_bytes, translate

_LOWER_CASE = bytes(range(256)).lower()


def _build_word_byte_table(ascii_chars: str) -> bytes:
    """Build a lookup table marking ``ascii_chars`` and all non-ASCII bytes as word bytes."""
    return bytes(byte > 127 or chr(byte) in ascii_chars for byte in range(256))


LETTERS = _build_word_byte_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_word_byte_table(string.ascii_letters + string.digits)
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))


class Words(NamedTuple):
    """The words of a batch in reading order, with A-Z lower-cased."""

    values: pa.Array
    bounds: np.ndarray  # Offsets into values that delimit each text's words
    starts: np.ndarray  # Byte offset of each word within its text
    lengths: np.ndarray


def split_words(texts: pa.Array, word_byte_table: bytes) -> Words:
    """Split each text into words, defined as maximal runs of word bytes."""
    data, text_offsets = raw_bytes(texts)
    is_word_byte = translate(data, word_byte_table, bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False

    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    values = binary_array(
        translate(data[is_word_byte], _LOWER_CASE), lengths_to_offsets(lengths)
    )
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        values,
        offsets,
        starts - np.repeat(text_offsets[:-1], np.diff(offsets)),
        lengths,
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, hashing each distinct value only once."""
    encoded = values.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]
