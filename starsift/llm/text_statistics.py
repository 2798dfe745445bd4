"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import functools
import math
import operator
import sys
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.columns import valid_text
from starsift.llm.tasks import batch_udf

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "sentence_mark",
    "other_sign",
)
STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)

_SENTENCE_MARKS = ".,。、，"
_LINE_ENDINGS = tuple('.!?"”。！？')
_SHORT_WORD = 3


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` array computed over the full ``text``, ordered as in ``STATISTICS``.

    A null text is treated as empty, so all its statistics are 0.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_statistics(text) for text in texts.to_pylist()],
            pa.list_(pa.float32()),
        )

    statistics_udf = batch_udf(documents.sparkSession, compute_batch, "array<float>")
    return documents.withColumn("statistics", statistics_udf(valid_text()))


def compute_statistics(text: str) -> list[float]:
    """Compute the statistics for a single text."""
    char_classes = _character_class_table()[
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    ]
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    num_trigrams = max(len(words) - 2, 0)
    return [
        *(
            np.bincount(char_classes, minlength=len(_CHARACTER_CLASSES))
            / max(len(text), 1)
        ),
        math.log1p(len(words)),
        math.log1p(_share(sum(map(len, words)), len(words))),
        math.log1p(_share(len(words), len(lines))),
        _share(
            sum(n for word, n in word_counts.items() if len(word) <= _SHORT_WORD),
            len(words),
        ),
        _share(len(word_counts), len(words)),
        _share(max(word_counts.values(), default=0), len(words)),
        _share(sum(map(operator.eq, words, words[1:])), len(words)),
        _share(num_trigrams - len(set(zip(words, words[1:], words[2:]))), num_trigrams),
        _share(len(lines) - len(set(lines)), len(lines)),
        _share(sum(line.endswith(_LINE_ENDINGS) for line in lines), len(lines)),
    ]


def _share(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


@functools.cache
def _character_class_table() -> np.ndarray:
    lower, upper, digit, space, sentence_mark, other = range(len(_CHARACTER_CLASSES))
    by_category = dict.fromkeys(("Ll", "Lm", "Lo", "Mn", "Mc"), lower)
    by_category |= {"Lu": upper, "Lt": upper, "Nd": digit, "Zs": space}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (by_category.get(category, other) for category in categories), np.uint8
    )
    table[[*map(ord, "\t\n\r")]] = space
    table[[*map(ord, _SENTENCE_MARKS)]] = sentence_mark
    return table
