"""Word-based language identification with character n-gram backoff.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest n-grams found in any language. A text's
score is the sum of its word scores.

Words are lowercased runs of Unicode letters and marks. Words and n-grams are stored as 64-bit
hashes.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log

from starsift.llm import arrays
from starsift.llm.columns import valid_text, with_struct_fields
from starsift.llm.tasks import batch_udf, map_partitions, workspace
from starsift.llm.words import LETTERS, hash_strings, split_words

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
# Sentinel order for whole-word features. An n-gram's order is its length.
_WORD = 0
# Log frequency assigned to features not seen in a language.
_PENALTY = math.log(1e-7)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse model with one entry per (language, word or n-gram), sorted by ``features``."""

    languages: list[
        str
    ]  # sorted by training word count, descending; earlier entries win ties
    longest_gram: int
    features: np.ndarray
    language_of: np.ndarray
    gains: np.ndarray  # log frequency minus _PENALTY, floored at 0

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and confidence score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            batch = _Batch(texts)
            logits = np.column_stack(
                [batch.per_text(row) for row in self._scores(batch.words).T]
            )
            # Words aren't independent evidence, so divide by sqrt(word count) before the softmax.
            logits /= np.sqrt(np.maximum(batch.per_text(np.ones(len(batch.words))), 1))[
                :, None
            ]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letter] = np.array(self.languages, object)[
                odds.argmax(axis=1)[has_letter]
            ]
            confidence[has_letter] = 1 / odds.sum(axis=1)[has_letter]
        columns = [pa.array(labels, pa.string()), pa.array(confidence)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _scores(self, words: pa.Array) -> np.ndarray:
        """Score each word per language, backing off to shorter n-grams until a feature matches."""
        n_langs = len(self.languages)
        scores = np.zeros((len(words), n_langs), np.float32)
        unscored = np.arange(len(words))
        for order in (_WORD, *range(self.longest_gram, 0, -1)):
            features, word_idx = _features(words.take(unscored), order)
            starts = np.searchsorted(self.features, features)
            n_hits = np.searchsorted(self.features, features, "right") - starts
            n_known_features = np.bincount(
                word_idx[n_hits > 0], minlength=len(unscored)
            )
            entry_idx = arrays.concat_ranges(starts, n_hits)
            word_idx = np.repeat(word_idx, n_hits)
            flat_idx = unscored[word_idx] * n_langs + self.language_of[entry_idx]
            contributions = (self.gains[entry_idx] / n_known_features[word_idx]).astype(
                np.float32
            )
            np.add.at(scores.ravel(), flat_idx, contributions)
            unscored = unscored[n_known_features == 0]
        return scores


def train(
    documents: DataFrame, longest_gram: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Train a model on word and n-gram counts from every ``text`` with a non-null ``lang``.

    The model is broadcast, so a minimum frequency caps its size at ``max_entries``; rarer words
    fall back to their n-grams. Duplicate rows are all counted. If there are no labelled words, the
    model has no languages. Raises ``ValueError`` for more than 1,000 languages.
    """
    labelled = documents.filter(col("lang").isNotNull())
    labelled = labelled.select(col("lang").cast("string"), valid_text().alias("text"))
    partials = map_partitions(
        labelled,
        partial(_count_features, longest_gram=longest_gram),
        "lang string, `order` byte, feature long, count long",
    )
    with workspace() as store:
        counts = store(
            partials.groupBy("lang", "order", "feature").agg(F.sum("count").alias("n"))
        )
        totals = store(counts.groupBy("lang", "order").agg(F.sum("n").alias("total")))
        word_totals = totals.filter(col("order") == _WORD).orderBy(
            desc("total"), "lang"
        )
        languages = [row.lang for row in word_totals.take(_MAX_LANGUAGES + 1)]
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"The lang column has over {_MAX_LANGUAGES} values")

        # Frequencies sum to 1 per (language, order), so at most max_entries pass this threshold.
        min_freq = len(languages) * (longest_gram + 1) / max_entries
        freq = col("n") / col("total")
        frequent = counts.join(broadcast(totals), ["lang", "order"]).filter(
            freq >= min_freq
        )
        entries = frequent.select(
            "feature", "lang", (log(freq) - _PENALTY).alias("gain")
        )
        entries = entries.toArrow().sort_by("feature")
    language_idx = pc.index_in(entries["lang"], pa.array(languages, pa.string()))
    return LanguageModel(
        languages,
        longest_gram,
        entries["feature"].to_numpy(),
        language_idx.to_numpy().astype(np.int16),
        np.maximum(entries["gain"].to_numpy(), 0).astype(np.float32),
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` in [0, 1], based only on the full ``text``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Text with no known features gets the most common language, scored as one over the
    number of languages. All rows are preserved, and existing output columns are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = batch_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    return with_struct_fields(documents, predict_udf(valid_text()))


class _Batch:
    """A tokenized batch of texts. Unicode-aware splitting runs only on distinct raw tokens."""

    def __init__(self, texts: pa.Array):
        raw_tokens = split_words(texts, LETTERS)
        encoded = raw_tokens.values.dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
        parts = pc.split_pattern_regex(lowercased, r"[^\pL\pM]+")
        is_nonempty = pc.not_equal(parts.flatten(), "")
        self.words = parts.flatten().filter(is_nonempty)
        self._string_of_word = (
            parts.value_parent_indices().filter(is_nonempty).to_numpy()
        )
        self._strings = encoded.indices.to_numpy()
        self._distinct = len(lowercased)
        self._bounds = raw_tokens.bounds

    def counts(self) -> np.ndarray:
        """Return the occurrence count of each entry in ``words``."""
        return np.bincount(self._strings, minlength=self._distinct)[
            self._string_of_word
        ]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per entry in ``words``, for each text.

        Fixed-point arithmetic keeps each sum independent of the other texts in the batch.
        """
        token_sums = np.bincount(self._string_of_word, values, self._distinct)
        fixed_point = np.rint(token_sums * 1e6).astype(np.int64)
        return arrays.row_sums(fixed_point[self._strings], self._bounds) / 1e6


def _features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their space-padded n-grams, and each hash's word index."""
    if order == _WORD:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    pad = int(order > 1)
    joined = f" {' '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy()
    counts = np.maximum(lengths + 2 * pad - order + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths + 1)[:-1] + 1 - pad, counts
    )
    hashes = np.full(len(starts), order << 32, np.uint64)
    for offset in range(order):
        hashes = arrays.mix_hashes(hashes + code_points[offset:][starts])
    return hashes.view(np.int64), np.repeat(np.arange(len(words)), counts)


def _count_features(batches, longest_gram: int):
    for record_batch in batches:
        for language in record_batch["lang"].unique():
            batch = _Batch(
                record_batch["text"].filter(pc.equal(record_batch["lang"], language))
            )
            word_counts = batch.counts()
            for order in range(longest_gram + 1):
                features, word_idx = _features(batch.words, order)
                encoded = pa.array(features).dictionary_encode()
                size = len(encoded.dictionary)
                yield {
                    "lang": pa.repeat(language, size),
                    "order": np.full(size, order),
                    "feature": encoded.dictionary,
                    "count": np.bincount(
                        encoded.indices.to_numpy(), word_counts[word_idx], size
                    ),
                }
