"""Detect and remove benchmark contamination in training documents.

Benchmark items are normalised to words and compiled into a suffix automaton (see ``automaton``),
which is broadcast. Documents are matched map-side, so the corpus is never shuffled. A benchmark
too large for one automaton is sharded, with one pass over the corpus per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from starsift.llm.arrays import list_array, sorted_distinct
from starsift.llm.automaton import SEPARATOR, ItemAutomaton, to_word_stream
from starsift.llm.columns import text_bytes, unique_column_name
from starsift.llm.spans import (
    SPANS,
    merge_spans,
    span_lists,
    remove_text_spans,
    total_length,
)
from starsift.llm.tasks import batch_udf, prepare_session
from starsift.llm.words import LETTERS_AND_DIGITS, split_words
from starsift.sources.scratch import IterationCheckpoint

AUTOMATON_BYTES = 2**22

_MATCHES = (
    f"struct<n_words: long, words: {SPANS}, bytes: {SPANS}, items: array<string>>"
)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each ``text``'s overlap with ``benchmark`` (``item_id``, ``text``).

    A word sequence shared with an item is contaminated if it has at least ``min_words`` words or
    covers at least ``item_coverage`` of that item. Adds ``n_words``, ``n_hit`` (contaminated word
    count), ``leaked_spans`` (byte spans) and ``leaked_items`` (distinct ids, sorted as strings).

    All rows are preserved, and existing columns with those names are replaced. Null texts in either
    input are treated as empty. Items with a null id still match but aren't listed.
    ``automaton_bytes`` is the approximate size of each benchmark shard that is collected and
    broadcast, and does not affect the result.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError("Need min_words >= 1 and 0 < item_coverage <= 1")
    spark = documents.sparkSession
    temp_col = unique_column_name(documents, "matches")
    prepare_session(spark)
    match_exprs = (
        array(_Matcher(items, min_words, item_coverage).column(spark))
        for items in _benchmark_shards(benchmark, automaton_bytes)
    )
    annotated = documents.withColumn(temp_col, next(match_exprs))
    checkpoint = IterationCheckpoint()
    for match_expr in match_exprs:
        # Checkpoint each pass so a task never holds several automata in memory at once.
        annotated = checkpoint.store(annotated).withColumn(
            temp_col, concat(temp_col, match_expr)
        )

    matches = col(temp_col)
    contamination_cols = {
        "n_words": matches[0]["n_words"],
        "n_hit": total_length(merge_spans(flatten(matches["words"]))),
        "leaked_spans": merge_spans(flatten(matches["bytes"])),
        "leaked_items": sort_array(array_distinct(flatten(matches["items"]))),
    }
    return annotated.withColumns(contamination_cols).drop(temp_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.5, **limits
) -> DataFrame:
    """Run ``with_contamination`` with ``limits`` and remove the contaminated spans from ``text``.

    Documents whose fraction of contaminated words exceeds ``max_hit_share`` are dropped, since the
    rest of the text likely relates to the item too. Clean rows, including null texts, are unchanged.
    """
    annotated = with_contamination(documents, benchmark, **limits)
    filtered = annotated.filter(col("n_hit") <= max_hit_share * col("n_words"))
    clean_text = remove_text_spans(
        documents.sparkSession, col("text"), col("leaked_spans")
    )
    return filtered.withColumn("text", clean_text)


def _benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("data")
    ).distinct()
    item_size = length("data") + coalesce(length("item_id"), lit(0))
    num_shards = max(1, -(-(items.agg(F.sum(item_size)).first()[0] or 0) // max_bytes))
    for shard in range(num_shards):
        yield items.filter(
            pmod(xxhash64("item_id", "data"), lit(num_shards)) == shard
        ).toArrow()


class _Matcher:
    """Matches batches of texts against one benchmark shard."""

    def __init__(self, items: pa.Table, min_words: int, coverage: float):
        words = split_words(items["data"].combine_chunks(), LETTERS_AND_DIGITS)
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._automaton = ItemAutomaton(
            encoded.indices.to_numpy(), words.bounds, min_words, coverage
        )

    def column(self, spark: SparkSession) -> Column:
        """Broadcast this matcher and return an expression that applies it to ``text``."""
        broadcast = spark.sparkContext.broadcast(self)
        return batch_udf(spark, lambda data: broadcast.value.match(data), _MATCHES)(
            text_bytes()
        )

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word and byte spans, and matched item ids."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(SEPARATOR).to_numpy()
        )
        stream = to_word_stream(word_ids, words.bounds)
        text_starts = words.bounds + np.arange(len(words.bounds))
        starts, ends, windows = self._automaton.windows_in(stream)

        n_starts, n_ends = (
            np.bincount(pos, minlength=len(stream)) for pos in (starts, ends)
        )
        boundaries = np.flatnonzero(
            np.diff(np.cumsum(n_starts - n_ends) > 0, prepend=False)
        )
        text_idx = np.searchsorted(text_starts, boundaries[::2], "right") - 1
        # The stream contains one separator for each preceding text.
        first = boundaries[::2] - text_idx
        last = boundaries[1::2] - 1 - text_idx
        word_offset = words.bounds[text_idx]
        byte_end = words.starts[last] + words.lengths[last]
        fields = {
            "n_words": np.diff(words.bounds),
            "words": span_lists(
                first - word_offset, last + 1 - word_offset, text_idx, len(texts)
            ),
            "bytes": span_lists(words.starts[first], byte_end, text_idx, len(texts)),
            "items": self._items(
                np.searchsorted(text_starts, ends) - 1, windows, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def _items(
        self, text_idx: np.ndarray, windows: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_idx, windows = np.divmod(sorted_distinct(text_idx << 32 | windows), 2**32)
        items, counts = self._automaton.items_of(windows)
        text_idx, items = np.divmod(
            sorted_distinct(np.repeat(text_idx, counts) << 32 | items), 2**32
        )
        ids = self._item_ids.take(items)
        valid_text_idx = text_idx[ids.is_valid().to_numpy(zero_copy_only=False)]
        return list_array(
            ids.drop_null(), np.searchsorted(valid_text_idx, np.arange(num_texts + 1))
        )
