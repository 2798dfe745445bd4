"""Exact substring deduplication using a sharded suffix array.

A window is a substring of the minimum match length. The suffix array of a corpus doesn't fit on
one machine, but it is enough to colocate equal windows in the same shard:

1. Split texts into segments of windows that share an anchor (see ``anchors``), initially shuffling
   only their digests. An anchor that occurs once in the corpus has no repeated window.
2. Fetch each distinct segment of the remaining anchors once, weighted by its copy count.
3. Partition the segments into shards by anchor. In each shard, a Burrows-Wheeler transform finds
   the intervals of equal windows (see ``bwt``); those with a total weight of two or more are
   repeats. If all segments of an anchor have duplicates, every interval qualifies, so indexing
   is skipped.
4. Join the repeated spans back to every occurrence of their segment.

A skewed anchor whose segments exceed the shard size, such as a licence line, isn't indexed
directly. Its segments are processed recursively with longer anchors, up to the full window length.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    struct,
    transform,
    xxhash64,
)

from starsift.llm import anchors, bwt
from starsift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    run_offsets,
)
from starsift.llm.columns import fingerprint, text_bytes, unique_column_name
from starsift.llm.spans import SPANS, merge_spans, span_lists, remove_text_spans
from starsift.llm.tasks import (
    Columns,
    Store,
    keep,
    map_batches,
    map_partitions,
    workspace,
)
from starsift.operators.joins import lookup

SHARD_BYTES = 2**17

_SEGMENTS_SCHEMA = "key binary, copies long, start int, length int, anchor long, recurs boolean, digest binary"
_FETCHED_SCHEMA = (
    "digest binary, copies long, anchor long, crowded boolean, data binary"
)


def with_repeated_spans(
    documents: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges of ``text`` covered by repeated substrings.

    A substring of ``min_length`` UTF-8 bytes is repeated if it also occurs at another position, in
    the same text or another. All occurrences are marked, including overlapping ones, and matches
    never cross document boundaries.

    All rows and other columns are preserved. Null or short texts have no spans. Duplicate rows
    count as repeats of each other, and ``doc_id`` may be null or non-unique. ``shard_bytes``
    limits memory per task and does not affect the result.
    """
    if min_length < 1 or not 2 * min_length <= shard_bytes <= bwt.MAX_BYTES // 4:
        raise ValueError(
            f"Need 2 <= 2 * min_length <= shard_bytes <= {bwt.MAX_BYTES // 4}"
        )
    # Include the id in the join key so that duplicate texts don't cause skew.
    row_key = fingerprint("doc_id", xxhash64("text"))
    texts = documents.select(
        row_key.alias("key"), text_bytes().alias("data"), lit(1).alias("copies")
    )
    anchor_lengths = sorted(
        {max(1, min_length // 4), max(1, min_length * 4 // 5), min_length}
    )
    matches = _find_spans(texts, min_length, anchor_lengths, shard_bytes, keep)

    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    joined = documents.withColumn(key_col, row_key).join(
        matches.toDF(key_col, spans_col), key_col, "left"
    )
    spans_or_empty = coalesce(spans_col, array().cast(SPANS))
    return joined.withColumn("repeated_spans", spans_or_empty).drop(key_col, spans_col)


def remove_repeats(documents: DataFrame, min_length: int = 200) -> DataFrame:
    """Apply ``with_repeated_spans`` and remove the spans from ``text``. Null texts stay null."""
    with_spans = with_repeated_spans(documents, min_length)
    cleaned_text = remove_text_spans(
        documents.sparkSession, col("text"), col("repeated_spans")
    )
    return with_spans.withColumn("text", cleaned_text)


def _find_spans(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    store_result: Store,
) -> DataFrame:
    """Return ``key`` and merged ``spans`` for each ``(key, data, copies)`` row with a repeat."""
    anchor_length, *remaining_lengths = anchor_lengths
    with workspace() as store:
        with workspace() as store_segments:
            split_segments = partial(
                _split_into_segments, window=window, anchor_length=anchor_length
            )
            segments = store_segments(
                map_partitions(texts, split_segments, _SEGMENTS_SCHEMA)
            )
            is_skewed = (F.sum("length") > shard_bytes) & lit(bool(remaining_lengths))
            occurrences = F.sum(col("copies") + col("recurs").cast("int"))
            repeated_anchors = (
                segments.groupBy("anchor")
                .agg(occurrences.alias("places"), is_skewed.alias("crowded"))
                .filter("places > 1")
            )
            candidates = store(
                lookup(segments, repeated_anchors, ["anchor"]).drop("places", "recurs")
            )

        distinct_segments = store(_fetch_distinct(texts, candidates))
        segment_spans = map_partitions(
            distinct_segments.filter("NOT crowded")
            .repartition("anchor")
            .sortWithinPartitions("anchor"),
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            f"digest binary, spans {SPANS}",
        )
        skewed = distinct_segments.filter("crowded").select(
            col("digest").alias("key"), "data", "copies"
        )
        if not skewed.isEmpty():
            segment_spans = segment_spans.union(
                _find_spans(skewed, window, remaining_lengths, shard_bytes, store)
            )

        def to_text_offsets(span):
            return struct(
                *(
                    (span[field] + col("start")).alias(field)
                    for field in ("start", "end")
                )
            )

        grouped = lookup(candidates, segment_spans, ["digest"]).groupBy("key")
        text_spans = grouped.agg(
            flatten(collect_list(transform("spans", to_text_offsets))).alias("all")
        )
        return store_result(
            text_spans.select("key", merge_spans(col("all")).alias("spans"))
        )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[Columns]:
    for batch in batches:
        chunks, row_indices, digests = [], [], []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for chunk in anchors.iter_segments(data, window, anchor_length):
                chunks.append(chunk)
                row_indices += [row_index] * len(chunk.start)
                ranges = zip(chunk.start.tolist(), chunk.length.tolist())
                digests += [
                    xxhash.xxh3_128_digest(data[start : start + n])
                    for start, n in ranges
                ]
        if chunks:
            source_rows = batch.select(["key", "copies"]).take(row_indices)
            yield {
                **dict(
                    zip(anchors.Segments._fields, map(np.concatenate, zip(*chunks)))
                ),
                "key": source_rows["key"],
                "copies": source_rows["copies"],
                "digest": pa.array(digests, pa.binary()),
            }


def _fetch_distinct(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch the bytes of each distinct segment from one of the texts that contain it."""
    location = F.min(struct("key", "start", "length", "anchor", "crowded")).alias(
        "place"
    )
    distinct_segments = candidates.groupBy("digest").agg(
        F.sum("copies").alias("copies"), location
    )
    request = struct("digest", "copies", "start", "length", "anchor", "crowded")
    requests = (
        distinct_segments.select("digest", "copies", "place.*")
        .groupBy("key")
        .agg(collect_list(request).alias("wanted"))
    )
    source_texts = (
        texts.select("key", "data").join(requests, "key").dropDuplicates(["key"])
    )

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        data, offsets = raw_bytes(batch["data"])
        requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        lengths = requested["length"].to_numpy()
        starts = (
            offsets[batch["wanted"].value_parent_indices()]
            + requested["start"].to_numpy()
        )
        segment_data = binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        return {
            **dict(zip(requested.column_names, requested.columns)),
            "data": segment_data,
        }

    return map_batches(source_texts.drop("key"), extract_segments, _FETCHED_SCHEMA)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Shard segments that are sorted by anchor and search each shard. Anchors are never split."""
    for batch in _rebatch_by_anchor(batches):
        offsets = run_offsets(batch["anchor"].to_numpy())
        min_copies = np.minimum.reduceat(batch["copies"].to_numpy(), offsets[:-1])
        all_duplicated = np.repeat(min_copies > 1, np.diff(offsets))
        yield _full_segment_spans(batch.filter(all_duplicated))

        batch = batch.filter(~all_duplicated)
        offsets = run_offsets(batch["anchor"].to_numpy())
        shard_offsets = offsets[
            run_offsets(raw_bytes(batch["data"])[1][offsets[:-1]] // shard_bytes)
        ]
        for start, end in zip(shard_offsets, shard_offsets[1:]):
            yield _search_shard(batch[start:end], window)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, buffering each batch's last anchor since it may continue in the next batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_anchor_start = run_offsets(combined["anchor"].to_numpy())[-2]
        yield combined[:last_anchor_start]
        pending = [combined[last_anchor_start:]]
    yield from pending


def _full_segment_spans(batch: pa.RecordBatch) -> Columns:
    lengths = np.diff(raw_bytes(batch["data"])[1])
    spans = span_lists(
        np.zeros_like(lengths), lengths, np.arange(len(batch)), len(batch)
    )
    return {"digest": batch["digest"], "spans": spans}


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    data, offsets = raw_bytes(shard["data"])
    # Windows that cross a segment boundary get zero weight.
    window_counts = np.diff(offsets) - window + 1
    weights = np.zeros(len(data))
    weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        shard["copies"].to_numpy(), window_counts
    )
    repeat_starts = np.flatnonzero(
        (bwt.count_occurrences(data, weights, window) > 1) & (weights > 0)
    )

    segment_ids = np.searchsorted(offsets, repeat_starts, "right") - 1
    runs = run_offsets(repeat_starts + segment_ids - np.arange(len(repeat_starts)))
    first = repeat_starts[runs[:-1]]
    last = repeat_starts[runs[1:] - 1]
    segment_ids = segment_ids[runs[:-1]]
    starts = first - offsets[segment_ids]
    ends = last + window - offsets[segment_ids]
    matched_ids = segment_ids[run_offsets(segment_ids)[:-1]]
    spans = span_lists(starts, ends, segment_ids, len(shard))
    return {
        "digest": shard["digest"].take(matched_ids),
        "spans": spans.take(matched_ids),
    }
