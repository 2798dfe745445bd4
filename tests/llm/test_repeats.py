"""Test repeated substring detection against a brute-force sliding window count."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import anchors, bwt, queries, repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_rows, values

repetitive_bytes = st.lists(
    st.sampled_from(b"ab\x00\xff"), min_size=1, max_size=150
).map(bytes)


@settings(deadline=None)
@given(repetitive_bytes | st.binary(min_size=1), st.integers(1, 30), st.integers(1, 4))
def test_suffix_and_lcp_arrays_are_exact_up_to_limit(pattern, limit, repetitions):
    data = pattern * repetitions
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    suffix_array = bwt.suffix_array(symbols, limit)
    suffixes = [data[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(
        data[start : start + limit] for start in range(len(symbols))
    )
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert bwt.lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *prefix_lengths,
    ]


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 20), st.integers(0, 12))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    pattern, anchor_size, extra_bytes
):
    data = pattern * 2
    window_size = anchor_size + extra_bytes
    covered_offsets, anchor_by_window = [], {}
    for batch in anchors.iter_segments(data, window_size, anchor_size):
        for start, length, key, may_repeat in zip(*batch):
            offsets = range(start, start + length - window_size + 1)
            covered_offsets += offsets
            windows = {data[offset : offset + window_size] for offset in offsets}
            assert all(
                anchor_by_window.setdefault(window, key) == key for window in windows
            )
            assert may_repeat or len(windows) == len(offsets)
    assert covered_offsets == list(range(len(data) - window_size + 1))


def spans_by_row(spans_df) -> list:
    return sorted(
        (
            str(row["doc_id"]),
            str(row["text"]),
            [tuple(span.values()) for span in row["repeated_spans"]],
        )
        for row in collect_rows(spans_df)
    )


def test_handles_edge_case_rows_and_skewed_passages_across_shards(large_cluster):
    passage = generate_text("passage", 30)
    line = generate_text("line", 5)
    long_text = generate_text("long", 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(i, 9)} {passage} {generate_text(~i, 9)} {line} {generate_text(i + 0.5, 9)}"
            for i in range(90)
        ),
        *(perturb_text(passage, i, 0.1) for i in range(20)),
        *[generate_text("copy", 40)] * 60,
        *("a" * 5000, "ab" * 25, "é" * 25 + "x", long_text, long_text[32_740:32_800]),
        *("q" * 49, "q" * 49, "0123456789" * 5, "0123456789" * 5),
        # The third text would only match a window that crosses the boundary between the first two.
        *(
            generate_text("left", 5),
            generate_text("right", 5),
            generate_text("left", 5) + generate_text("right", 5),
        ),
        *[generate_text("twice", 20)] * 2,
        *(generate_text("same id", 20), generate_text("no id", 20), passage),
    ]
    ids = [*range(len(texts) - 5), -1, -1, -1, None, None]
    docs_df = with_conflicting_columns(
        documents(large_cluster, texts, ids), "key", "spans", "data", "start"
    )
    spans_df = repeats.with_repeated_spans(docs_df, min_length=50, shard_bytes=1500)

    expected = zip(
        map(str, ids), map(str, texts), brute_force.repeated_spans(texts, 50)
    )
    assert spans_by_row(spans_df) == sorted(expected)
    assert spans_df.columns == [*docs_df.columns, "repeated_spans"]


def test_remove_repeats_preserves_valid_utf8(spark):
    passage = generate_text("shared", 40)
    # The characters preceding the passage in the two texts end in the same UTF-8 byte.
    texts = [f"one \u00e9{passage}1", f"two \u0129{passage}2", None, "short"]
    deduplicated_df = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id")
    assert values(deduplicated_df, "text") == ["one 1", "two 2", None, "short"]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = []
    for row, spans in zip(
        rows, brute_force.repeated_spans([row["text"] for row in rows], 200)
    ):
        data = row["text"].encode()
        deduplicated = brute_force.remove_spans(data, spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert sorted(queries.repeated_substrings(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.repeated_substrings(spark, empty_corpus).collect() == []


def test_rejects_shard_smaller_than_segment(spark):
    with pytest.raises(ValueError):
        repeats.with_repeated_spans(
            documents(spark, []), min_length=200, shard_bytes=100
        )
