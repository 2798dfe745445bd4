"""Test that sequence packing respects all limits, wastes little space and preserves token IDs."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import packing, queries
from starsift.llm.bpe import tokenizer_path
from starsift.llm.packing import SequenceLimits, best_fit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import make_df, read_rows, collect_rows


def validate_and_group_lengths(placements, limits: SequenceLimits) -> list[list[int]]:
    """Validate ``(sequence, offset, length)`` placements and return chunk lengths per sequence."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    for lengths in sequences.values():
        assert sum(lengths) <= limits.tokens and len(lengths) <= limits.documents
        attention_cost = sum(n * n for n in lengths)
        assert (
            attention_cost <= limits.attention * limits.tokens**2 or len(lengths) == 1
        )
    return list(sequences.values())


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20)),
    st.integers(1, 6),
    st.sampled_from([0.1, 0.4, 1.0]),
    st.sampled_from(["norm", "dot"]),
)
def test_best_fit_respects_all_limits(lengths, max_documents, attention, rule):
    limits = SequenceLimits(20, max_documents, attention, (1, 1, 1), rule)
    validate_and_group_lengths(
        zip(*best_fit(np.array(lengths), limits), lengths), limits
    )


@pytest.mark.parametrize(
    "limits, wanted",
    [
        (SequenceLimits(10), 0),
        (SequenceLimits(10, documents=3), 1),
        (SequenceLimits(10, weights=(0, 0, 1)), 1),
        (SequenceLimits(10, weights=(0, 0, 1), attention=0.36), 0),
        (SequenceLimits(10, documents=3, attention=0.36), 2),
        (SequenceLimits(10, rule="dot"), 1),
    ],
)
def test_each_capacity_affects_sequence_selection(limits, wanted):
    assert best_fit(np.array([3, 3, 2, 6, 2]), limits)[0].tolist() == [
        0,
        0,
        0,
        1,
        wanted,
    ]


def test_edge_case_token_ids_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_text("long", 3000),
        *[generate_text("tie", 3)] * 50,
    ]
    doc_ids = [*range(len(texts) - 20), *[-1] * 10, *[None] * 10]
    tokenizer_name = queries.PACKING_TOKENIZER
    limits = SequenceLimits(tokens=32, documents=3)
    chunks = packing.split_into_chunks(
        documents(spark, texts, doc_ids), tokenizer_path(tokenizer_name), 1, 32
    )
    rows = collect_rows(
        packing.pack(
            with_conflicting_columns(chunks, "row", "shard", "offset"), limits, 40
        )
    )
    validate_and_group_lengths(
        [(row["sequence_id"], row["offset"], row["length"]) for row in rows], limits
    )

    expected = []
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*reference_token_ids(tokenizer_name, text), 1]
        expected += [
            (doc_id, i // 32, i, tokens[i : i + 32]) for i in range(0, len(tokens), 32)
        ]
    actual = [
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            np.frombuffer(row["ids"], "<u4").tolist(),
        )
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {row["row"] for row in rows} == {"mine"}


@pytest.mark.parametrize("length", [None, -1, 4097])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack(
            make_df(spark, "doc_id long, piece int, length long", [{"length": length}])
        )


def test_sample_corpus_packs_losslessly_and_near_optimally(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        tokens = np.array(
            [*reference_token_ids(queries.PACKING_TOKENIZER, row["text"]), 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(tokens), 4096)):
            chunk = tokens[start : start + 4096]
            expected.append(
                (row["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    actual = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)

    placements = [(row.sequence_id, row.offset, row.length) for row in actual]
    min_sequences = -(-sum(row.length for row in actual) // 4096)
    assert (
        len(validate_and_group_lengths(placements, SequenceLimits()))
        <= min_sequences + 1
    )


def test_handles_empty_corpus(spark, empty_corpus):
    assert queries.packed_sequences(spark, empty_corpus).collect() == []
