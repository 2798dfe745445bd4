"""Test token IDs and counts against the ``tokenizers`` library."""

import functools
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starsift.llm import bpe, queries
from starsift.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, values

VOCABULARIES = (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,<|-=1½éßİǅΣ語😀\u0301\u0338",
    *"s t ll re The word <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
]


@functools.cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(bpe.tokenizer_path(name))


@functools.cache
def encoder(name: str) -> bpe.Encoder:
    return bpe.Encoder(bpe.tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_same_ids(name: str, texts: list[str]) -> None:
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder(name).count(pa.array(texts, pa.string())).tolist() == [
        *map(len, expected)
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_token_ids_match_reference_for_arbitrary_text(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_ids_match_reference_for_unicode_next_to_whitespace(name):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, sys.maxunicode, 997),
    ]
    assert_same_ids(
        name, [f"a{c}b {c}a\n\n{c}  {c} {c}'s" for c in map(chr, code_points)]
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 1000)
    for seed in 1, 2, 1, 3, 2:
        assert_same_ids(queries.COUNTING_TOKENIZER, [generate_text(seed, 200)])


def test_vocabulary_entry_unreachable_by_merges_is_not_single_token(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert set(vocabulary) - set(bpe.single_token_ids(tokenizer)) == {"abc"}

    tokenizer.save(path := str(tmp_path / "small.json"))
    assert bpe.Encoder(path).count(pa.array(["ab", "abc"])).tolist() == [1, 2]
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    with pytest.raises(ValueError):
        bpe.Encoder(path)


def test_count_tokens_handles_edge_case_rows(spark):
    name = queries.COUNTING_TOKENIZER
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        "z" * 100_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    counts = values(count_tokens(docs_df, bpe.tokenizer_path(name)), "n_tokens")
    assert counts == [len(reference_token_ids(name, text)) for text in texts]


def test_sample_corpus_token_counts_match_reference(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        token_count = len(reference_token_ids(queries.COUNTING_TOKENIZER, row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), token_count, token_count > 1024)
        )
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.token_counts(spark, empty_corpus).collect() == []
