"""Test benchmark contamination detection against brute-force n-gram matching."""

import hashlib
import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import decontamination, queries
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import final_plan, make_df, read_rows, values

short_texts = st.lists(st.sampled_from("abcd"), max_size=25).map(" ".join)


def benchmark(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return make_df(spark, SCHEMAS["benchmark"], rows)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(short_texts, max_size=6),
    st.lists(st.tuples(short_texts, st.integers(1, 20)), max_size=5),
    st.integers(1, 7),
    st.sampled_from([0.5, 1.0]),
)
def test_automaton_matches_brute_force(item_texts, text_repeats, min_words, coverage):
    items = list(enumerate(item_texts))
    texts = [f"{text} " * count for text, count in text_repeats]
    table = pa.table(
        {
            "item_id": pa.array(map(str, range(len(items))), pa.string()),
            "data": pa.array(item_texts, pa.string()),
        }
    )
    matcher = decontamination._Matcher(table, min_words, coverage)
    for text, row in zip(
        texts, matcher.match(pa.array(texts, pa.string())).to_pylist()
    ):
        actual = (
            row["n_words"],
            sum(span["end"] - span["start"] for span in row["words"]),
            row["items"],
        )
        expected = brute_force.find_contamination(
            text, items, lambda n: min(min_words, math.ceil(coverage * n))
        )
        assert actual == expected


@pytest.mark.parametrize("automaton_bytes", [decontamination.AUTOMATON_BYTES, 150])
def test_handles_edge_cases_with_single_or_multiple_automata(spark, automaton_bytes):
    long_item = generate_text("item", 30)
    words = long_item.split()
    items = [
        (2, long_item),
        (2, long_item),
        (10, " ".join(words[5:20])),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "nul and controls"),
        (3, "Ünïcödé\xa0İstanbul"),
        (6, "x"),
        (6, "12345"),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            " ".join(words[:9]),
            " ".join(words[9:18]),
            ", ".join(words[:10]).upper(),
            long_item,
        ),
        f"{generate_text('long', 20_000)} {long_item} x {long_item}",
    ]
    df = with_conflicting_columns(documents(spark, texts), "matches", "n_hit")
    result = decontamination.with_contamination(
        df, benchmark(spark, items), 10, 1.0, automaton_bytes
    )
    expected = [
        (*brute_force.find_contamination(text, items, lambda n: min(n, 10)), "mine")
        for text in texts
    ]
    assert (
        values(result.orderBy("doc_id"), "n_words", "n_hit", "leaked_items", "matches")
        == expected
    )


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    item = generate_text("item", 12)
    clean_text = generate_text("clean", 12, "bo")
    texts = [f"{clean_text}: {item.upper()}. Énd", f"Answer: {item}", clean_text, None]
    result = decontamination.decontaminate(
        documents(spark, texts), benchmark(spark, [(1, item)])
    )
    assert values(result, "text") == [f"{clean_text}: . Énd", clean_text, None]
    assert "Exchange" not in final_plan(result)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = []
    for row in read_rows(sample_dir, "documents"):
        n_words, n_hit, item_ids = brute_force.find_contamination(
            row["text"], items, lambda n: min(n, 10)
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert sorted(queries.benchmark_leaks(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_handles_empty_corpus_or_benchmark(spark, empty_corpus):
    assert queries.benchmark_leaks(spark, empty_corpus).collect() == []
    result = decontamination.with_contamination(
        documents(spark, ["two words"]), benchmark(spark, [])
    )
    assert values(result, "n_words", "n_hit") == [(2, 0)]
