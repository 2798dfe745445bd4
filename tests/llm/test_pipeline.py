"""Test that each pipeline stage removes the injected content it targets and nothing else."""

import numpy as np
import pytest

import corpus_pipeline
from starsift.llm.queries import PACKING_TOKENIZER, read_table
from starsift.sources.scratch import materialize
from tests.llm.corpus import (
    perturb_text,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import collect_rows

ITEM = generate_text("item", 14)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {i: generate_text(i, 120, "ka" if i % 2 else "bo") for i in range(20)} | {
    21: generate_text("long", 20_000)
}
NON_ALPHABETIC_DOCS = {100: None, 101: "", 102: "404 !!!"}
DUPLICATE_DOCS = {201: CLEAN_DOCS[1], 203: perturb_text(CLEAN_DOCS[3], 0, 0.01)}
REPEATED_SPAN_DOCS = {
    301: f"{generate_text('a', 70)}1{PASSAGE}",
    303: f"{PASSAGE}2{generate_text('b', 70)}",
    305: "ka " * 200,
}
CONTAMINATED_DOCS = {401: f"{generate_text('c', 70)}: {ITEM}", 403: ITEM.upper()}
TRIMMED_DOCS = {301: f"{generate_text('a', 70)}1", 303: f"2{generate_text('b', 70)}"}
EXPECTED_DOCS = CLEAN_DOCS | TRIMMED_DOCS | {401: f"{generate_text('c', 70)}: "}


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": "ka" if i % 2 else "bo",
            "n_chars": len(text or ""),
        }
        for i, text in (
            CLEAN_DOCS
            | NON_ALPHABETIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_SPAN_DOCS
            | CONTAMINATED_DOCS
        ).items()
    ]
    rows[5]["lang"] = rows[6]["n_chars"] = None
    output_dir = tmp_path_factory.mktemp("planted")
    items = [{"item_id": 1, "text": ITEM}]
    return write_tables(output_dir, documents=[*rows, rows[0]], benchmark=items)


def test_each_stage_removes_only_targeted_content(spark, planted):
    conflicting_columns = (
        "score",
        "lang_pred",
        "others",
        "repeated_spans",
        "n_hit",
        "identity",
        "a.b",
    )
    docs = with_conflicting_columns(
        read_table(spark, planted, "documents"), *conflicting_columns
    )
    input_dtypes = docs.dtypes
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_SPAN_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | REPEATED_SPAN_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | TRIMMED_DOCS | CONTAMINATED_DOCS,
        EXPECTED_DOCS,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, planted))
        rows = collect_rows(docs)
        assert {row["doc_id"]: row["text"] for row in rows} == expected, name
        assert docs.dtypes == input_dtypes
        assert {row[column] for row in rows for column in conflicting_columns} == {
            "mine"
        }
    assert [row["n_chars"] for row in rows] == [len(row["text"]) for row in rows]


def test_packed_sequences_match_retained_documents(spark, planted):
    actual = {}
    for chunk in sorted(corpus_pipeline.run(spark, planted).collect()):
        actual.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert actual == {
        i: [*reference_token_ids(PACKING_TOKENIZER, text), 1]
        for i, text in EXPECTED_DOCS.items()
    }


def test_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
