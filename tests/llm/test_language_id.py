"""Test language identification: hand-computed backoff scores, edge cases and held-out accuracy."""

import math
import zlib

import pyarrow as pa
import pytest

from starsift.llm import language_id, queries
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, read_rows, collect_rows, values


def train_model(spark, examples, **options):
    rows = [{"lang": language, "text": text} for language, text in examples]
    return language_id.train(
        make_df(spark, "lang string, text string", rows), **options
    )


def predict(model, text: str) -> tuple[str, float]:
    return tuple(model.predict(pa.array([text])).to_pylist()[0].values())


def test_backs_off_from_words_to_shorter_ngrams(spark):
    model = train_model(
        spark, [("a", "both both both stop"), ("b", "both stops unstop qz")]
    )
    assert predict(model, "BOTH!") == ("a", pytest.approx(0.75))
    # Most n-grams of this word are more frequent in the other language.
    assert predict(model, "stop") == ("a", pytest.approx(1, abs=1e-5))
    assert predict(model, "unstable")[0] == "b"
    assert predict(model, "xqx")[0] == "b"
    assert predict(model, "both—both")[1] == pytest.approx(1 / (1 + 3 ** -math.sqrt(2)))
    assert predict(model, "語") == ("a", 0.5)


def test_handles_edge_cases(spark):
    examples = [
        (language, generate_text(i, 80, language))
        for language in SYLLABLES
        for i in range(5)
    ]
    model = train_model(
        spark, [*examples, (None, "unlabelled"), ("ka", None), ("xx", "123")]
    )
    assert sorted(model.languages) == sorted(SYLLABLES)

    mixed_text = (
        f"{generate_text('start', 2000, 'ka')} {generate_text('end', 30_000, 'bo')}"
    )
    texts = [
        None,
        "",
        "12 !? \u0301😀",
        generate_text("z", 5, "zh").upper(),
        mixed_text,
        "kati" * 50_000,
    ]
    df = with_conflicting_columns(
        documents(spark, texts * 2, [None] * 12), "score", "fields"
    )
    result = language_id.identify(df, model)
    assert values(result, "lang_pred") == ["und", "und", "und", "zh", "bo", "ka"] * 2
    assert values(result, "score")[:3] == [0, 0, 0]
    assert set(values(result, "fields")) == {"mine"}


def test_model_respects_max_entries(spark):
    examples = [
        (language, generate_text(i, 500, language))
        for language in SYLLABLES
        for i in range(4)
    ]
    model = train_model(spark, examples, max_entries=900)
    assert len(model.features) <= 900
    assert all(
        predict(model, generate_text("new", 9, language))[0] == language
        for language in SYLLABLES
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(40)]
    rows = [
        {
            "doc_id": i,
            "text": generate_text(i, 30, "bo" if is_held_out else "ka"),
            "lang": f"is {is_held_out}",
        }
        for i, is_held_out in enumerate(held_out)
    ]
    result = queries.document_languages(spark, write_tables(tmp_path, documents=rows))
    assert values(result, "held_out", "lang_pred") == [
        (is_held_out, "is False") for is_held_out in held_out
    ]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels) and sum(correct) / len(correct) > 0.98
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_handles_empty_training_set(spark, empty_corpus):
    assert queries.document_languages(spark, empty_corpus).collect() == []
    assert predict(train_model(spark, [(None, "words")]), "words") == ("und", 0)
