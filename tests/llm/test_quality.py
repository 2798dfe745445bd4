"""Test quality classifier components against direct computation and check held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starsift.llm import quality, queries
from starsift.llm.text_statistics import STATISTICS, compute_statistics, with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, read_rows, collect_rows, values


def test_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTICS,
            compute_statistics("Go go go go.\n\nNOW 42 #\nGo go go go."),
            strict=True,
        )
    )
    assert stats["upper_case_share"] == 5 / 35 and stats["other_sign_share"] == 1 / 35
    assert stats["top_word_share"] == 4 / 11 and stats["doubled_word_share"] == 2 / 11
    assert stats["repeated_trigram_share"] == 2 / 9
    assert (stats["repeated_line_share"], stats["finished_line_share"]) == (
        1 / 3,
        2 / 3,
    )
    assert not any(compute_statistics(""))


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    feature_map = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 8000)) / 2
    )
    features = feature_map(pa.array(points.tolist()))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_violators_weighted_by_row_count():
    curve = quality.fit_isotonic(
        [(0.0, 0, 2), (0.1, 3, 3), (0.2, 0, 1), (0.3, 1, 4), (0.4, 2, 2)]
    )
    actual = np.interp([-1, 0.1, 0.2, 0.3, 0.35, 9], *curve)
    assert actual == pytest.approx([0, 0.5, 0.5, 0.5, 0.75, 1])


def test_distributed_fit_matches_closed_form_ridge_and_learns_circular_boundary(spark):
    points = np.zeros((1500, len(STATISTICS)), np.float32)
    points[:, :2] = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = [{"statistics": x, "y": y} for x, y in zip(points.tolist(), labels.tolist())]
    train_df, test_df = (
        make_df(spark, "statistics array<float>, y int", split)
        for split in (rows[:1000], rows[1000:])
    )
    model = quality.fit(train_df.repartition(7), "y", ridge=0.1)

    features = model.features(pa.array(points[:1000].tolist()))
    gram = features.T @ features + 0.1 * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(gram, features.T @ labels[:1000])
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    assert (
        np.mean(np.round(values(model.score(test_df), "score")) == labels[1000:]) > 0.95
    )


@pytest.mark.parametrize("label, wanted", [(None, 0.5), (7, 0.5), (0, 0), (1, 1)])
def test_handles_edge_case_rows_and_labels(spark, label, wanted):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text("long", 30_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "statistics", "score", "fold"
    )
    stats_df = with_statistics(docs_df.withColumn("y", lit(label).cast("int")))
    assert values(quality.fit(stats_df, "y").score(stats_df), "score") == [
        wanted
    ] * len(texts)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)]
    docs = [
        {"doc_id": i, "text": "###" if held_out[i] else generate_text(i, 30)}
        for i in range(50)
    ]
    labels = [
        {"doc_id": i, "quality": int(not is_held_out)}
        for i, is_held_out in enumerate(held_out)
    ]
    scores_df = queries.quality_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )
    assert values(scores_df.orderBy("doc_id"), "held_out", "score") == [
        (is_held_out, 1) for is_held_out in held_out
    ]


def test_held_out_accuracy(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = collect_rows(queries.quality_scores(spark, sample_dir))
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored_rows)
    test_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    baseline_accuracy = np.mean([labels_by_id[row["doc_id"]] for row in test_rows])
    accuracy = np.mean(
        [row["predicted"] == labels_by_id[row["doc_id"]] for row in test_rows]
    )
    assert accuracy > max(0.93, baseline_accuracy + 0.03)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
