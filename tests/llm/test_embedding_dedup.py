"""Test embedding deduplication against a full pairwise cosine similarity matrix."""

import numpy as np
import pytest

from starsift.llm import embedding_dedup, queries
from starsift.llm.embedding_dedup import SearchConfig, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, with_conflicting_columns
from tests.support import make_df, values


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_at_cosine(vectors: np.ndarray, cosines, rng) -> np.ndarray:
    """Sample a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def embeddings(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return make_df(spark, SCHEMAS["embeddings"], records)


def test_cosine_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    vector = np.eye(48)[:1]
    query = sample_at_cosine(vector, 0.6, rng)
    estimates = []
    for seed in range(600):
        rotation = embedding_dedup.rotation(48, seed)
        code = embedding_dedup.binary_codes(vector @ rotation)
        quantized = embedding_dedup.quantize_queries(query @ rotation, seed)
        dequantized = embedding_dedup.dequantize_queries(*quantized, 48, seed)
        estimates.append(embedding_dedup.estimated_cosines(*code, dequantized).item())
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)


@pytest.mark.parametrize("dimension", [1, 2, 7, 64])
def test_quantization_uses_four_bits_with_at_most_half_step_error(dimension):
    vectors = normalize(np.random.default_rng(3).normal(size=(200, dimension)))
    levels, steps = embedding_dedup.quantize_queries(vectors, 0)
    errors = embedding_dedup.dequantize_queries(levels, steps, dimension, 0) - vectors
    assert levels.nbytes == 200 * -(-dimension // 2)
    assert (np.abs(errors) <= steps[:, None] * 0.500001).all()


def test_shuffles_full_vectors_only_for_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    originals = normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, sample_at_cosine(originals[:20], 0.95, rng)]
    ).tolist()
    row_counts = {}
    map_groups = embedding_dedup.map_groups

    def map_groups_spy(df, *args):
        row_counts["vectors" if "embedding" in df.columns else "codes"] = df.count()
        return map_groups(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    df = embeddings(spark, [(i, vector, 0) for i, vector in enumerate(vectors)])
    assert (
        find_near_duplicates(df, SearchConfig(cell_rows=64)).filter("NOT kept").count()
        == 20
    )
    assert 40 <= row_counts["vectors"] < 60 and row_counts["codes"] > len(vectors)


def test_tiles_skewed_cells_without_missing_or_duplicate_edges(large_cluster):
    rng = np.random.default_rng(1)
    originals = normalize(rng.normal(size=(300, 32)))
    cluster = sample_at_cosine(originals[[0] * 300], rng.uniform(0.9, 1, 300), rng)
    neighbors = sample_at_cosine(originals, rng.uniform(0.9, 0.96, 300), rng) * 7
    vectors = np.vstack([originals, cluster, neighbors, cluster[[0] * 100]]).astype(
        np.float32
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    normalized = normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = brute_force.connected_components(
        len(normalized), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(roots)
    ]

    df = embeddings(
        large_cluster, zip(range(len(normalized)), vectors.tolist(), labels.tolist())
    )
    result = find_near_duplicates(
        df, SearchConfig(confidence=7, cell_rows=40, tile_rows=64)
    )
    assert sorted(result.collect()) == expected


def test_recall_just_above_threshold_with_many_cells(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(1000, 64)))
    neighbors = sample_at_cosine(originals, [0.9301, 0.9299] * 500, rng)
    vectors = np.vstack([originals, neighbors]).tolist()
    df = embeddings(spark, [(i, vector, 0) for i, vector in enumerate(vectors)])
    n_links = values(
        find_near_duplicates(df, SearchConfig(cell_rows=8)).orderBy("vec_id"), "n_links"
    )
    assert np.mean(n_links[0::2]) > 0.99 and max(n_links) == 1
    assert not any(n_links[1::2])


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [-2.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]

    rows += [*[(31, [1.0, 0.0], 1)] * 2, (None, [3e38, 1.0], 1), (30, [1e-40, 0.0], 1)]
    expected += [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
        (30, 3, 30, True),
    ]
    rows += [(40, [2.0], 1), (41, [5.0], 1)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    result = find_near_duplicates(
        with_conflicting_columns(embeddings(spark, rows), "node", "digest", "kept")
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_handles_empty_corpus(spark, empty_corpus):
    assert queries.embedding_duplicates(spark, empty_corpus).collect() == []
