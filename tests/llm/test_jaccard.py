"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from starsift.llm import jaccard, queries
from starsift.llm.tasks import workspace
from starsift.operators.components import with_component
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, values


def make_edge_case_texts() -> list[str | None]:
    words = generate_text("chain", 200).split()
    shared_prefix = generate_text("common", 60)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "Two words",
            "two\t\nWORDS ",
            "two words more",
            "É",
            "é",
            "a " * 40,
            "a " * 9,
        ),
        # Sharing 12 of 16 shingles is exactly at the threshold; 11 of 16 is below it.
        *(generate_text(seed, n) for seed, n in [(1, 20), (1, 16), (2, 20), (2, 15)]),
        *(" ".join(words[start : start + 60]) for start in range(0, 140, 7)),
        *(perturb_text(generate_text(i % 3, 80), i, i % 10 / 100) for i in range(150)),
        *(f"{shared_prefix} {generate_text(i, i % 25)}" for i in range(50)),
        *[generate_text("copy", 30)] * 100,
        *(
            generate_text("long", 20_000),
            perturb_text(generate_text("long", 20_000), 0, 0.01),
        ),
    ]


def expected_clusters(texts, n=5, threshold_pct=75) -> list[tuple]:
    sets = [brute_force.shingles(text, n) for text in texts]
    roots = brute_force.connected_components(
        len(sets), brute_force.find_similar_pairs(sets, threshold_pct)
    )
    return list(zip(range(len(sets)), map(len, sets), roots))


@pytest.mark.parametrize("n, percent", [(5, 75), (2, 50)])
def test_edge_case_clusters_match_brute_force(large_cluster, n, percent):
    texts = make_edge_case_texts()
    df = with_conflicting_columns(
        documents(large_cluster, texts), "size", "node", "component_id"
    )
    result = jaccard.similarity_classes(df, n, percent, block_bytes=20_000)
    assert sorted(result.collect()) == expected_clusters(texts, n, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    sets = [brute_force.shingles(text) for text in make_edge_case_texts()]
    canonical_ids = [
        sets.index(shingles) if shingles else idx for idx, shingles in enumerate(sets)
    ]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in brute_force.find_similar_pairs(sets, 75)
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    members, pairs = jaccard.similar_pairs(documents(spark, make_edge_case_texts()))
    assert sorted(members.collect()) == list(enumerate(canonical_ids))
    assert sorted(pairs.collect()) == expected


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark):
    base = generate_text("base", 300)
    texts = [base, *(perturb_text(base, i, 0.006) for i in range(1000))]
    with workspace() as materialize:
        join = jaccard._JaccardJoin(
            documents(spark, texts), 5, 75, jaccard.BLOCK_BYTES, materialize
        )
        leader_pairs = materialize(join.leader_pairs())
        edges = join.verified(leader_pairs).select("node", "other")
        clusters = with_component(join.nodes.select("node"), "node", edges, "class")
        assert leader_pairs.count() + join.pairs_across(clusters).count() < 10 * len(
            texts
        )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    rows = [
        (None, a),
        (7, a),
        (3, a + " more"),
        (4, b),
        (4, b),
        (4, c),
        (None, "alone"),
        (5, None),
    ]
    df = with_conflicting_columns(
        documents(spark, *reversed([*zip(*rows)])), "identity", "component_id"
    )
    result = jaccard.drop_near_duplicates(df)
    assert result.columns == df.columns
    expected = [(3, a + " more"), (4, b), (4, c), (None, "alone"), (5, None)]
    assert sorted(values(result, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [
        (rows[idx]["doc_id"], size, rows[root]["doc_id"])
        for idx, size, root in expected_clusters([row["text"] for row in rows])
    ]
    assert (
        sorted(queries.near_duplicate_classes(spark, sample_dir).collect()) == expected
    )


def test_handles_empty_corpus(spark, empty_corpus):
    assert queries.near_duplicate_classes(spark, empty_corpus).collect() == []
