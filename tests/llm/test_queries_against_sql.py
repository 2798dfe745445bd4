"""Test that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from starsift.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, write_tables
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def mixed_corpus(tmp_path_factory, sample_dir):
    """Write the sample tables with edge-case and duplicate rows added."""
    documents, embeddings, benchmark = (
        read_rows(sample_dir, name) for name in ("documents", "embeddings", "benchmark")
    )
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, 0.0],
        [9.0, 1.0],
    ]
    documents += [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ]
    benchmark += [
        {"item_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    embeddings += [
        {"vec_id": -i, "embedding": v, "label": 1} for i, v in enumerate(vectors * 2, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("mixed-corpus"),
        documents=documents + documents[:3],
        embeddings=embeddings + embeddings[:3],
        benchmark=benchmark + benchmark[:3],
    )


@pytest.mark.parametrize(
    "name", ["benchmark_leaks", "embedding_duplicates", "near_duplicate_classes"]
)
def test_query_matches_reference_sql(spark, mixed_corpus, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{mixed_corpus}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, mixed_corpus), expected.to_pylist())
