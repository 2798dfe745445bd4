"""Test that operators that assign row IDs return the same results when tasks are retried."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from starsift.llm import embedding_dedup, jaccard, packing, tasks
from tests.llm.corpus import SCHEMAS, documents, perturb_text, generate_text
from tests.support import make_df, values


@pytest.fixture(autouse=True)
def first_attempts_fail(monkeypatch, tmp_path):
    """Inject a failure into each task's first attempt, just before it emits rows."""
    table_maker = tasks.table_maker

    def failing_table_maker(spark, schema):
        to_table = table_maker(spark, schema)

        def fail_once(columns):
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                (tmp_path / str(task_context.taskAttemptId())).touch()
                raise OSError("This failure is made up for the test")
            return to_table(columns)

        return fail_once

    monkeypatch.setattr(tasks, "table_maker", failing_table_maker)
    yield
    assert any(tmp_path.iterdir())


def test_retries_do_not_drop_or_duplicate_embedding_edges(spark):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(20, 64)), (3, 1)) + rng.normal(0, 0.05, (60, 64))
    rows = [
        {"vec_id": i, "embedding": v, "label": 0}
        for i, v in enumerate(vectors.tolist())
    ]
    result = embedding_dedup.find_near_duplicates(
        make_df(spark, SCHEMAS["embeddings"], rows)
    )
    expected = [(2, i % 20) for i in range(60)]
    assert values(result.orderBy("vec_id"), "n_links", "component_id") == expected


def test_retries_preserve_near_duplicate_clusters(spark):
    originals = [generate_text(seed, 400) for seed in range(10)]
    texts = originals + [
        perturb_text(text, seed, 0.005) for seed, text in enumerate(originals)
    ]
    result = jaccard.similarity_classes(documents(spark, texts))
    assert values(result.orderBy("doc_id"), "component_id") == list(range(10)) * 2


def test_retries_pack_each_chunk_exactly_once(spark):
    chunks = (
        spark.range(40)
        .toDF("doc_id")
        .withColumns({"piece": lit(0), "length": lit(1024)})
    )
    placements = values(packing.pack(chunks).orderBy("doc_id"), "sequence_id", "offset")
    assert placements == [(i // 4, i % 4 * 1024) for i in range(40)]
