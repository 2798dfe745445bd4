"""Check that each query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from starsift.queries.catalog import all_queries
from tests.support import assert_matches_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_candidates",
        "merge_enrichment",
        "merge_new_reviews",
        "review_bursts",
        "review_drilldown",
        "review_upsert",
        "staged_load",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    large_cluster, awkward_dir, name
):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(
        query(large_cluster, awkward_dir), awkward_dir, get_reference_sql(query)
    )
