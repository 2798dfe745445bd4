"""Test ingestion from raw pages into the reviews table, using synthetic pages."""

import json

from starsift.operators.crawls import page_sequences
from starsift.plans.ingest import ingest_reviews
from starsift.plans.setup import set_up
from starsift.queries import ingest as queries
from starsift.queries.common import AS_OF
from starsift.queries.ingest_sql import INGEST_STATS, INGESTED_REVIEWS
from starsift.queries.leads_sql import STALE_DOMAINS
from starsift.schemas import RAW_PAGES
from starsift.sources.inputs import read_input
from tests import plain
from tests.support import assert_matches_sql, make_df, read_rows, collect_rows, values

POST_INGEST_SQL = (
    f"SELECT * EXCLUDE (language) FROM reviews UNION ALL BY NAME ({INGESTED_REVIEWS})"
)


def make_raw_page(
    fetch_id: int, domain: str, page: int, payload: str = '{"a": 1}', status: int = 200
):
    html = f'<script id="__NEXT_DATA__">{payload}</script>'
    return dict(zip(RAW_PAGES.names, (fetch_id, domain, page, AS_OF, status, html)))


def test_page_sequence_stops_at_first_unusable_page(spark):
    crawl = [
        ("gone", 1),
        ("gone", 2),
        ("gone", 3, '{"a": 1}', 404),
        ("gone", 4),
        ("gap", 1),
        ("gap", 3),
        ("no start", 2),
        ("no start", 2**31 - 1),
        ("worse retry", 1),
        ("worse retry", 1, "{}"),
        ("better retry", 1, "{"),
        ("better retry", 1),
    ]
    pages = make_df(
        spark,
        RAW_PAGES,
        [make_raw_page(fetch_id, *row) for fetch_id, row in enumerate(crawl)],
    )
    actual = sorted(values(page_sequences(pages), "domain", "page"))
    assert actual == [("better retry", 1), ("gap", 1), ("gone", 1), ("gone", 2)]


def test_rejected_records_preserve_source_json(spark, data_dir):
    expected = {
        (page["fetch_id"], position): (
            page["domain"],
            page["page"],
            error,
            json.dumps(record),
        )
        for page in read_rows(data_dir, "raw_pages")
        for position, record in enumerate(plain.extract_page_records(page), 1)
        if (error := plain.get_validation_error(record))
    }
    rejected = collect_rows(queries.rejected_records(spark, data_dir))
    assert len(rejected) == len(expected) > 0
    for row in rejected:
        *expected_metadata, expected_json = expected[row["fetch_id"], row["position"]]
        assert [row["domain"], row["page"], row["reason"]] == expected_metadata
        actual_record = json.loads(row["record_json"])
        expected_record = json.loads(expected_json)
        assert json.dumps(actual_record, sort_keys=True) == json.dumps(
            expected_record, sort_keys=True
        )


def test_ingest_inserts_new_reviews_with_detected_language(spark, data_dir):
    result_df = queries.review_ingest(spark, data_dir)
    assert_matches_sql(result_df.drop("language"), data_dir, POST_INGEST_SQL)

    inserted = values(
        result_df.exceptAll(read_input(spark, data_dir, "reviews")), "text", "language"
    )
    assert len(inserted) == result_df.count() - len(read_rows(data_dir, "reviews"))
    assert all(language is None for text, language in inserted if len(text or "") <= 20)
    assert {"en", "de"} <= {language for _, language in inserted}


def test_interrupted_ingest_resumes_from_last_commit(spark, warehouse, awkward_dir):
    set_up(warehouse, awkward_dir, "month")
    pages = read_input(spark, awkward_dir, "raw_pages")
    empty_df = make_df(spark, RAW_PAGES, [])
    row_counts = [warehouse.reviews().read().count()]

    assert not ingest_reviews(warehouse, pages, AS_OF, "run", portions=3, max_commits=1)
    row_counts.append(warehouse.reviews().read().count())
    committed_files = set(warehouse.reviews().read().inputFiles())

    # A resumed run uses its persisted rows and batch count, regardless of the new arguments.
    for _ in range(2):
        assert ingest_reviews(warehouse, empty_df, AS_OF, "run")
    final_df = warehouse.reviews().read()
    assert row_counts[0] < row_counts[1] < final_df.count()
    assert committed_files < set(final_df.inputFiles())
    assert_matches_sql(final_df.drop("language"), awkward_dir, POST_INGEST_SQL)

    stale_stats_sql = (
        f"FROM ({INGEST_STATS}) SEMI JOIN ({STALE_DOMAINS}) USING (domain)"
    )
    assert_matches_sql(
        warehouse.report("ingest_stats").read(), awkward_dir, stale_stats_sql
    )
