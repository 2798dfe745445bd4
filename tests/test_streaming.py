"""Streaming jobs produce the same tables despite out-of-order rows and replayed batches."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from starsift.plans.setup import adopt_reviews
from starsift.queries import streams, streams_sql
from starsift.schemas import REVIEWS
from starsift.session import run_concurrently
from starsift.sources.inputs import read_input
from starsift.sources.table import Table
from starsift.streaming import intake, monitors
from starsift.streaming.replay import Replay, catch_up, read_parquet_stream
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_rows,
    review,
    values,
)


@pytest.fixture
def run_with_a_crash(spark, warehouse, awkward_dir, monkeypatch):
    """Run a job on two batches, crash after the second batch's first commit, then restart."""

    def run(job, **arrival_expr_by_table) -> None:
        sources = [
            Replay(
                read_input(spark, awkward_dir, table_name),
                expr(arrival_expr),
                deliveries=2,
            )
            for table_name, arrival_expr in arrival_expr_by_table.items()
        ]

        def run_stream() -> None:
            catch_up(job(*[source.stream() for source in sources], warehouse=warehouse))

        def deliver_batch(batch_index: int) -> None:
            for source in sources:
                source.deliver(batch_index)

        def publish_and_crash(table, version, original_publish=Table._publish) -> None:
            original_publish(table, version)
            raise ConnectionError("lost after the commit")

        deliver_batch(0)
        run_stream()
        deliver_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="lost after the commit"):
                run_stream()
        run_stream()

    return run


RANDOM_ORDER_EXPR = "hash(title, text, star_rating)"
MONITORS = {
    monitors.DAILY_AUDIT: (
        monitors.monitor_quality,
        streams_sql.STREAM_QUALITY_MONITOR,
    ),
    monitors.NEGATIVE_ALERTS: (
        monitors.alert_on_negative_weeks,
        streams_sql.STREAM_NEGATIVE_ALERTS,
    ),
    monitors.LIVE_PAIN_POINTS: (
        monitors.keep_pain_points,
        streams_sql.STREAM_RECENT_PAIN_POINTS,
    ),
}


@pytest.mark.parametrize("report", MONITORS)
def test_review_monitors_match_sql(run_with_a_crash, warehouse, awkward_dir, report):
    job, expected_sql = MONITORS[report]
    run_with_a_crash(job, reviews=RANDOM_ORDER_EXPR)
    assert_matches_sql(warehouse.report(report).read(), awkward_dir, expected_sql)


def test_merchant_overview_matches_sql(spark, run_with_a_crash, warehouse, awkward_dir):
    leads_df = read_input(spark, awkward_dir, "leads")
    run_with_a_crash(
        partial(monitors.keep_overview, leads=leads_df), reviews=RANDOM_ORDER_EXPR
    )
    actual_df = warehouse.report(monitors.LIVE_OVERVIEW).read()
    assert_matches_sql(actual_df, awkward_dir, streams_sql.STREAM_MERCHANT_OVERVIEW)


def test_late_fetches_are_merged_into_sessions(
    run_with_a_crash, warehouse, awkward_dir
):
    run_with_a_crash(monitors.follow_crawl, raw_pages="hash(fetched_at)")
    actual_df = warehouse.report(monitors.CRAWL_SESSIONS).read()
    assert_matches_sql(actual_df, awkward_dir, streams_sql.STREAM_CRAWL_SESSIONS)


def test_label_latency_is_independent_of_arrival_order(
    run_with_a_crash, warehouse, awkward_dir
):
    run_with_a_crash(
        monitors.measure_label_latency,
        reviews=RANDOM_ORDER_EXPR,
        staged_labels="-label_id",
    )
    actual_df = warehouse.report(monitors.LABEL_LATENCY).read()
    assert_matches_sql(actual_df, awkward_dir, streams_sql.STREAM_LABEL_LATENCY)


def test_earlier_fetch_replaces_stored_review(run_with_a_crash, warehouse, awkward_dir):
    run_with_a_crash(intake.ingest_pages, raw_pages="-fetch_id")
    actual_df = warehouse.table(intake.CRAWLED_REVIEWS).read()
    assert_matches_sql(actual_df, awkward_dir, streams_sql.STREAM_PAGE_INGEST)


def test_anonymous_reviews_are_inserted_once(run_with_a_crash, warehouse, awkward_dir):
    adopt_reviews(warehouse, awkward_dir, "year")
    run_with_a_crash(intake.merge_reviews, staged_reviews="stage_id")
    inserted_df = warehouse.reviews().read().select("stage_id").dropna()
    expected_sql = f"SELECT stage_id FROM ({streams_sql.STREAM_REVIEW_MERGE})"
    assert_matches_sql(inserted_df, awkward_dir, expected_sql)


def test_labels_are_applied_in_order(run_with_a_crash, warehouse, awkward_dir):
    adopt_reviews(warehouse, awkward_dir)
    run_with_a_crash(intake.merge_arriving_labels, staged_labels="label_id")
    assert_matches_sql(
        warehouse.reviews().read(), awkward_dir, streams_sql.STREAM_LABEL_MERGE
    )


def test_each_lead_file_is_loaded_or_quarantined_once(
    run_with_a_crash, warehouse, awkward_dir
):
    run_with_a_crash(intake.take_in_leads, lead_files="-file_id")
    files = read_rows(awkward_dir, "lead_files")
    records = plain.uploaded_records(files)
    assert_same_rows(warehouse.table(intake.LEAD_RECORDS).read(), records)
    rejected_count = len(files) - len({record["file_id"] for record in records})
    assert warehouse.report("quarantined_lead_files").read().count() == rejected_count


def test_two_streams_can_write_to_review_table_concurrently(
    spark, warehouse, awkward_dir
):
    adopt_reviews(warehouse, awkward_dir)
    writers = []
    for job, table_name in (
        (intake.merge_reviews, "staged_reviews"),
        (intake.merge_arriving_labels, "staged_labels"),
    ):
        source = Replay(
            read_input(spark, awkward_dir, table_name), lit(0), deliveries=1
        )
        source.deliver(0)
        writers.append(job(source.stream(), warehouse))
    run_concurrently(spark, *[partial(catch_up, writer) for writer in writers])

    reviews_df = warehouse.reviews().read()
    existing_df = reviews_df.filter("stage_id IS NULL").drop("stage_id")
    assert_matches_sql(existing_df, awkward_dir, streams_sql.STREAM_LABEL_MERGE)
    expected_sql = f"SELECT stage_id FROM ({streams_sql.STREAM_REVIEW_MERGE})"
    assert_matches_sql(
        reviews_df.select("stage_id").dropna(), awkward_dir, expected_sql
    )


def test_lead_intake_query(spark, sample_dir):
    expected = plain.uploaded_records(read_rows(sample_dir, "lead_files"))
    assert_same_rows(streams.stream_leads_intake(spark, sample_dir), expected)


def deliver_complaints(spark, warehouse, input_dir, domains) -> None:
    rows = [
        review(domain=domain, sentiment="negative", pain_point="Late")
        for domain in domains
    ]
    make_df(spark, REVIEWS, rows).write.mode("append").parquet(str(input_dir))
    writer = monitors.keep_pain_points(
        read_parquet_stream(spark, str(input_dir), REVIEWS), warehouse, 1
    )
    catch_up(writer)


def test_batches_write_only_affected_merchants_and_are_compacted(
    spark, warehouse, tmp_path
):
    def get_report_files() -> set[str]:
        return set(warehouse.report(monitors.LIVE_PAIN_POINTS).read().inputFiles())

    deliver_complaints(spark, warehouse, tmp_path / "inbox", "abcdef")
    files_before = get_report_files()
    deliver_complaints(spark, warehouse, tmp_path / "inbox", "a")
    assert values(spark.read.parquet(*get_report_files() - files_before), "domain") == [
        "a",
        "a",
    ]

    for _ in range(8):
        deliver_complaints(spark, warehouse, tmp_path / "inbox", "b")
    assert len(get_report_files()) == 3
    assert warehouse.report(monitors.LIVE_PAIN_POINTS).read().count() == 6 + 1 + 8


def test_checkpoint_reset_does_not_drop_new_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    deliver_complaints(spark, warehouse, tmp_path / "old inbox", "a")
    original_path = warehouse.path
    monkeypatch.setattr(
        warehouse, "path", lambda name: original_path(name.replace("streams", "fresh"))
    )
    deliver_complaints(spark, warehouse, tmp_path / "new inbox", "b")
    assert set(
        values(warehouse.report(monitors.LIVE_PAIN_POINTS).read(), "domain")
    ) == {"a", "b"}
