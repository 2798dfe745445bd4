"""Ingest crawled pages into the review table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from starsift.functions.dates import day_number
from starsift.learning.labellers import ensure_language_model, with_language
from starsift.operators import crawls
from starsift.operators.joins import salted_lookup
from starsift.operators.leads import find_stale_domains
from starsift.operators.pages import parse_pages, extract_valid_reviews
from starsift.operators.staging import enforce_not_null
from starsift.plans.merging import insert_new_reviews
from starsift.schemas import REQUIRED_REVIEW_COLUMNS
from starsift.session import run_concurrently
from starsift.sources.table import TransactionId
from starsift.sources.warehouse import Warehouse


def ingest_reviews(
    warehouse: Warehouse,
    raw_pages: DataFrame,
    as_of: datetime,
    run_id: str,
    portions: int = 1,
    max_commits: int | None = None,
) -> bool:
    """Merge new reviews for all leads due for a refresh. Return whether the run completed.

    The run checkpoints its domains and cleaned rows before inserting anything, then splits the
    insert into ``portions`` commits, making at most ``max_commits`` in this attempt. A restart
    with the same run ID skips committed portions and finishes partially loaded merchants, even
    though they now look fresh. Page and record counts per domain are written to ``ingest_stats``.
    Languages are detected by the warehouse's model, which is trained by the first run that finds
    existing reviews.
    """
    run = warehouse.run("ingest", run_id)
    table = warehouse.reviews()
    portions = run.setting("portions", portions)

    def load_parsed_pages() -> DataFrame:
        leads = warehouse.leads().read()
        stale_domains = run.keep(
            "domains", lambda: find_stale_domains(leads, table.read(), as_of)
        )
        return run.keep("pages", lambda: _get_latest_pages(raw_pages, stale_domains))

    pages, _ = run_concurrently(
        warehouse.spark, load_parsed_pages, lambda: ensure_language_model(warehouse)
    )
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: run.keep("staged", lambda: _clean_reviews(warehouse, pages)),
        lambda: run.once("report", lambda: _publish_ingest_reports(warehouse, pages)),
    )

    # Split by publication day so that duplicates of a review land in the same portion and each
    # portion scans only its own partitions.
    portion_id = pmod(day_number("date_published"), lit(portions))
    txn_ids = [TransactionId(run.name, index) for index in range(portions)]
    for txn_id in [txn_id for txn_id in txn_ids if not table.has_applied(txn_id)][
        :max_commits
    ]:
        insert_new_reviews(
            table,
            staged.filter(portion_id == txn_id.number),
            ["page", "position"],
            txn_id,
        )
    return table.has_applied(txn_ids[-1])


def _get_latest_pages(raw_pages: DataFrame, stale_domains: DataFrame) -> DataFrame:
    matched_pages = salted_lookup(raw_pages, stale_domains, ["domain"], "left_semi")
    return crawls.latest_fetches(
        crawls.count_valid_records(parse_pages(matched_pages)).drop("payload")
    )


def _publish_ingest_reports(warehouse: Warehouse, pages: DataFrame) -> None:
    warehouse.report("ingest_stats").overwrite(crawls.crawl_totals(pages))


def _clean_reviews(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    reviews = with_language(warehouse, extract_valid_reviews(crawls.used_pages(pages)))
    return enforce_not_null(reviews, REQUIRED_REVIEW_COLUMNS)
