"""Per-merchant crawl analysis: usable pages, record counts, gaps and delisted reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from starsift.functions.reviews import has_publication_date
from starsift.operators.joins import lookup
from starsift.operators.pages import extract_payloads, parse_pages
from starsift.operators.ranking import first_per_key
from starsift.schemas import REVIEW_KEY
from starsift.sources.scratch import materialize


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch per domain and page, even if an earlier one had a better outcome."""
    return first_per_key(
        pages, ["domain", "page"], [desc("fetched_at"), desc("fetch_id")]
    )


def contiguous_page_runs(latest_pages: DataFrame, is_valid: Column) -> DataFrame:
    """Return the ``last_page`` of each domain's contiguous run of valid pages from page 1, if any.

    Each valid page emits +1 at its page number and -1 at the next. These cancel out within a run,
    leaving only its boundaries, so no task has to sort all pages of a large merchant.
    """
    page = col("page").cast("long")
    deltas = array(
        struct(page.alias("at"), lit(1).alias("change")),
        struct((page + 1).alias("at"), lit(-1).alias("change")),
    )
    boundaries = (
        latest_pages.filter(is_valid & (page >= 1))
        .select("domain", inline(deltas))
        .groupBy("domain", "at")
        .agg(F.sum("change").alias("change"))
    )
    runs = boundaries.groupBy("domain").agg(
        F.min("at").alias("first_page"),
        (F.min(when(col("change") < 0, col("at"))) - 1).alias("last_page"),
    )
    return runs.filter(col("first_page") == 1).select("domain", "last_page")


def used_pages(latest_pages: DataFrame) -> DataFrame:
    """Return each domain's pages from 1, stopping before the first missing page or payload."""
    return _filter_to_runs(
        latest_pages, contiguous_page_runs(latest_pages, col("outcome") == "ok")
    )


def page_sequences(raw_pages: DataFrame) -> DataFrame:
    """Return each domain's used pages with their fetch ID and record count."""
    output_cols = ["domain", "page", "fetch_id", "review_count"]
    latest_pages = latest_fetches(extract_payloads(raw_pages, count_only=True)).select(
        *output_cols, "outcome"
    )
    return used_pages(materialize(latest_pages)).select(output_cols)


def count_valid_records(parsed_pages: DataFrame) -> DataFrame:
    """Add a ``valid_records`` count to each page."""
    valid_records = F.filter("records", lambda record: record.fault.isNull())
    return parsed_pages.withColumn(
        "valid_records", zeroifnull(array_size(valid_records))
    )


def crawl_totals(latest_pages: DataFrame) -> DataFrame:
    """Count the used pages and their valid and rejected records for each crawled domain."""
    valid_count = col("valid_records")
    totals = (
        used_pages(latest_pages)
        .groupBy("domain")
        .agg(
            count("*").alias("pages_used"),
            count_if(valid_count > 0).alias("pages_loaded"),
            F.sum(valid_count).alias("valid_records"),
            F.sum(col("review_count") - valid_count).alias("rejected_records"),
        )
    )
    return (
        latest_pages.select("domain")
        .distinct()
        .join(totals, "domain", "left")
        .fillna(0)
    )


def crawl_statistics(raw_pages: DataFrame) -> DataFrame:
    """Compute ``crawl_totals`` from raw pages."""
    latest_pages = latest_fetches(count_valid_records(parse_pages(raw_pages)))
    counts = latest_pages.select(
        "domain", "page", "outcome", "review_count", "valid_records"
    )
    return crawl_totals(materialize(counts))


def crawl_gaps(raw_pages: DataFrame) -> DataFrame:
    """Return crawls that stopped before reaching a "not found" page, with the page to refetch.

    ``reason`` is that page's outcome, or ``missing``. ``stranded_pages`` and ``stranded_records``
    count the data fetched beyond the gap, which is unusable until the gap is filled.
    """
    summary_cols = ["domain", "page", "outcome", "review_count"]
    payloads = extract_payloads(raw_pages, count_only=True)
    latest_pages = materialize(latest_fetches(payloads).select(summary_cols))
    page = col("page")
    outcome = col("outcome")
    gap_page = col("next_page")
    is_stranded = (page > gap_page) & (outcome == "ok")
    return (
        lookup(
            latest_pages,
            contiguous_page_runs(latest_pages, outcome == "ok"),
            ["domain"],
            "left",
        )
        .withColumn("next_page", zeroifnull("last_page") + 1)
        .groupBy("domain", "next_page")
        .agg(
            coalesce(F.max(when(page == gap_page, outcome)), lit("missing")).alias(
                "reason"
            ),
            count_if(is_stranded).alias("stranded_pages"),
            F.sum(when(is_stranded, col("review_count"))).alias("stranded_records"),
        )
        .filter(col("reason") != "not_found")
        .fillna(0)
    )


def delisted_reviews(raw_pages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return stored review keys that are missing from a complete crawl of their merchant.

    A crawl is complete if every page from 1 up to a "not found" page has a review list. If it ends
    any other way, such as on a block page, a missing review is not evidence of delisting.
    """
    review_keys = transform(
        "records",
        lambda record: struct(
            *[record[field].alias(field) for field in REVIEW_KEY[1:]]
        ),
    )
    pages = parse_pages(raw_pages).withColumn("keys", review_keys)
    latest_pages = materialize(
        latest_fetches(pages).select("domain", "page", "outcome", "keys")
    )

    last_page_candidates = latest_pages.filter(col("outcome") == "not_found").select(
        "domain", (col("page").cast("long") - 1).alias("last_page")
    )
    runs = contiguous_page_runs(latest_pages, col("keys").isNotNull())
    complete_runs = runs.join(
        last_page_candidates, ["domain", "last_page"], "left_semi"
    )

    crawled_keys = (
        _filter_to_runs(latest_pages, complete_runs)
        .select("domain", inline("keys"))
        .distinct()
    )
    key_counts = (
        reviews.filter(has_publication_date())
        .groupBy(*REVIEW_KEY)
        .agg(count("*").alias("copies"))
    )
    stored_keys = lookup(key_counts, complete_runs, ["domain"], "left_semi")
    return lookup(stored_keys, crawled_keys, REVIEW_KEY, "left_anti", nulls_match=True)


def _filter_to_runs(latest_pages: DataFrame, runs: DataFrame) -> DataFrame:
    in_run = col("page").between(1, col("last_page"))
    return lookup(latest_pages, runs, ["domain"]).filter(in_run).drop("last_page")
