"""Streaming ingestion of leads, reviews and labels into warehouse tables.

These queries are stateless. Deduplication runs against the target table, so a duplicate is
detected no matter how long ago the original arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators import leads, merges, pages
from starsift.operators.joins import lookup
from starsift.operators.ranking import first_per_key
from starsift.plans.merging import insert_new_reviews, merge_labels
from starsift.schemas import REVIEW_KEY, STAGED_REVIEWS
from starsift.sources.layout import DEFAULT_GRAIN, by_publication_date
from starsift.sources.scratch import materialized
from starsift.sources.table import TransactionId
from starsift.sources.warehouse import Warehouse
from starsift.streaming.sinks import for_each_batch

LEAD_RECORDS = "lead_records"
CRAWLED_REVIEWS = "crawled_reviews"


def take_in_leads(lead_files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append records from valid uploads to ``lead_records`` and quarantine invalid uploads."""
    parsed_df = leads.parse_lead_files(lead_files)

    def extract_records(files_df: DataFrame) -> DataFrame:
        return leads.get_accepted_leads(files_df).drop("uploaded_at")

    records_table = warehouse.table(LEAD_RECORDS).create(
        extract_records(parsed_df).schema
    )
    quarantine = warehouse.report("quarantined_lead_files").create(
        leads.get_rejected_files(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        quarantine.append(leads.get_rejected_files(batch_df), txn_id)
        records_table.append(extract_records(batch_df), txn_id)

    return for_each_batch(
        parsed_df, warehouse, "lead_intake", [quarantine, records_table], write_batch
    )


def ingest_pages(
    raw_pages: DataFrame, warehouse: Warehouse, grain: str = DEFAULT_GRAIN
) -> DataStreamWriter:
    """Upsert valid reviews into ``crawled_reviews``, keeping the earliest fetch of each review.

    Most batches are append-only. A partition is rewritten only when a late-arriving fetch
    supersedes one of its rows.
    """
    reviews_df = pages.extract_valid_reviews(pages.parse_pages(raw_pages)).drop("page")
    target_columns = [
        c for c in reviews_df.columns if c not in ("fetch_id", "position")
    ]
    target_columns.append("fetch_id")
    table = warehouse.table(CRAWLED_REVIEWS)
    table.create(reviews_df.select(target_columns).schema, by_publication_date(grain))

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        existing_df = table.read(table.scope_of(batch_df))
        with materialized(
            warehouse.spark, _get_earliest_records(batch_df, existing_df)
        ) as upserts_df:
            updated_keys = upserts_df.filter("displaces").select(*REVIEW_KEY)
            scope = table.scope_of(updated_keys)
            unchanged_df = lookup(
                table.read(scope),
                updated_keys,
                REVIEW_KEY,
                "left_anti",
                nulls_match=True,
            )
            table.replace(
                unchanged_df.unionByName(upserts_df.select(target_columns)),
                scope,
                txn_id,
            )

    return for_each_batch(reviews_df, warehouse, "page_ingest", [table], write_batch)


def merge_reviews(staged_reviews: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Insert staged reviews not already in the review table, preserving their ``stage_id``."""
    table = warehouse.reviews()
    table.add_columns([STAGED_REVIEWS["stage_id"]])

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        insert_new_reviews(table, batch_df, ["stage_id"], txn_id)

    return for_each_batch(
        staged_reviews, warehouse, "review_merge", [table], write_batch
    )


def merge_arriving_labels(
    staged_labels: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge labels into existing reviews as if applied sequentially in ``label_id`` order.

    A label with a null sentiment can be overwritten by a later one. Each batch is therefore
    deduplicated to the first label with a sentiment per key, falling back to the last label.
    """
    table = warehouse.reviews()
    sentiment_label_id = when(col("sentiment").isNotNull(), col("label_id"))
    precedence = [sentiment_label_id.asc_nulls_last(), desc("label_id")]

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        merge_labels(table, merges.deduplicate_labels(batch_df, precedence), txn_id)

    return for_each_batch(staged_labels, warehouse, "label_merge", [table], write_batch)


def _get_earliest_records(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the batch's earliest record per review, if it is new or predates the stored fetch.

    The ``displaces`` column flags records that supersede an existing row.
    """
    batch_keys = batch_df.select(*REVIEW_KEY).distinct()
    fetches_df = existing_df.select(*REVIEW_KEY, col("fetch_id").alias("stored_fetch"))
    matched_df = lookup(
        fetches_df, batch_keys, REVIEW_KEY, "left_semi", nulls_match=True
    )
    earliest_df = first_per_key(batch_df, REVIEW_KEY, ["fetch_id", "position"])
    return (
        lookup(earliest_df, matched_df, REVIEW_KEY, "left", nulls_match=True)
        .withColumn("displaces", col("fetch_id") < col("stored_fetch"))
        .filter(col("stored_fetch").isNull() | col("displaces"))
    )
