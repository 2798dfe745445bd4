"""Stage rows and merge them into the review table.

The publication date is part of the review key and determines the partition, so a merge reads only
the partitions of its incoming rows. Inserts are append-only. Updates rewrite only the directories
that contain a match, usually the few appended by recent ingests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from starsift.operators import merges, staging
from starsift.operators.joins import fits_broadcast, join_on
from starsift.operators.ranking import Order
from starsift.schemas import REVIEW_KEY, STAGING, STRING
from starsift.session import run_concurrently
from starsift.sources.scratch import materialized
from starsift.sources.table import PartitionScope, TransactionId, Table
from starsift.sources.warehouse import Warehouse


def load_staging(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Validate JSON lines and overwrite the ``staging`` table with the valid loads.

    Invalid lines from rejected loads are written to ``refused_lines``. Empty input leaves the
    table unchanged.
    """
    table = warehouse.table("staging").create(STAGING)
    with materialized(warehouse.spark, staging.validate_lines(lines)) as validated:
        if not validated.isEmpty():
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.report("refused_lines").overwrite(
                    staging.get_invalid_lines(validated)
                ),
                lambda: table.replace(staging.get_accepted_lines(validated)),
            )
    return table


def merge_staging(warehouse: Warehouse) -> None:
    """Insert new reviews from the ``staging`` table. Each staging load is merged only once."""
    staging_table = warehouse.table("staging")
    txn_id = TransactionId("staging", staging_table.number)
    insert_new_reviews(warehouse.reviews(), staging_table.read(), ["line_id"], txn_id)


def insert_new_reviews(
    table: Table,
    staged: DataFrame,
    order_by: Order,
    txn_id: TransactionId | None = None,
    nulls_match: bool = False,
) -> None:
    """Append the first staged row, ranked by ``order_by``, for each key not yet in the table.

    Rows with a null reviewer name never match unless ``nulls_match`` is set, so only ``txn_id``
    prevents a rerun from inserting them again.
    """
    if table.has_applied(txn_id):
        return
    new_reviews = merges.find_new_reviews(
        table.read(table.scope_of(staged)), staged, order_by, nulls_match
    )
    table.append(
        new_reviews.select(
            [name for name in table.schema.names if name in new_reviews.columns]
        ),
        txn_id,
    )


def merge_labels(
    table: Table,
    labels: DataFrame,
    txn_id: TransactionId | None = None,
    nulls_match: bool = False,
) -> None:
    """Merge labels (one row per key) into the existing reviews that have no sentiment yet.

    Reviews that remain unlabelled are stored separately from previously labelled ones, so the
    next merge doesn't have to rewrite the latter.
    """
    if table.has_applied(txn_id):
        return
    is_eligible = merges.can_receive_labels(nulls_match)
    scope = _find_matching_partitions(table, labels, is_eligible, nulls_match)
    labelled = merges.apply_labels(
        table.read(scope).filter(is_eligible), labels, nulls_match
    )
    table.replace(
        labelled, scope, txn_id, keep=~is_eligible, unsettled=col("sentiment").isNull()
    )


def merge_staged_labels(
    warehouse: Warehouse, staged_labels: DataFrame, nulls_match: bool = False
) -> None:
    """Deduplicate staged labels, keeping the earliest per review, and merge them."""
    labels = merges.deduplicate_labels(staged_labels, ["label_id"], nulls_match)
    merge_labels(warehouse.reviews(), labels, nulls_match=nulls_match)


def upsert_reviews(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert re-scraped reviews to pick up edits and late replies.

    Returns the updated table, with each row's merge outcome in ``action``.
    """
    table = warehouse.reviews()
    latest_reviews = merges.get_latest_reviews(staged)
    scope = _find_matching_partitions(
        table, latest_reviews, lit(True), nulls_match=True
    )
    table.replace(merges.apply_rescrape(table.read(scope), latest_reviews), scope)
    return table.read_with_note(StructField("action", STRING), "kept")


def remove_duplicate_reviews(warehouse: Warehouse) -> None:
    """Deduplicate the review table by review key."""
    table = warehouse.reviews()
    with materialized(
        warehouse.spark, merges.find_duplicate_keys(table.read())
    ) as duplicate_keys:
        scope = _find_matching_partitions(
            table, duplicate_keys, lit(True), nulls_match=True
        )
        if fits_broadcast(duplicate_keys):
            table.update(lambda df: merges.deduplicate(df, duplicate_keys), scope)
        else:
            # The join shuffles the rows, so they must be repartitioned on write.
            table.replace(merges.deduplicate(table.read(scope), duplicate_keys), scope)


def _find_matching_partitions(
    table: Table, incoming: DataFrame, condition: Column, nulls_match: bool
) -> PartitionScope:
    """Find the directories with a row that satisfies ``condition`` and matches an incoming key."""
    non_key_columns = [name for name in table.schema.names if name not in REVIEW_KEY]

    def find_matching_keys(df: DataFrame) -> DataFrame:
        keys = df.filter(condition).drop(*non_key_columns).distinct()
        return join_on(
            keys, incoming.select(*REVIEW_KEY), REVIEW_KEY, "left_semi", nulls_match
        )

    return table.scope_holding(find_matching_keys, table.scope_of(incoming))
