"""Exactly-once micro-batch writes to warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.joins import lookup
from starsift.sources import files
from starsift.sources.scratch import materialized
from starsift.sources.table import ConcurrentModificationError, TransactionId, Table
from starsift.sources.warehouse import Warehouse

_MAX_CONFLICT_RETRIES = 5


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    tables: Sequence[Table],
    write_batch: Callable[[DataFrame, TransactionId], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and its transaction ID.

    After a restart, Spark replays the last batch with the same batch ID, and any table that has
    already committed the transaction skips it. Batch IDs reset to 0 with a new checkpoint, so the
    transaction ID also includes the query ID: with a new checkpoint, all input is treated as new.

    Each batch is materialized first, so it is computed only once and the merge runs as a regular
    batch job, with size statistics and skew join handling. ``tables`` lists the target tables,
    which are refreshed and, if needed, compacted before each write attempt.
    """
    checkpoint = warehouse.path(f"streams/{name}")

    def attempt_write(df: DataFrame, txn_id: TransactionId) -> None:
        for table in tables:
            table.refresh()
            table.merge_small_writes()
        write_batch(df, txn_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        txn_id = TransactionId(f"stream/{name}/{query_id}", batch_id)
        with materialized(warehouse.spark, batch_df) as materialized_df:
            for _ in range(_MAX_CONFLICT_RETRIES):
                with suppress(ConcurrentModificationError):
                    return attempt_write(materialized_df, txn_id)
            return attempt_write(materialized_df, txn_id)

    writer = stream_df.writeStream.outputMode(output_mode)
    return writer.option("checkpointLocation", checkpoint).foreachBatch(process_batch)


def combine(
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    txn_id: TransactionId,
) -> None:
    """Merge new and existing rows with the same keys using ``merge_fn``, and upsert those keys."""
    key_columns = table.layout.key
    existing_df = table.read(table.scope_of(df)).select(df.columns)
    matched_df = lookup(
        existing_df, df.select(*key_columns).distinct(), key_columns, "left_semi"
    )
    table.append(merge_fn(matched_df.unionByName(df)), txn_id)
