"""Load uploaded lead lists into the lead table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from starsift.operators.leads import (
    get_accepted_leads,
    resolve_current_leads,
    parse_lead_files,
    get_rejected_files,
)
from starsift.schemas import LEADS, STRING
from starsift.session import run_concurrently
from starsift.sources.scratch import materialized
from starsift.sources.table import TransactionId
from starsift.sources.warehouse import Warehouse


def append_leads(warehouse: Warehouse, leads: DataFrame) -> None:
    """Append leads without checking for duplicate keys. Raise ValueError if the input is empty."""
    if leads.isEmpty():
        raise ValueError("There are no leads to append")
    warehouse.leads().append(leads.select(LEADS.names))


def upload_leads(
    warehouse: Warehouse, lead_files: DataFrame, upload_id: str | None = None
) -> None:
    """Append records from valid files and report rejected files in ``refused_lead_files``.

    The append is idempotent when ``upload_id`` is given.
    """
    table = warehouse.leads()
    txn_id = TransactionId(f"upload/{upload_id}") if upload_id else None
    _load(
        warehouse,
        lead_files,
        lambda accepted: table.append(accepted.select(LEADS.names), txn_id),
    )


def upsert_leads(warehouse: Warehouse, lead_files: DataFrame) -> DataFrame:
    """Upsert leads from valid files, leaving one current row per domain.

    Returns the updated table, with each row's merge outcome in ``action``.
    """
    table = warehouse.leads()
    _load(
        warehouse,
        lead_files,
        lambda accepted: table.replace(resolve_current_leads(table.read(), accepted)),
    )
    return table.read_with_note(StructField("action", STRING), "kept")


def _load(
    warehouse: Warehouse,
    lead_files: DataFrame,
    write_leads: Callable[[DataFrame], None],
) -> None:
    with materialized(warehouse.spark, parse_lead_files(lead_files)) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: write_leads(get_accepted_leads(parsed)),
            lambda: warehouse.report("refused_lead_files").overwrite(
                get_rejected_files(parsed)
            ),
        )
