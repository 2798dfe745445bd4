"""Audit and repair the review table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from starsift.operators import quality, validation
from starsift.operators.label_checks import count_label_rule_violations, mend_labels
from starsift.schemas import STRING
from starsift.session import run_concurrently
from starsift.sources.scratch import materialized
from starsift.sources.table import FOLDER_COLUMNS, PartitionScope, Table
from starsift.sources.warehouse import Run, Warehouse


class RepairError(RuntimeError):
    """Raised when data quality issues remain that a repair should have fixed."""


def audit_and_repair(warehouse: Warehouse, as_of: datetime, run_id: str) -> None:
    """Audit, repair and re-audit the review table, then publish its validation reports.

    Only directories that contain an invalid row are rewritten. A resumed run keeps its pre-repair
    audit, which can't be recomputed once the table is repaired.
    """
    run = warehouse.run("repair", run_id)
    table = warehouse.reviews()
    table.update(
        quality.repair,
        _audit_and_find_partitions_to_repair(warehouse, run, table, as_of),
    )

    repaired = table.read()
    totals_by_language = quality.compute_problem_totals(
        repaired, as_of, validation.text_language()
    )
    with materialized(warehouse.spark, totals_by_language) as totals:
        audit_after = quality.count_remaining_problems(repaired, as_of, totals)
        language_counts = totals.withColumnRenamed("total_rows", "reviews")
        audit_table, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.report("audit_after").overwrite(audit_after),
            lambda: _publish_validation(warehouse, repaired, language_counts, as_of),
        )
    metrics = audit_table.read().first()
    if remaining := {
        name: metrics[name] for name in quality.REPAIRED_MEASURES if metrics[name]
    }:
        raise RepairError(f"Problems remain after the repairs: {remaining}")


def repair_labels(warehouse: Warehouse) -> DataFrame:
    """Fix or clear labels that violate a rule, rewriting only the affected directories.

    Returns the updated table, with each row's repair outcome in ``action``.
    """
    table = warehouse.reviews()
    repair_scope = table.scope_holding(
        lambda df: mend_labels(df).filter("action <> 'kept'")
    )
    table.update(mend_labels, repair_scope)
    if violation := count_label_rule_violations(
        table.read().filter("sentiment IS NOT NULL")
    ).first():
        raise RepairError(
            f"Labels still break a rule after the repair: {violation.rule}"
        )
    return table.read_with_note(StructField("action", STRING), "kept")


def _audit_and_find_partitions_to_repair(
    warehouse: Warehouse, run: Run, table: Table, as_of: datetime
) -> PartitionScope:
    """Publish the pre-repair audit and return the directories to repair, scanning review text once."""
    reviews = table.read_with_folder()
    report = warehouse.report("audit_before")
    with materialized(
        warehouse.spark, quality.compute_audit_totals(reviews, as_of, *FOLDER_COLUMNS)
    ) as totals:
        audit_before = quality.audit(reviews, as_of, totals)
        repair_scope, _ = run_concurrently(
            warehouse.spark,
            lambda: table.scope_holding(
                lambda df: df.filter("needs_repair"), summary=totals
            ),
            lambda: run.once("audit", lambda: report.overwrite(audit_before)),
        )
    return repair_scope


def _publish_validation(
    warehouse: Warehouse,
    reviews: DataFrame,
    language_counts: DataFrame,
    as_of: datetime,
) -> None:
    """Publish the four validation reports from the language counts and one scan of the reviews."""
    with materialized(
        warehouse.spark, validation.aggregate_review_counts(reviews, as_of)
    ) as counts:
        warehouse.publish(validation.build_validation_reports(counts, language_counts))
