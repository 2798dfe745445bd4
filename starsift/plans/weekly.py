"""The end-to-end refresh pipeline, from uploaded lead lists to the published dashboard."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.ingest import ingest_reviews
from starsift.plans.labelling import ModelConfig, label_reviews
from starsift.plans.leads import upload_leads
from starsift.plans.repair import audit_and_repair
from starsift.plans.reporting import publish_dashboard
from starsift.plans.setup import add_label_columns, set_up
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse


def make_run_id(as_of: datetime) -> str:
    """Return the run ID used to checkpoint progress for ``as_of``."""
    return f"{as_of.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}"


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    access: ModelConfig,
) -> DataFrame:
    """Load leads, ingest pages, repair, label and publish. Return the merchant overview.

    ``as_of`` identifies the run. A restart with the same timestamp skips completed stages and
    resumes the interrupted one.
    """
    warehouse = Warehouse(spark, output_dir)
    run_id = make_run_id(as_of)

    def create_tables() -> None:
        set_up(warehouse, input_dir)
        add_label_columns(warehouse)

    def read_source(name: str) -> DataFrame:
        return read_input(spark, input_dir, name)

    stages = {
        "tables": create_tables,
        "leads": lambda: upload_leads(warehouse, read_source("lead_files"), run_id),
        "ingest": lambda: ingest_reviews(
            warehouse, read_source("raw_pages"), as_of, run_id
        ),
        "repair": lambda: audit_and_repair(warehouse, as_of, run_id),
        "labels": lambda: label_reviews(warehouse, access, run_id),
        "dashboard": lambda: publish_dashboard(warehouse),
    }
    run = warehouse.run("refresh", run_id)
    for name, stage in stages.items():
        run.once(name, stage)
    overview = warehouse.report("merchant_overview").read()
    return overview.orderBy(overview.total_reviews.desc(), "domain", "company_name")
