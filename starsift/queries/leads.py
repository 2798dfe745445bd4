"""Queries on leads and uploaded lead files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import accounts, leads
from starsift.plans.leads import append_leads, upload_leads, upsert_leads
from starsift.queries.common import (
    AS_OF,
    read_leads_and_reviews,
    create_warehouse_from_inputs,
)
from starsift.sources.inputs import read_input


def leads_csv_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded lead file and report where any failure occurs."""
    return leads.get_file_validation_results(
        leads.parse_lead_files(_read_lead_files(spark, data_dir))
    )


def leads_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed records from all valid lead files."""
    parsed_files = leads.parse_lead_files(_read_lead_files(spark, data_dir))
    return leads.get_accepted_leads(parsed_files).drop("uploaded_at")


def leads_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded records to the lead table, failing if there are none."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "leads")
    append_leads(warehouse, leads_csv_load(spark, data_dir))
    return warehouse.leads().read()


def leads_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid lead files to the lead table, report invalid ones, and return the table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "leads")
    upload_leads(warehouse, _read_lead_files(spark, data_dir))
    return warehouse.leads().read()


def leads_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid lead files into the lead table, keeping one current row per domain."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "leads")
    return upsert_leads(warehouse, _read_lead_files(spark, data_dir))


def stale_domains(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the lead domains that are due for a new crawl."""
    return leads.find_stale_domains(
        *read_leads_and_reviews(spark, data_dir), as_of
    ).orderBy("domain")


def lead_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads without reviews, reviews without a lead, and duplicate leads."""
    return leads.compute_lead_coverage(*read_leads_and_reviews(spark, data_dir))


def orphan_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed domains missing from the lead table, with any match on the normalized host."""
    return accounts.find_orphan_domains(*read_leads_and_reviews(spark, data_dir))


def lead_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lead domains that belong to the same company into one account."""
    return accounts.resolve_accounts(*read_leads_and_reviews(spark, data_dir))


def _read_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lead_files")
