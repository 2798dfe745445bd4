"""Test lead file validation and loading against Python's CSV reader."""

import pytest

from starsift.operators.leads import find_stale_domains
from starsift.plans.leads import append_leads, upload_leads, upsert_leads
from starsift.plans.setup import adopt_leads
from starsift.queries import leads as queries
from starsift.schemas import LEADS, REVIEWS
from starsift.sources.inputs import read_input, read_lead_files
from tests import plain
from tests.support import assert_same_rows, at, make_df, read_rows, review, values


def expected_validation_results(data_dir: str) -> list[dict]:
    return [
        {"file_id": file["file_id"], "file_name": file["file_name"]}
        | plain.read_lead_file(file["csv_text"])[0]
        for file in read_rows(data_dir, "lead_files")
    ]


def test_validation_results_match_reference(spark, data_dir):
    assert_same_rows(
        queries.leads_csv_check(spark, data_dir), expected_validation_results(data_dir)
    )


def test_edge_case_files_cover_all_validation_outcomes(awkward_dir):
    assert (
        len({row["verdict"] for row in expected_validation_results(awkward_dir)}) == 5
    )


def test_loaded_records_match_reference(spark, data_dir):
    expected = plain.uploaded_records(read_rows(data_dir, "lead_files"))
    assert_same_rows(queries.leads_csv_load(spark, data_dir), expected)


@pytest.mark.parametrize("query", [queries.leads_upload, queries.leads_append])
def test_upload_appends_without_deduplication(spark, data_dir, query):
    uploaded = plain.uploaded_leads(read_rows(data_dir, "lead_files"))
    assert_same_rows(query(spark, data_dir), read_rows(data_dir, "leads") + uploaded)


def test_upsert_keeps_one_current_row_per_domain(spark, data_dir):
    def nulls_last_key(lead: dict) -> list:
        return [(value is None, value) for value in lead.values()]

    existing_leads = sorted(
        read_rows(data_dir, "leads"), key=nulls_last_key, reverse=True
    )
    expected = {lead["domain"]: lead | {"action": "kept"} for lead in existing_leads}
    existing_domains = set(expected)
    for lead in plain.uploaded_leads(read_rows(data_dir, "lead_files")):
        action = "replaced" if lead["domain"] in existing_domains else "inserted"
        expected[lead["domain"]] = lead | {"action": action}
    expected.pop("", None)
    assert_same_rows(queries.leads_upsert(spark, data_dir), list(expected.values()))


def test_upload_and_upsert_are_idempotent(spark, warehouse, awkward_dir):
    adopt_leads(warehouse, awkward_dir)
    files = read_input(spark, awkward_dir, "lead_files")
    for load in (
        lambda: upload_leads(warehouse, files, "monday"),
        lambda: upsert_leads(warehouse, files),
    ):
        load()
        first_load_df = warehouse.leads().read()
        load()
        assert_same_rows(warehouse.leads().read(), first_load_df)
    rejected = [
        row
        for row in expected_validation_results(awkward_dir)
        if row["verdict"] != "ok"
    ]
    assert_same_rows(warehouse.report("refused_lead_files").read(), rejected)


def test_reads_csv_files_from_directory(spark, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",".join(LEADS.names) + '\né.example,"A, B",,,5,\n', "utf-8"
    )
    (tmp_path / "b.csv").write_text("domain\nb.example\n")
    warehouse.leads().create(LEADS)
    upload_leads(warehouse, read_lead_files(spark, f"{tmp_path}/*.csv"))
    loaded = values(warehouse.leads().read(), *LEADS.names)
    assert loaded == [("é.example", "A, B", "", "", 5, None)]
    assert values(warehouse.report("refused_lead_files").read(), "file_name") == [
        "b.csv"
    ]


def test_append_raises_on_empty_input(spark, warehouse):
    with pytest.raises(ValueError, match="no leads"):
        append_leads(warehouse, make_df(spark, LEADS, []))


def test_domain_scraped_exactly_seven_days_ago_is_not_stale(spark):
    leads = make_df(
        spark,
        LEADS,
        [{"domain": name} for name in ("never", "exactly", "over", "over")],
    )
    scrape_times = {
        "exactly": "2024-01-25",
        "over": "2024-01-24T23:59:59",
        "no lead": "2020-01-01",
    }
    reviews = [
        review(domain=name, scraped_at=at(ts)) for name, ts in scrape_times.items()
    ]
    stale_df = find_stale_domains(
        leads, make_df(spark, REVIEWS, reviews), at("2024-02-01")
    )
    assert sorted(values(stale_df, "domain")) == ["never", "over"]
