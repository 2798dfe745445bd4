"""Tests for the repair job on a partitioned table."""

import pytest

from starsift.operators import quality
from starsift.plans.repair import RepairError, audit_and_repair, repair_labels
from starsift.plans.setup import adopt_reviews, set_up_reviews
from starsift.queries import quality_sql
from starsift.queries.common import AS_OF
from starsift.schemas import LABELS, REVIEWS
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    review,
    measure_rows_read,
    values,
    write_inputs,
)

REPAIRED_SQL = quality_sql.QUALITY_AUDIT_REPAIR
REPORTS = {
    "audit_before": quality_sql.QUALITY_REPORT,
    "audit_after": quality_sql.POST_REPAIR_REPORT,
    "domain_summary": quality_sql.DOMAIN_SUMMARY,
    "rating_distribution": quality_sql.RATING_DISTRIBUTION,
    "language_distribution": quality_sql.LANGUAGE_DISTRIBUTION,
    "monthly_trend": quality_sql.MONTHLY_TREND,
}


def assert_repaired_and_reported(warehouse, data_dir: str) -> None:
    assert_matches_sql(warehouse.reviews().read(), data_dir, REPAIRED_SQL)
    for name, sql in REPORTS.items():
        if not name.startswith("audit"):
            sql = sql.replace("FROM reviews", f"FROM ({REPAIRED_SQL})")
        assert_matches_sql(warehouse.report(name).read(), data_dir, sql)


def test_repeated_repair_rewrites_no_files_and_preserves_reports(
    warehouse, awkward_dir
):
    set_up_reviews(warehouse, awkward_dir, "month")
    audit_and_repair(warehouse, AS_OF, "run")
    repaired_files = set(warehouse.reviews().read().inputFiles())
    audit_and_repair(warehouse, AS_OF, "run")

    assert set(warehouse.reviews().read().inputFiles()) == repaired_files
    assert_repaired_and_reported(warehouse, awkward_dir)


def test_audit_checks_share_table_scans(spark, warehouse, tmp_path):
    valid = [
        review(language=f"{i % 50}", company_replied=i % 3 == 0) for i in range(1000)
    ]
    invalid = dict.fromkeys(REVIEWS.names), review(
        date_published=None, domain=None, star_rating=9
    )
    data_dir = write_inputs(tmp_path / "input", reviews=[*valid, *invalid, *invalid])
    set_up_reviews(warehouse, data_dir)
    valid_files = {
        path for path in warehouse.reviews().read().inputFiles() if "2023-07" in path
    }

    # Each audit scans once for totals and once for keys, and the reports share one more scan.
    assert (
        5000
        < measure_rows_read(spark, lambda: audit_and_repair(warehouse, AS_OF, "run"))
        < 5300
    )
    assert valid_files < set(warehouse.reviews().read().inputFiles())
    assert_repaired_and_reported(warehouse, data_dir)


def test_audits_report_zero_counts_for_empty_table(warehouse, empty_dir):
    set_up_reviews(warehouse, empty_dir)
    audit_and_repair(warehouse, AS_OF, "run")
    assert_repaired_and_reported(warehouse, empty_dir)


def test_repair_raises_when_violations_remain(warehouse, awkward_dir, monkeypatch):
    adopt_reviews(warehouse, awkward_dir)
    monkeypatch.setattr(quality, "clamp_ratings", lambda df: df)
    with pytest.raises(RepairError, match="out_of_range"):
        audit_and_repair(warehouse, AS_OF, "run")


def test_repair_drops_row_left_empty_by_nulling_old_date(spark):
    date_only = review(
        domain=None, text=None, star_rating=None, date_published=at("2005-01-01")
    )
    reviews_df = make_df(spark, REVIEWS, [date_only])
    assert quality.delete_empty_reviews(reviews_df).count() == 1
    assert quality.repair(reviews_df).count() == 0


def test_repair_preserves_nulls(spark):
    repaired_df = quality.repair(
        make_df(spark, REVIEWS, [review(star_rating=None, has_text=None)])
    )
    assert values(repaired_df, "star_rating", "has_text") == [(None, None)]


def test_label_repair_normalizes_or_clears_labels_and_is_idempotent(spark, warehouse):
    cleared = (None, None, None, None, "cleared")
    normalized = ("neutral", "ease_of_use", None, None, "mended")
    cases = {
        (None, "Odd", " ", ""): (None, "Odd", " ", "", "kept"),
        ("negative", "other", " Late ", None): (
            "negative",
            "other",
            " Late ",
            None,
            "kept",
        ),
        (" Neutral\n", "Ease \u2003of use", "No", " "): normalized,
        ("negative", "other", "\t", "Act"): cleared,
        ("mixed", "other", None, None): cleared,
        ("positive", None, None, None): cleared,
    }
    rows = [
        review(star_rating=i, **dict(zip(LABELS.names, labels)))
        for i, labels in enumerate(cases)
    ]
    warehouse.reviews().create(REVIEWS).append(make_df(spark, REVIEWS, rows))
    repaired_df = repair_labels(warehouse).orderBy("star_rating")
    assert values(repaired_df, *LABELS.names, "action") == list(cases.values())
    assert set(values(repair_labels(warehouse), "action")) == {"kept"}
