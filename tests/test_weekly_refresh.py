"""Compare the end-to-end weekly refresh with its stages run sequentially without Spark."""

import pytest

from starsift.plans import weekly
from starsift.queries.common import AS_OF, OFFLINE_MODEL
from starsift.queries.dashboard_sql import MERCHANT_OVERVIEW
from starsift.queries.ingest_sql import INGESTED_REVIEWS
from starsift.queries.labels_sql import REVIEW_ENRICHMENT
from starsift.queries.quality_sql import QUALITY_AUDIT_REPAIR
from starsift.queries.refresh import weekly_refresh
from tests import plain
from tests.support import assert_matches_sql, read_rows, run_sql, write_inputs


def write_refreshed_inputs(data_dir: str, output_dir) -> str:
    leads = read_rows(data_dir, "leads") + plain.uploaded_leads(
        read_rows(data_dir, "lead_files")
    )
    static_inputs = {"leads": leads, "raw_pages": read_rows(data_dir, "raw_pages")}
    refreshed_dir = write_inputs(
        output_dir, reviews=read_rows(data_dir, "reviews"), **static_inputs
    )
    ingest_sql = f"FROM reviews UNION ALL BY NAME ({INGESTED_REVIEWS})"
    for stage_sql in ingest_sql, QUALITY_AUDIT_REPAIR, REVIEW_ENRICHMENT:
        write_inputs(
            output_dir,
            reviews=run_sql(refreshed_dir, stage_sql).to_pylist(),
            **static_inputs,
        )
    return refreshed_dir


def test_refresh_matches_sequential_reference(spark, sample_dir, tmp_path):
    expected_dir = write_refreshed_inputs(sample_dir, tmp_path)
    assert_matches_sql(
        weekly_refresh(spark, sample_dir), expected_dir, MERCHANT_OVERVIEW
    )


def test_resumed_refresh_skips_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def refresh_with_failing_jobs(*job_names: str):
        def raise_interrupted(*args):
            raise InterruptedError

        with monkeypatch.context() as patch:
            for job_name in job_names:
                patch.setattr(weekly, job_name, raise_interrupted)
            return weekly.refresh(
                spark, awkward_dir, tmp_path / "out", AS_OF, OFFLINE_MODEL
            )

    with pytest.raises(InterruptedError):
        refresh_with_failing_jobs("audit_and_repair")
    overview_df = refresh_with_failing_jobs("set_up", "upload_leads", "ingest_reviews")
    expected_dir = write_refreshed_inputs(awkward_dir, tmp_path / "expected")
    assert_matches_sql(overview_df, expected_dir, MERCHANT_OVERVIEW)
