"""End-to-end CLI tests, from warehouse setup to merchant review lookup."""

import pytest

from starsift.cli import main
from starsift.queries.catalog import all_queries
from starsift.schemas import LEADS, REVIEWS
from tests.awkward import STALE_DOMAINS
from tests.support import make_df, read_rows, review, values, write_inputs


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_accepts_as_of_and_writes_parquet(spark, awkward_dir, tmp_path):
    options = [
        "--input",
        awkward_dir,
        "--as-of",
        "2100-01-01",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["query", "quality_report", *options])
    assert values(spark.read.parquet(f"{tmp_path}/out"), "future_dates") == [0]


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--input", "."])


def test_pipeline_jobs_run_in_sequence(warehouse, awkward_dir, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "inputs", raw_pages=read_rows(awkward_dir, "raw_pages")
    )
    csv_lines = [
        ",".join(LEADS.names),
        *[f"{domain},Firm,,,," for domain in STALE_DOMAINS],
    ]
    (tmp_path / "leads.csv").write_text("\n".join(csv_lines))

    def run_cli(*args: str) -> str:
        main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out

    run_cli("setup", "--input", input_dir)
    run_cli("upload-leads", f"{tmp_path}/leads.csv")
    run_cli("ingest", "--input", input_dir)
    run_cli("load-reviews", "--input", input_dir)
    run_cli("train-language")
    run_cli("repair")
    run_cli("label", "--model", "keywords")
    assert "kept" in run_cli("repair-labels")
    assert "write=" in run_cli("compact")
    run_cli("dashboard")

    domain = values(
        warehouse.reviews().read().filter("sentiment = 'positive'"), "domain"
    )[0]
    assert domain in run_cli("report", "merchant_overview")
    assert "positive" in run_cli(
        "merchant", domain, "--sentiment", "positive", "--reviews-only"
    )
    assert "reply_ratio" in run_cli("merchant", domain)


def test_rejected_upload_is_reported_and_exits_with_error(warehouse, tmp_path, capsys):
    warehouse.leads().create(LEADS)
    (tmp_path / "short.csv").write_text("domain\nshop.example")
    with pytest.raises(SystemExit, match="1 refused"):
        main(["upload-leads", f"{tmp_path}/short.csv", "--warehouse", warehouse.root])
    assert "missing_column" in capsys.readouterr().out


@pytest.mark.parametrize("rate", [[], ["--calls-per-minute", "0"]])
def test_hosted_model_requires_rate_limit(warehouse, rate):
    with pytest.raises(SystemExit, match="calls-per-minute"):
        main(["label", "--model", "json:dumps", "--warehouse", warehouse.root, *rate])


def test_stream_processes_only_new_files(spark, warehouse, tmp_path):
    command = [
        "stream",
        "daily_audit",
        "--input",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    for batch_number in 1, 2:
        make_df(spark, REVIEWS, [review()]).write.parquet(
            f"{tmp_path}/reviews.parquet/{batch_number}"
        )
        main(command)
        assert values(warehouse.report("daily_audit").read(), "total_rows") == [
            batch_number
        ]


def test_missing_report_exits_with_error_message(warehouse):
    with pytest.raises(SystemExit, match="No table at"):
        main(["report", "nothing", "--warehouse", warehouse.root])
