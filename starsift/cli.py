"""Command-line interface for running warehouse jobs and querying input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.learning.labellers import train_language_model
from starsift.operators.dashboard import ReviewFilter
from starsift.operators.inference import RateLimit
from starsift.operators.offline_models import keyword_model
from starsift.plans import (
    ingest,
    labelling,
    leads,
    merging,
    repair,
    reporting,
    setup,
    weekly,
)
from starsift.queries.catalog import all_queries
from starsift.queries.common import OFFLINE_MODEL
from starsift.schemas import INPUT_TABLES, SENTIMENTS
from starsift.session import create_session
from starsift.sources.inputs import input_path, read_input, read_lead_files
from starsift.sources.layout import DEFAULT_BUCKETS, DEFAULT_GRAIN, GRAINS
from starsift.sources.table import ConcurrentModificationError
from starsift.sources.warehouse import Warehouse
from starsift.streaming import intake, monitors
from starsift.streaming.replay import catch_up, read_parquet_stream

# Maps each stream name to its job function, followed by its input tables.
_STREAMS = {
    "leads": (intake.take_in_leads, "lead_files"),
    "pages": (intake.ingest_pages, "raw_pages"),
    "reviews": (intake.merge_reviews, "staged_reviews"),
    "labels": (intake.merge_arriving_labels, "staged_labels"),
    monitors.LIVE_OVERVIEW: (monitors.keep_overview, "reviews"),
    monitors.DAILY_AUDIT: (monitors.monitor_quality, "reviews"),
    monitors.NEGATIVE_ALERTS: (monitors.alert_on_negative_weeks, "reviews"),
    monitors.LIVE_PAIN_POINTS: (monitors.keep_pain_points, "reviews"),
    monitors.CRAWL_SESSIONS: (monitors.follow_crawl, "raw_pages"),
    monitors.LABEL_LATENCY: (
        monitors.measure_label_latency,
        "reviews",
        "staged_labels",
    ),
}
_OFFLINE_MODELS = {
    "offline": OFFLINE_MODEL,
    "keywords": labelling.ModelConfig(keyword_model, keep_receipts=False),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        FileNotFoundError,
        ConcurrentModificationError,
        repair.RepairError,
    ) as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error


def _list_queries(options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:29}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on the input tables."""
    query = all_queries()[options.name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    result_df = query(
        _spark(), options.input, **({"as_of": options.as_of} if accepts_as_of else {})
    )
    _write_or_show(result_df, options)


def _refresh(options: argparse.Namespace) -> None:
    """Load leads, ingest pages, repair and label reviews, and publish the dashboard."""
    weekly.refresh(
        _spark(),
        options.input,
        options.warehouse,
        options.as_of,
        _get_model_access(options),
    )


def _setup(options: argparse.Namespace) -> None:
    """Create the lead and review tables, seeding newly created tables from the input."""
    setup.set_up(_get_warehouse(options), options.input, options.grain or DEFAULT_GRAIN)


def _upload_leads(options: argparse.Namespace) -> None:
    """Load CSV lead files into the lead table, then fail if any file was rejected."""
    warehouse = _get_warehouse(options)
    lead_files_df = read_lead_files(_spark(), options.files)
    if lead_files_df.isEmpty():
        raise SystemExit(f"No lead list with any content at {options.files}")
    (leads.upsert_leads if options.upsert else leads.upload_leads)(
        warehouse, lead_files_df
    )
    _fail_if_rejected(warehouse, "refused_lead_files")


def _load_reviews(options: argparse.Namespace) -> None:
    """Stage JSON lines and merge new reviews, then fail if any load was rejected."""
    warehouse = _get_warehouse(options)
    lines_df = read_input(_spark(), options.input, "staging_lines")
    merging.load_staging(warehouse, lines_df)
    merging.merge_staging(warehouse)
    if not lines_df.isEmpty():
        _fail_if_rejected(warehouse, "refused_lines")


def _train_language(options: argparse.Namespace) -> None:
    """Retrain the ingest job's language detection model on all stored reviews."""
    warehouse = _get_warehouse(options)
    train_language_model(warehouse, warehouse.reviews().read())


def _ingest(options: argparse.Namespace) -> None:
    """Merge new reviews from the fetched pages of leads due for a refresh."""
    pages_df = read_input(_spark(), options.input, "raw_pages")
    run_id = _get_run_id(options)
    ingest.ingest_reviews(
        _get_warehouse(options), pages_df, options.as_of, run_id, options.portions
    )


def _repair(options: argparse.Namespace) -> None:
    """Audit and repair the review table."""
    repair.audit_and_repair(
        _get_warehouse(options), options.as_of, _get_run_id(options)
    )


def _label(options: argparse.Namespace) -> None:
    """Label pending reviews with a language model."""
    warehouse = _get_warehouse(options)
    model_config = _get_model_access(options)
    labelling.label_reviews(
        warehouse, model_config, _get_run_id(options), languages=options.language
    )


def _repair_labels(options: argparse.Namespace) -> None:
    """Repair invalid labels and clear those that cannot be repaired."""
    repair.repair_labels(_get_warehouse(options)).groupBy("action").count().show()


def _publish_dashboard(options: argparse.Namespace) -> None:
    """Publish the dashboard's tables."""
    reporting.publish_dashboard(_get_warehouse(options), options.buckets)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the input table directories."""
    spark, (job, *tables) = _spark(), _STREAMS[options.name]
    if job is monitors.keep_overview:
        job = partial(job, leads=_get_warehouse(options).leads().read())
    streams = [
        read_parquet_stream(
            spark,
            input_path(options.input, name),
            INPUT_TABLES[name],
            options.max_files,
        )
        for name in tables
    ]
    writer = job(*streams, warehouse=_get_warehouse(options))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        catch_up(writer)


def _show_merchant(options: argparse.Namespace) -> None:
    """Show one merchant's page of the published dashboard."""
    review_filter = ReviewFilter(
        options.sentiment or SENTIMENTS, options.min_rating, options.replied_only
    )
    query = (
        reporting.look_up_reviews
        if options.reviews_only
        else reporting.serve_call_sheet
    )
    _write_or_show(
        query(_get_warehouse(options), options.domain, review_filter), options
    )


def _show_report(options: argparse.Namespace) -> None:
    """Show a published report."""
    _write_or_show(_get_warehouse(options).report(options.name).read(), options)


def _compact(options: argparse.Namespace) -> None:
    """Compact the review table and list its unused directories."""
    warehouse = _get_warehouse(options)
    setup.compact_reviews(warehouse, options.grain)
    print(*warehouse.reviews().unused_paths(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    input_args, warehouse_args, as_of_args, model_args, grain_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    input_args.add_argument("--input", required=True, help="the folder of input tables")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    as_of_args.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc).replace(microsecond=0),
        help="the time to take for now; give the same one again to resume a run",
    )
    model_args.add_argument(
        "--model", required=True, help="module:callable, keywords or offline"
    )
    model_args.add_argument(
        "--calls-per-minute", type=float, help="over the whole cluster"
    )
    model_args.add_argument(
        "--lanes", type=int, help="tasks that share that limit; else one per core"
    )
    grain_args.add_argument(
        "--grain", choices=GRAINS, help="the period of a review partition"
    )
    output_args.add_argument(
        "--output", help="a new folder to write Parquet to, instead of printing"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser("starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query, input_args, as_of_args, output_args)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    add_command("refresh", _refresh, input_args, warehouse_args, as_of_args, model_args)
    add_command("setup", _setup, input_args, warehouse_args, grain_args)
    upload_parser = add_command("upload-leads", _upload_leads, warehouse_args)
    upload_parser.add_argument(
        "files", help="a CSV file, a folder of them or a pattern"
    )
    upload_parser.add_argument(
        "--upsert", action="store_true", help="keep one row per domain"
    )
    ingest_parser = add_command(
        "ingest", _ingest, input_args, warehouse_args, as_of_args
    )
    ingest_parser.add_argument(
        "--portions", type=int, default=1, help="how many commits to insert in"
    )
    add_command("load-reviews", _load_reviews, input_args, warehouse_args)
    add_command("train-language", _train_language, warehouse_args)
    add_command("repair", _repair, warehouse_args, as_of_args)
    label_parser = add_command("label", _label, warehouse_args, as_of_args, model_args)
    label_parser.add_argument(
        "--language", action="append", help="label only these languages"
    )
    add_command("repair-labels", _repair_labels, warehouse_args)
    dashboard_parser = add_command("dashboard", _publish_dashboard, warehouse_args)
    dashboard_parser.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="of the review list"
    )
    stream_parser = add_command("stream", _run_stream, input_args, warehouse_args)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, such as '5 minutes'; else stop when done"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="how many files make a batch at most"
    )
    merchant_parser = add_command(
        "merchant", _show_merchant, warehouse_args, output_args
    )
    merchant_parser.add_argument("domain")
    merchant_parser.add_argument("--sentiment", action="append", choices=SENTIMENTS)
    merchant_parser.add_argument("--min-rating", type=int, default=1)
    merchant_parser.add_argument("--replied-only", action="store_true")
    merchant_parser.add_argument(
        "--reviews-only", action="store_true", help="leave out the figures"
    )
    add_command("report", _show_report, warehouse_args, output_args).add_argument(
        "name"
    )
    add_command("compact", _compact, warehouse_args, grain_args)
    return parser


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_spark(), options.warehouse)


def _get_run_id(options: argparse.Namespace) -> str:
    run_id = weekly.make_run_id(options.as_of)
    logging.getLogger(__name__).info("To resume this run, pass --as-of %s", run_id)
    return run_id


def _get_model_access(options: argparse.Namespace) -> labelling.ModelConfig:
    if options.model in _OFFLINE_MODELS:
        return _OFFLINE_MODELS[options.model]
    if options.calls_per_minute is None or options.calls_per_minute <= 0:
        raise SystemExit("A hosted model needs a positive --calls-per-minute")
    # Tasks start simultaneously, so more tasks than calls per minute would exceed the rate limit.
    default_concurrency = min(
        _spark().sparkContext.defaultParallelism, math.ceil(options.calls_per_minute)
    )
    rate_limit = RateLimit(
        options.calls_per_minute, options.lanes or default_concurrency
    )
    return labelling.ModelConfig(pkgutil.resolve_name(options.model), rate_limit)


def _fail_if_rejected(warehouse: Warehouse, report_name: str) -> None:
    rejected_df = warehouse.report(report_name).read()
    if count := rejected_df.count():
        rejected_df.show(truncate=60)
        raise SystemExit(
            f"{count} refused, see the report {report_name}. All else was loaded."
        )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows)
