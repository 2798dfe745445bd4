"""Parsing and merging uploaded CSV lead lists, and finding the leads due for a crawl."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exists,
    get,
    isnull,
    lit,
    nullifzero,
    posexplode_outer,
    reverse,
    size,
    struct,
    transform,
    when,
)

from starsift.functions.csv_text import csv_records
from starsift.functions.evaluation import with_column_once
from starsift.functions.reviews import has_domain
from starsift.functions.text import strip
from starsift.operators.ranking import first_per_key
from starsift.schemas import LEADS

REFRESH_INTERVAL = timedelta(days=7)

_NUMBER_COLUMNS = ("employee_count", "year_founded")


def parse_lead_files(lead_files: DataFrame) -> DataFrame:
    """Parse and validate each file within its own row, avoiding a shuffle.

    ``leads`` holds the file's cleaned records. ``verdict`` is the first applicable value of
    ``empty``, ``missing_column``, ``short_record``, ``bad_integer`` and ``ok``. For the two
    record-level errors, ``first_bad_record`` is the 1-based position of the error's first record.
    """
    lines = col("lines")
    header = get(lines, 0)
    body = F.slice(lines, 2, size(lines))
    files = with_column_once(lead_files, "lines", csv_records(col("csv_text")))
    files = with_column_once(
        files, "places", array(*[_place(header, c) for c in LEADS.names])
    )
    files = with_column_once(files, "values", transform(body, _strip_fields))

    first_short = _find_first_position(
        body, lambda record: size(record) <= array_max("places")
    )
    first_bad_integer = _find_first_position(col("values"), _has_invalid_number)
    validation_result = (
        when(size(body) == 0, _build_validation_result("empty"))
        .when(exists("places", isnull), _build_validation_result("missing_column"))
        .when(first_short > 0, _build_validation_result("short_record", first_short))
        .when(
            first_bad_integer > 0,
            _build_validation_result("bad_integer", first_bad_integer),
        )
        .otherwise(_build_validation_result("ok"))
    )
    return with_column_once(files, "finding", validation_result).select(
        "file_id",
        "file_name",
        "uploaded_at",
        size(body).cast("long").alias("records"),
        "finding.*",
        transform("values", _cast_lead_fields).alias("leads"),
    )


def get_file_validation_results(parsed_files: DataFrame) -> DataFrame:
    """Return each parsed file's validation result and the position of any failing record."""
    return parsed_files.select(
        "file_id", "file_name", "records", "verdict", "first_bad_record"
    )


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the results for files that failed validation."""
    return get_file_validation_results(parsed_files).filter(col("verdict") != "ok")


def get_accepted_leads(parsed_files: DataFrame) -> DataFrame:
    """Return every record from the valid files, with its file ID and 1-based record number."""
    accepted = parsed_files.filter(col("verdict") == "ok")
    records = accepted.select("file_id", "uploaded_at", posexplode_outer("leads"))
    record_number = (col("pos") + 1).cast("long").alias("record_number")
    return records.select("file_id", "uploaded_at", record_number, "col.*")


def resolve_current_leads(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert uploaded leads into stored leads, returning one row per non-empty domain.

    Use the latest uploaded record, falling back to the first stored row in ascending order.
    ``action`` is ``inserted``, ``replaced`` or ``kept``.
    """
    value_cols = LEADS.names[1:]
    non_empty = col("domain") != ""
    newest_first = [desc("uploaded_at"), desc("file_id"), desc("record_number")]
    new = first_per_key(uploaded.filter(non_empty), ["domain"], newest_first)
    old = first_per_key(
        stored.filter(non_empty), ["domain"], [asc_nulls_last(c) for c in value_cols]
    )
    joined = new.select("domain", struct(*value_cols).alias("new")).join(
        old.select("domain", struct(*value_cols).alias("old")), "domain", "full"
    )
    action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = joined.withColumn("lead", coalesce("new", "old"))
    return merged.select("domain", "lead.*", action.alias("action"))


def find_stale_domains(
    leads: DataFrame,
    reviews: DataFrame,
    as_of: datetime,
    max_age: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Return lead domains that have no reviews or were last scraped more than ``max_age`` ago."""
    scraped = reviews.groupBy("domain").agg(F.max("scraped_at").alias("last_scraped"))
    domains = leads.select("domain").distinct().join(scraped, "domain", "left")
    last_scraped = col("last_scraped")
    return domains.filter(last_scraped.isNull() | (last_scraped < as_of - max_age))


def compute_lead_coverage(leads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize lead and review coverage for every domain in either table."""
    lead_stats = leads.groupBy("domain").agg(
        count("*").alias("lead_rows"),
        count_distinct("company_name").alias("company_names"),
    )
    review_stats = (
        reviews.filter(has_domain())
        .groupBy("domain")
        .agg(
            count("*").alias("review_rows"),
            F.min("scraped_at").alias("first_scraped"),
            F.max("scraped_at").alias("last_scraped"),
        )
    )
    coverage = (
        when(col("review_rows") == 0, "lead_only")
        .when(col("lead_rows") == 0, "reviews_only")
        .otherwise("both")
    )
    joined = lead_stats.join(review_stats, "domain", "full").fillna(0)
    return joined.select("domain", coverage.alias("coverage"), *joined.columns[1:])


def _place(header: Column, name: str) -> Column:
    """Return a column's 0-based index in the header, using the last occurrence if duplicated."""
    return size(header) - nullifzero(array_position(reverse(header), name)).cast("int")


def _strip_fields(record: Column) -> Column:
    indices = col("places")
    return struct(
        *[strip(get(record, indices[i])).alias(c) for i, c in enumerate(LEADS.names)]
    )


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def _has_invalid_number(values: Column) -> Column:
    numbers = array(*[values[name] for name in _NUMBER_COLUMNS])
    return exists(numbers, lambda text: (text != "") & _parse_integer(text).isNull())


def _cast_lead_fields(values: Column) -> Column:
    for name in _NUMBER_COLUMNS:
        values = values.withField(name, _parse_integer(values[name]))
    return values


def _find_first_position(items: Column, predicate) -> Column:
    """Return the 1-based position of the first item matching the predicate, or 0 if none does."""
    return array_position(transform(items, predicate), True)


def _build_validation_result(status: str, record: Column | None = None) -> Column:
    first_bad_record = lit(record).cast("long").alias("first_bad_record")
    return struct(lit(status).alias("verdict"), first_bad_record)
