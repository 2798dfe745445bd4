"""Parsing fetched pages into cleaned reviews.

Every transformation operates on a single fetch, so the HTML is parsed in its input partition and
is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    from_json,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from starsift.functions.dates import parse_iso_8601
from starsift.functions.evaluation import let, with_column_once
from starsift.functions.json_values import is_json_null, json_scalar, parse_json
from starsift.functions.reviews import MAX_RATING, MIN_RATING
from starsift.functions.text import clean_text
from starsift.schemas import LONG, STRING

NOT_FOUND = 404

# The script element in which the review site embeds a page's data, and the schema of the fields
# we use. Leaf fields are read as variants because their validity depends on their JSON type.
_OPENING_TAG = '<script id="__NEXT_DATA__"[^>]*>'
_CLOSING_TAG = "</script>"
_PAYLOAD_SCHEMA = "struct<props: struct<pageProps: struct<reviews: array<{record}>>>>"
_RECORD_SCHEMA = (
    "struct<rating: variant, title: variant, text: variant, reply: variant, "
    "dates: struct<publishedDate: variant>, consumer: struct<displayName: variant>>"
)


def extract_payloads(raw_pages: DataFrame, count_only: bool = False) -> DataFrame:
    """Replace each fetch's HTML with its embedded JSON payload.

    ``outcome`` is the first applicable value of ``not_found``, ``no_script``, ``malformed``,
    ``empty`` and ``ok``. Only ``ok`` pages have a ``payload`` and a ``review_count``.
    ``listed`` is the page's array of raw records, or null if absent. With ``count_only``, record
    fields are not parsed.
    """
    is_not_found = col("status").eqNullSafe(NOT_FOUND)
    script = when(~is_not_found, _extract_first_script(col("html")))
    pages = with_column_once(raw_pages, "body", script).drop("html")

    body = col("body")
    schema = _PAYLOAD_SCHEMA.format(record="boolean" if count_only else _RECORD_SCHEMA)
    pages = with_column_once(pages, "data", parse_json(body, schema))
    outcome = (
        when(is_not_found, "not_found")
        .when(body.isNull(), "no_script")
        .when(col("data").isNull(), "malformed")
        .when(body.rlike(r"\A\s*\{\s*\}"), "empty")
        .otherwise("ok")
    )
    is_ok = col("outcome") == "ok"
    records = col("data.props.pageProps.reviews")
    return pages.withColumn("outcome", outcome).select(
        "fetch_id",
        "domain",
        "page",
        "fetched_at",
        "outcome",
        when(is_ok, body).alias("payload"),
        when(is_ok, zeroifnull(array_size(records))).cast("long").alias("review_count"),
        records.alias("listed"),
    )


def raw_records(raw_pages: DataFrame) -> DataFrame:
    """Return every record, valid or not, with its original field values."""
    records = _explode_with_position(
        extract_payloads(raw_pages), transform("listed", _read_record)
    )
    return records.select("fetch_id", "position", "domain", "page", "record.*")


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Return the output of ``extract_payloads`` with cleaned ``records`` in place of ``listed``.

    Each record has a ``fault``: ``not_object``, ``rating``, ``date``, or null if it is valid.
    """
    records = transform("listed", lambda raw: let(_read_record(raw), _clean_record))
    return with_column_once(extract_payloads(raw_pages), "records", records).drop(
        "listed"
    )


def extract_valid_reviews(parsed_pages: DataFrame) -> DataFrame:
    """Return one cleaned review per valid record, with its source fetch, page and position."""
    records = _explode_with_position(parsed_pages, col("records"))
    return records.filter(col("record.fault").isNull()).select(
        "fetch_id",
        "page",
        "position",
        "domain",
        "record.title",
        "record.text",
        "record.star_rating",
        "record.date_published",
        "record.reviewer_name",
        "record.company_replied",
        col("record.text").isNotNull().alias("has_text"),
        col("fetched_at").alias("scraped_at"),
    )


def rejected_records(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per invalid record, with the rejection reason and the record's JSON.

    The JSON is extracted from the payload text. Serializing the variant would render ``5.0`` as
    ``5`` and hide the error being reported.
    """
    error_pages = parsed_pages.filter(
        exists("records", lambda record: record.fault.isNotNull())
    )
    as_text = from_json("payload", _PAYLOAD_SCHEMA.format(record="string"))
    as_variant = from_json("payload", _PAYLOAD_SCHEMA.format(record="variant"))
    zipped_records = arrays_zip(
        col("records.fault").alias("fault"),
        as_text.props.pageProps.reviews.alias("text"),
        as_variant.props.pageProps.reviews.alias("value"),
    )
    reason = col("record.fault")
    # Parsed as text, a JSON string would lose its quotes and a JSON null would become SQL NULL.
    scalar_json = coalesce(to_json("record.value"), lit("null"))
    record_json = when(reason == "not_object", scalar_json).otherwise(
        col("record.text")
    )
    return (
        _explode_with_position(error_pages, zipped_records)
        .filter(reason.isNotNull())
        .select(
            "fetch_id",
            "position",
            "domain",
            "page",
            reason.alias("reason"),
            record_json.alias("record_json"),
        )
    )


def _extract_first_script(html: Column) -> Column:
    after_opening_tag = get(split(html, _OPENING_TAG, 2), 1)
    split_at_closing_tag = split(after_opening_tag, _CLOSING_TAG, 2)
    return let(split_at_closing_tag, lambda parts: when(size(parts) == 2, parts[0]))


def _explode_with_position(pages: DataFrame, records: Column) -> DataFrame:
    exploded = pages.select("*", posexplode(records).alias("position", "record"))
    return exploded.withColumn("position", col("position") + 1)


def _read_record(raw: Column) -> Column:
    return struct(
        raw.isNotNull().alias("is_object"),
        json_scalar(raw.rating, LONG).alias("rating"),
        json_scalar(raw.title, STRING).alias("title"),
        json_scalar(raw.text, STRING).alias("text"),
        json_scalar(raw.dates.publishedDate, STRING).alias("published"),
        json_scalar(raw.consumer.displayName, STRING).alias("display_name"),
        (~is_json_null(raw.reply)).alias("has_reply"),
    )


def _clean_record(record: Column) -> Column:
    def build_record(published: Column) -> Column:
        is_valid_rating = record.rating.between(MIN_RATING, MAX_RATING).eqNullSafe(True)
        rejection_reason = (
            when(~record.is_object, "not_object")
            .when(~is_valid_rating, "rating")
            .when(published.isNull(), "date")
        )
        return struct(
            rejection_reason.alias("fault"),
            clean_text(record.title).alias("title"),
            clean_text(record.text).alias("text"),
            record.rating.alias("star_rating"),
            published.alias("date_published"),
            clean_text(record.display_name).alias("reviewer_name"),
            record.has_reply.alias("company_replied"),
        )

    return let(parse_iso_8601(record.published), build_record)
