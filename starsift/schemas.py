"""Declared schemas of all tables, the review key and the label vocabularies.

Stored columns are nullable, because the repairs write nulls. Required columns are validated at
ingestion instead.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> list[StructField]:
    """Build nullable fields from the given names and types, preserving their order."""
    return [StructField(name, data_type) for name, data_type in types.items()]


# The natural key of a review. Uniqueness isn't enforced, and every key column is nullable.
REVIEW_KEY = ("domain", "date_published", "reviewer_name")
_KEY_FIELDS = columns(domain=STRING, date_published=TIMESTAMP, reviewer_name=STRING)

# The labels that the language model is prompted to choose from. Its responses aren't validated.
SENTIMENTS = ("positive", "neutral", "negative")
CATEGORIES = (
    "customer_support",
    "pricing",
    "ease_of_use",
    "integrations",
    "reliability",
    "onboarding",
    "features",
    "billing",
    "performance",
    "other",
)

LEADS = StructType(
    columns(
        domain=STRING,
        company_name=STRING,
        industry=STRING,
        country=STRING,
        employee_count=LONG,
        year_founded=LONG,
    )
)

UNLABELLED_REVIEWS = StructType(
    columns(
        domain=STRING,
        title=STRING,
        text=STRING,
        star_rating=LONG,
        date_published=TIMESTAMP,
        reviewer_name=STRING,
        company_replied=BOOLEAN,
        language=STRING,
        has_text=BOOLEAN,
        scraped_at=TIMESTAMP,
    )
)
REQUIRED_REVIEW_COLUMNS = (
    "domain",
    "star_rating",
    "date_published",
    "company_replied",
    "has_text",
    "scraped_at",
)
LABELS = StructType(
    columns(sentiment=STRING, category=STRING, pain_point=STRING, insight=STRING)
)
REVIEWS = StructType(UNLABELLED_REVIEWS.fields + LABELS.fields)

LEAD_FILES = StructType(
    columns(file_id=LONG, file_name=STRING, uploaded_at=TIMESTAMP, csv_text=STRING)
)
RAW_PAGES = StructType(
    columns(
        fetch_id=LONG,
        domain=STRING,
        page=INT,
        fetched_at=TIMESTAMP,
        status=INT,
        html=STRING,
    )
)
STAGING_LINES = StructType(columns(line_id=LONG, load_id=LONG, json_text=STRING))
STAGING = StructType(columns(line_id=LONG, load_id=LONG) + UNLABELLED_REVIEWS.fields)
STAGED_REVIEWS = StructType(
    columns(stage_id=LONG, load_id=LONG) + UNLABELLED_REVIEWS.fields
)
STAGED_LABELS = StructType(
    columns(label_id=LONG, staged_at=TIMESTAMP) + _KEY_FIELDS + LABELS.fields
)
MODEL_CALLS = StructType(
    columns(
        call_id=LONG,
        called_at=TIMESTAMP,
        sent_reviews=ArrayType(StructType(_KEY_FIELDS)),
        response_text=STRING,
    )
)

INPUT_TABLES = {
    "leads": LEADS,
    "lead_files": LEAD_FILES,
    "reviews": REVIEWS,
    "raw_pages": RAW_PAGES,
    "staging_lines": STAGING_LINES,
    "staged_reviews": STAGED_REVIEWS,
    "staged_labels": STAGED_LABELS,
    "model_calls": MODEL_CALLS,
}
