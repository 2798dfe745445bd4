"""Review table predicates, shared to keep filtering consistent across jobs."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col

from starsift.functions.text import has_content

MIN_RATING, MAX_RATING = 1, 5
# Publication dates before this are placeholders or parsing errors.
EARLIEST_PLAUSIBLE_DATE = datetime(2010, 1, 1, tzinfo=timezone.utc)
# Start date for time series reports; older reviews are too sparse to show a trend.
TREND_START = datetime(2015, 1, 1, tzinfo=timezone.utc)


def has_domain() -> Column:
    """Check whether the review has a merchant domain."""
    return col("domain").isNotNull()


def has_publication_date() -> Column:
    """Check whether the review has a publication date."""
    return col("date_published").isNotNull()


def has_complete_key() -> Column:
    """Check whether all review key columns are non-null, as required for joins."""
    return has_domain() & has_publication_date() & col("reviewer_name").isNotNull()


def has_valid_rating() -> Column:
    """Check whether the rating is in the valid range. Return null for a null rating."""
    return col("star_rating").between(MIN_RATING, MAX_RATING)


def is_negative() -> Column:
    """Check whether the sentiment is exactly ``negative``. Return null for a null sentiment."""
    return col("sentiment") == "negative"


def has_pain_point() -> Column:
    """Check whether the review is negative and has a pain point."""
    return is_negative() & col("pain_point").isNotNull()


def in_trend_period(as_of: datetime) -> Column:
    """Check for a domain and a publication date from ``TREND_START`` to ``as_of``, inclusive."""
    return has_domain() & col("date_published").between(TREND_START, as_of)


def needs_labels() -> Column:
    """Check whether the review lacks a sentiment and has the text and key needed for labelling."""
    has_text = col("has_text") & has_content("text")
    return col("sentiment").isNull() & has_domain() & has_publication_date() & has_text
