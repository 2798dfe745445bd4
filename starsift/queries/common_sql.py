"""Shared DuckDB SQL fragments. They assume the default reference timestamps."""

AS_OF = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"
YEAR_2010 = "TIMESTAMPTZ '2010-01-01 00:00:00+00'"
YEAR_2015 = "TIMESTAMPTZ '2015-01-01 00:00:00+00'"
IN_TREND_PERIOD = (
    f"domain IS NOT NULL AND date_published BETWEEN {YEAR_2015} AND {AS_OF}"
)

KEY_COLUMNS = "domain, date_published, reviewer_name"
LABELS = ("sentiment", "category", "pain_point", "insight")

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
HAS_CONTENT = f"coalesce(regexp_matches(text, '[^{WHITESPACE_CHARS}]'), false)"
IS_PENDING = f"""(sentiment IS NULL AND has_text AND {HAS_CONTENT}
    AND domain IS NOT NULL AND date_published IS NOT NULL)"""


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Return SQL that lowercases text, collapses whitespace and trims the result."""
    return (
        f"trim(regexp_replace(lower({text}), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    )


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def days_ago(days: int) -> str:
    """Return SQL for the timestamp ``days`` days before ``AS_OF``."""
    return f"({AS_OF} - INTERVAL {24 * days} HOUR)"


def round_quotient(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    scale = 10**decimals
    scaled_quotient = f"(2 * abs({numerator}) * {scale} + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"CAST(sign({numerator}) * ({scaled_quotient}) AS DOUBLE) / {scale}"


def percent(numerator: str, denominator: str = "count(*)") -> str:
    """Return SQL for a percentage rounded to one decimal place."""
    return round_quotient(f"100 * {numerator}", denominator, 1)


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or null for any other type."""
    extracted = f"json_extract_string({document}, '$.{path}')"
    return (
        f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {extracted} END"
    )


def json_integer(document: str, path: str) -> str:
    """Return SQL that extracts the integer at a JSON path, or null for any other type."""
    extracted = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS BIGINT)"
    return f"CASE WHEN json_type({document}, '$.{path}') LIKE '%BIGINT' THEN {extracted} END"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 extended-format date or datetime as a timestamp."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{date_pattern}') THEN {text} || 'T00:00:00Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
    END AS TIMESTAMPTZ)"""


def with_labels(reviews: str, labels: str, order_by: str) -> str:
    """Return SQL for all reviews, applying the first labels per key to those with no sentiment."""
    replacements = ", ".join(
        f"CASE WHEN r.sentiment IS NULL AND l.domain IS NOT NULL THEN l.{name} ELSE r.{name} END "
        f"AS {name}"
        for name in LABELS
    )
    return f"""
SELECT r.* REPLACE ({replacements})
FROM {reviews} r
LEFT JOIN (FROM {labels} QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {order_by}) = 1) l
    ON r.domain = l.domain AND r.date_published = l.date_published
    AND r.reviewer_name = l.reviewer_name
"""


AVERAGE_RATING = round_quotient("sum(star_rating)", "count(star_rating)", 2)
