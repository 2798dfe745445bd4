"""DuckDB SQL equivalents of the data quality queries."""

from starsift.queries.common_sql import (
    AS_OF,
    AVERAGE_RATING,
    HAS_CONTENT,
    IN_TREND_PERIOD,
    YEAR_2010,
    percent,
    utc_day,
)

_CLAMPED_RATING = (
    "CASE WHEN star_rating IS NOT NULL THEN least(5, greatest(1, star_rating)) END"
)
_PLAUSIBLE_DATE = f"CASE WHEN date_published >= {YEAR_2010} THEN date_published END"
_HAS_NO_CONTENT = "coalesce(domain, text, title) IS NULL AND star_rating IS NULL"
_DUPLICATE_CANDIDATE_COUNT = """count(*) - count(
    DISTINCT (coalesce(domain, ''), date_published, coalesce(reviewer_name, ''))
) FILTER (date_published IS NOT NULL)"""

QUALITY_REPORT = f"""
SELECT count(*) AS total_rows,
    count(*) - count(domain) AS null_domains,
    count(*) - count(star_rating) AS null_ratings,
    count(*) FILTER (star_rating <> {_CLAMPED_RATING}) AS out_of_range,
    count(*) FILTER (star_rating < 1) AS rating_b1,
    count(*) FILTER (star_rating > 5) AS rating_a5,
    min(star_rating) AS min_rating, max(star_rating) AS max_rating,
    count(*) - count(date_published) AS null_dates,
    count(*) FILTER (date_published > {AS_OF}) AS future_dates,
    count(*) FILTER (date_published < {YEAR_2010}) AS past_dates,
    min(date_published) AS min_date, max(date_published) AS max_date,
    count(*) - count(coalesce(text, title)) AS empty_rev,
    count(*) FILTER (has_text AND text IS NULL) AS mismatch,
    count(text) FILTER (NOT has_text) AS inv_mismatch,
    {_DUPLICATE_CANDIDATE_COUNT} AS double_candidates
FROM reviews
"""

DUPLICATE_CANDIDATES = """
SELECT coalesce(domain, '') AS domain, date_published,
    coalesce(reviewer_name, '') AS reviewer_name, count(*) AS copies,
    count(DISTINCT (title, text, star_rating, company_replied)) AS versions,
    min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM reviews WHERE date_published IS NOT NULL
GROUP BY 1, 2, 3 HAVING copies > 1
"""

REPAIR_PREVIEW = f"""
WITH checked AS (
    SELECT domain, star_rating < 1 AS raised, star_rating > 5 AS lowered,
        date_published < {YEAR_2010} AS nulled, has_text <> {HAS_CONTENT} AS fixed,
        {_HAS_NO_CONTENT} AND {_PLAUSIBLE_DATE} IS NULL AS deleted
    FROM reviews
)
SELECT domain, count(*) AS total_rows,
    count(*) FILTER (raised) AS ratings_raised, count(*) FILTER (lowered) AS ratings_lowered,
    count(*) FILTER (nulled) AS dates_nulled, count(*) FILTER (fixed) AS flags_fixed,
    count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (raised OR lowered OR nulled OR fixed OR deleted) AS rows_affected
FROM checked GROUP BY domain
"""

CLAMP_RATINGS = f"SELECT * REPLACE ({_CLAMPED_RATING} AS star_rating) FROM reviews"

NULL_IMPLAUSIBLE_DATES = (
    f"SELECT * REPLACE ({_PLAUSIBLE_DATE} AS date_published) FROM reviews"
)

RECONCILE_HAS_TEXT = f"SELECT * REPLACE ({HAS_CONTENT} AS has_text) FROM reviews"

DELETE_EMPTY_REVIEWS = (
    f"FROM reviews WHERE NOT ({_HAS_NO_CONTENT} AND date_published IS NULL)"
)

QUALITY_AUDIT_REPAIR = f"""
FROM (
    SELECT * REPLACE (
        {_CLAMPED_RATING} AS star_rating, {_PLAUSIBLE_DATE} AS date_published, {HAS_CONTENT} AS has_text
    ) FROM reviews
) WHERE NOT ({_HAS_NO_CONTENT} AND date_published IS NULL)
"""

POST_REPAIR_REPORT = f"""
SELECT count(*) AS total_rows, count(*) - count(star_rating) AS null_ratings,
    0::BIGINT AS out_of_range, count(*) - count(date_published) AS null_dates,
    count(*) FILTER (date_published > {AS_OF}) AS future_dates,
    0::BIGINT AS past_dates, 0::BIGINT AS mismatch, {_DUPLICATE_CANDIDATE_COUNT} AS double_candidates
FROM ({QUALITY_AUDIT_REPAIR})
"""

DOMAIN_SUMMARY = f"""
SELECT domain, count(*) AS total_reviews, count(star_rating) AS reviews_with_rating,
    total_reviews - reviews_with_rating AS missing_ratings, {AVERAGE_RATING} AS avg_rating,
    count(text) FILTER (has_text) AS reviews_with_text,
    total_reviews - reviews_with_text AS reviews_without_text,
    count(*) FILTER (company_replied) AS company_replies
FROM reviews WHERE domain IS NOT NULL
GROUP BY domain HAVING reviews_with_rating > 0
"""

RATING_DISTRIBUTION = f"""
SELECT domain, star_rating, count(*) AS count,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY domain)")} AS percentage_per_domain
FROM reviews WHERE domain IS NOT NULL AND star_rating BETWEEN 1 AND 5
GROUP BY domain, star_rating
"""

LANGUAGE_DISTRIBUTION = f"""
SELECT coalesce(language, 'unknown') AS language, count(*) AS count,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage_of_total
FROM reviews WHERE has_text AND text IS NOT NULL
GROUP BY 1
"""

MONTHLY_MEASURES = f"""domain, strftime({utc_day("date_published")}, '%Y-%m') AS month,
    count(*) AS total_reviews, count(star_rating) AS reviews_with_rating,
    {AVERAGE_RATING} AS avg_rating, count(*) - count(star_rating) AS missing_ratings"""

MONTHLY_TREND = (
    f"SELECT {MONTHLY_MEASURES} FROM reviews WHERE {IN_TREND_PERIOD} GROUP BY 1, 2"
)
