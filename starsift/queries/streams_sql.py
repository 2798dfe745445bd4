"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from starsift.queries.common_sql import (
    HAS_CONTENT,
    KEY_COLUMNS,
    YEAR_2010,
    utc_day,
    with_labels,
)
from starsift.queries.dashboard_sql import MERCHANT_OVERVIEW, RECENT_PAIN_POINTS
from starsift.queries.ingest_sql import REVIEW_NORMALIZE
from starsift.queries.tables_sql import NEW_STAGED_REVIEWS

STREAM_PAGE_INGEST = f"""
SELECT * EXCLUDE (fetch_id, position), fetch_id FROM ({REVIEW_NORMALIZE})
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY fetch_id, position) = 1
"""

STREAM_REVIEW_MERGE = NEW_STAGED_REVIEWS

STREAM_LABEL_MERGE = with_labels(
    "reviews",
    "staged_labels",
    "sentiment IS NULL, CASE WHEN sentiment IS NULL THEN -label_id ELSE label_id END",
)

STREAM_MERCHANT_OVERVIEW = f"SELECT * EXCLUDE (rating_band) FROM ({MERCHANT_OVERVIEW})"

STREAM_RECENT_PAIN_POINTS = RECENT_PAIN_POINTS

STREAM_QUALITY_MONITOR = f"""
WITH checked AS (
    SELECT {utc_day("scraped_at")} AS day, domain IS NULL AS no_domain,
        star_rating IS NULL AS no_rating, date_published IS NULL AS no_date,
        star_rating NOT BETWEEN 1 AND 5 AS off_scale, date_published > scraped_at AS too_new,
        date_published < {YEAR_2010} AS too_old, has_text <> {HAS_CONTENT} AS wrong_flag
    FROM reviews
)
SELECT day, count(*) AS total_rows, count(*) FILTER (no_domain) AS null_domains,
    count(*) FILTER (no_rating) AS null_ratings, count(*) FILTER (no_date) AS null_dates,
    count(*) FILTER (off_scale) AS out_of_range, count(*) FILTER (too_new) AS future_dates,
    count(*) FILTER (too_old) AS past_dates, count(*) FILTER (wrong_flag) AS mismatch,
    count(*) FILTER (
        no_domain OR no_rating OR no_date OR off_scale OR too_new OR too_old OR wrong_flag
    ) AS faulty_rows
FROM checked GROUP BY day
"""

STREAM_NEGATIVE_ALERTS = f"""
SELECT domain, first_day::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
    (first_day + 7)::TIMESTAMP AT TIME ZONE 'UTC' AS window_end, count(*) AS reviews,
    count(*) FILTER (sentiment = 'negative') AS negative_reviews,
    count(*) FILTER (sentiment = 'negative' AND NOT company_replied) AS unanswered
FROM (
    SELECT *, {utc_day("date_published")} - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day
    FROM reviews WHERE domain IS NOT NULL AND date_published IS NOT NULL
)
GROUP BY domain, first_day HAVING negative_reviews >= 5
"""

STREAM_CRAWL_SESSIONS = """
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY domain ORDER BY fetched_at) AS gap
    FROM raw_pages
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE)
        OVER (PARTITION BY domain ORDER BY fetched_at) AS session
    FROM gaps
)
SELECT domain, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
    max(page) AS highest_page,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 404)) AS failed_fetches,
    count(*) FILTER (status = 404) > 0 AS reached_end
FROM numbered GROUP BY domain, session
"""

STREAM_LABEL_LATENCY = f"""
SELECT DISTINCT label_id, scraped_at, {KEY_COLUMNS}, l.sentiment,
    (epoch_us(staged_at) - epoch_us(scraped_at)) // 1000000 AS latency_seconds
FROM reviews r JOIN staged_labels l USING ({KEY_COLUMNS})
WHERE staged_at BETWEEN scraped_at AND scraped_at + INTERVAL 24 HOUR
"""
