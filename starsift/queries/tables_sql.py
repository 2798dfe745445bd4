"""DuckDB SQL equivalents of the table and merge queries."""

from starsift.queries.common_sql import (
    IN_TREND_PERIOD,
    KEY_COLUMNS,
    LABELS,
    parse_iso_timestamp,
    json_integer,
    json_string,
    utc_day,
    with_labels,
)
from starsift.queries.quality_sql import MONTHLY_MEASURES

WAREHOUSE_SETUP = f"""
SELECT 'reviews' AS table_name, {utc_day("date_published")} AS day, count(*) AS row_count,
    count(DISTINCT domain) AS domains
FROM reviews GROUP BY ALL
UNION ALL
SELECT 'leads', NULL, count(*), count(DISTINCT domain) FROM leads
"""

PARTITIONED_TABLE_WRITE = f"""
SELECT *, coalesce(strftime({utc_day("date_published")}, '%Y-%m-01'), 'undated') AS part
FROM reviews
"""

STAGED_LOAD = f"""
WITH documents AS (
    SELECT line_id, load_id, CASE WHEN json_valid(json_text) THEN json_text END AS j
    FROM staging_lines
), typed AS (
    SELECT line_id, load_id, {json_string("j", "domain")} AS domain,
        {json_string("j", "title")} AS title, {json_string("j", "text")} AS text,
        {json_integer("j", "star_rating")} AS star_rating,
        {parse_iso_timestamp("(j ->> 'date_published')")} AS date_published,
        {json_string("j", "reviewer_name")} AS reviewer_name,
        (j ->> 'company_replied') = 'true' AS company_replied,
        {json_string("j", "language")} AS language,
        (j ->> 'has_text') = 'true' AS has_text,
        {parse_iso_timestamp("(j ->> 'scraped_at')")} AS scraped_at,
        domain IS NOT NULL AND star_rating IS NOT NULL
            AND date_published IS NOT NULL AND (j ->> 'date_published') LIKE '%T%'
            AND scraped_at IS NOT NULL AND (j ->> 'scraped_at') LIKE '%T%'
            AND json_type(j, ['company_replied', 'has_text']) = ['BOOLEAN', 'BOOLEAN']
            AND list_has_all(
                ['VARCHAR', 'NULL'], json_type(j, ['title', 'text', 'reviewer_name', 'language'])
            )
            AND list_has_all([
                'domain', 'title', 'text', 'star_rating', 'date_published', 'reviewer_name',
                'company_replied', 'language', 'has_text', 'scraped_at'
            ], json_keys(j)) AS is_valid
    FROM documents
)
SELECT * EXCLUDE (is_valid) FROM typed
QUALIFY bool_and(is_valid IS TRUE) OVER (PARTITION BY load_id)
"""

STAGED_LOAD_MERGE = f"""
FROM reviews UNION ALL BY NAME
SELECT * EXCLUDE (line_id, load_id) FROM ({STAGED_LOAD}) ANTI JOIN reviews USING ({KEY_COLUMNS})
QUALIFY reviewer_name IS NULL OR row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY line_id) = 1
"""

NEW_STAGED_REVIEWS = f"""
SELECT * EXCLUDE (load_id) FROM staged_reviews ANTI JOIN reviews USING ({KEY_COLUMNS})
QUALIFY reviewer_name IS NULL OR row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY stage_id) = 1
"""

MERGE_NEW_REVIEWS = f"""
FROM reviews UNION ALL BY NAME SELECT * EXCLUDE (stage_id) FROM ({NEW_STAGED_REVIEWS})
"""

DEDUPE_BY_KEY = f"""
FROM staged_labels WHERE label_id IN (SELECT min(label_id) FROM staged_labels GROUP BY {KEY_COLUMNS})
"""

MERGE_ENRICHMENT = with_labels("reviews", "staged_labels", "label_id")

_KEY_JOIN_CONDITION = """r.domain = s.domain AND r.date_published = s.date_published
    AND r.reviewer_name IS NOT DISTINCT FROM s.reviewer_name"""
_PRESERVED_LABELS = ", ".join(
    f"CASE WHEN NOT is_edited THEN r.{name} END AS {name}" for name in LABELS
)

REVIEW_UPSERT = f"""
WITH latest AS (
    SELECT * EXCLUDE (stage_id, load_id) FROM staged_reviews
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY scraped_at DESC, stage_id DESC) = 1
), pairs AS (
    SELECT r, s,
        r.title IS DISTINCT FROM s.title OR r.text IS DISTINCT FROM s.text
            OR r.star_rating IS DISTINCT FROM s.star_rating AS is_edited,
        (s.scraped_at > r.scraped_at AND (is_edited OR r.company_replied <> s.company_replied))
            IS TRUE AS is_updated
    FROM reviews r LEFT JOIN latest s ON {_KEY_JOIN_CONDITION}
)
SELECT r.*, 'kept' AS action FROM pairs WHERE NOT is_updated
UNION ALL BY NAME
SELECT s.*, {_PRESERVED_LABELS}, 'updated' AS action FROM pairs WHERE is_updated
UNION ALL BY NAME
SELECT s.*, 'inserted' AS action FROM latest s ANTI JOIN reviews r ON {_KEY_JOIN_CONDITION}
"""

REVIEWS_DEDUPLICATE = f"""
FROM reviews
QUALIFY domain IS NULL OR date_published IS NULL OR row_number() OVER (
    PARTITION BY {KEY_COLUMNS}
    ORDER BY sentiment IS NULL, scraped_at, title NULLS FIRST, text NULLS FIRST,
        star_rating NULLS FIRST, company_replied, language NULLS FIRST, has_text, sentiment,
        category NULLS FIRST, pain_point NULLS FIRST, insight NULLS FIRST
) = 1
"""

MONTHLY_TREND_INCREMENTAL = f"""
SELECT {MONTHLY_MEASURES}, count(stage_id) AS added_reviews
FROM (FROM reviews UNION ALL BY NAME ({NEW_STAGED_REVIEWS}))
WHERE {IN_TREND_PERIOD} GROUP BY 1, 2
"""
