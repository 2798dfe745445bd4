"""DuckDB reference SQL for the page parsing and ingestion queries."""

from starsift.queries.common_sql import (
    KEY_COLUMNS,
    parse_iso_timestamp,
    json_integer,
    json_string,
    strip_whitespace,
)
from starsift.queries.leads_sql import STALE_DOMAINS

_PAGE_CTES = f"""
WITH bodies AS (
    SELECT * EXCLUDE (html),
        regexp_extract_all(html, '(?s)<script id="__NEXT_DATA__"[^>]*>(.*?)</script>', 1)[1] AS body
    FROM raw_pages
), documents AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 404 AND json_valid(body) THEN body END AS document
    FROM bodies
), fetches AS (
    SELECT *,
        CASE WHEN status = 404 THEN 'not_found' WHEN body IS NULL THEN 'no_script'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN len(json_keys(document)) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
        CASE WHEN json_type(document, '$.props.pageProps.reviews') = 'ARRAY'
            THEN json_extract(document, '$.props.pageProps.reviews[*]') END AS listed,
        CASE WHEN outcome = 'ok' THEN coalesce(len(listed), 0) END AS review_count
    FROM documents
), raw_records AS (
    SELECT fetch_id, position::INTEGER AS position, domain, page, fetched_at,
        json_type(j) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        {json_integer("j", "rating")} AS rating,
        {json_string("j", "title")} AS title, {json_string("j", "text")} AS text,
        {json_string("j", "dates.publishedDate")} AS published,
        {json_string("j", "consumer.displayName")} AS display_name,
        coalesce(json_type(j, '$.reply') <> 'NULL', false) AS has_reply
    FROM (SELECT *, unnest(listed) AS j, generate_subscripts(listed, 1) AS position FROM fetches)
), records AS (
    SELECT fetch_id, position, domain, page,
        nullif({strip_whitespace("title")}, '') AS title, nullif({strip_whitespace("text")}, '') AS text,
        rating AS star_rating, {parse_iso_timestamp("published")} AS date_published,
        nullif({strip_whitespace("display_name")}, '') AS reviewer_name, has_reply AS company_replied,
        coalesce({strip_whitespace("text")} <> '', false) AS has_text, fetched_at AS scraped_at
    FROM raw_records
), valid AS (
    FROM records WHERE star_rating BETWEEN 1 AND 5 AND date_published IS NOT NULL
), latest AS (
    FROM fetches
    QUALIFY row_number() OVER (
        PARTITION BY domain, page ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
), used AS (
    FROM latest WHERE outcome = 'ok' AND page >= 1
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY page) = page
)"""

PAGE_PAYLOAD_EXTRACT = f"""{_PAGE_CTES}
SELECT fetch_id, domain, page, outcome, CASE WHEN outcome = 'ok' THEN body END AS payload,
    review_count
FROM fetches
"""

PAGE_SEQUENCE_CUTOFF = (
    f"{_PAGE_CTES} SELECT domain, page, fetch_id, review_count FROM used"
)

REVIEWS_EXPLODE = f"{_PAGE_CTES} SELECT * EXCLUDE (fetched_at) FROM raw_records"

CLEAN_TEXT = (
    f"{_PAGE_CTES} SELECT fetch_id, position, title, text, reviewer_name FROM records"
)

PARSE_PUBLISHED_DATE = f"""{_PAGE_CTES}
SELECT fetch_id, position, published, {parse_iso_timestamp("published")} AS date_published FROM raw_records
"""

REVIEW_NORMALIZE = f"{_PAGE_CTES} SELECT * EXCLUDE (page) FROM valid"

INGEST_STATS = f"""{_PAGE_CTES}
SELECT domain, count(page) AS pages_used, count(kept) AS pages_loaded,
    coalesce(sum(kept), 0)::BIGINT AS valid_records,
    coalesce(sum(review_count), 0)::BIGINT - valid_records AS rejected_records
FROM (SELECT DISTINCT domain FROM raw_pages)
LEFT JOIN used USING (domain)
LEFT JOIN (SELECT fetch_id, count(*) AS kept FROM valid GROUP BY fetch_id) USING (fetch_id)
GROUP BY domain
"""

CRAWL_GAPS = f"""{_PAGE_CTES}, stops AS (
    SELECT domain, count(page) + 1 AS next_page
    FROM (SELECT DISTINCT domain FROM raw_pages) LEFT JOIN used USING (domain) GROUP BY domain
)
SELECT s.domain, next_page, coalesce(gap.outcome, 'missing') AS reason,
    count(behind.page) AS stranded_pages,
    coalesce(sum(behind.review_count), 0)::BIGINT AS stranded_records
FROM stops s
LEFT JOIN latest gap ON gap.domain = s.domain AND gap.page = next_page
LEFT JOIN latest behind
    ON behind.domain = s.domain AND behind.page > next_page AND behind.outcome = 'ok'
WHERE reason <> 'not_found' GROUP BY ALL
"""

DELISTED_REVIEWS = f"""{_PAGE_CTES}, walked AS (
    FROM latest WHERE listed IS NOT NULL AND page >= 1
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY page) = page
), complete AS (
    SELECT w.domain FROM walked w JOIN latest l ON l.domain = w.domain AND l.page - 1 = w.page
    WHERE l.status = 404
)
SELECT {KEY_COLUMNS}, count(*) AS copies
FROM reviews r SEMI JOIN complete USING (domain)
WHERE date_published IS NOT NULL AND NOT EXISTS (
    FROM records s SEMI JOIN walked USING (fetch_id)
    WHERE s.domain = r.domain AND s.date_published = r.date_published
        AND s.reviewer_name IS NOT DISTINCT FROM r.reviewer_name
)
GROUP BY ALL
"""

# Rows inserted by an ingestion run, excluding the detected language column.
INGESTED_REVIEWS = f"""{_PAGE_CTES}
SELECT * EXCLUDE (fetch_id, position, page)
FROM valid SEMI JOIN used USING (fetch_id) SEMI JOIN ({STALE_DOMAINS}) USING (domain)
ANTI JOIN reviews USING ({KEY_COLUMNS})
QUALIFY reviewer_name IS NULL OR row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY page, position) = 1
"""

REVIEW_INGEST_RESTART = f"""
SELECT domain, count(*) - count(is_new) AS rows_before, count(is_new) AS rows_added,
    count(is_new) FILTER (reviewer_name IS NULL) AS nameless_added, max(scraped_at) AS last_scraped
FROM (FROM reviews UNION ALL BY NAME SELECT *, true AS is_new FROM ({INGESTED_REVIEWS}))
GROUP BY domain
"""
