"""DuckDB reference SQL for the lead queries that do not require CSV parsing."""

from starsift.queries.common_sql import days_ago, normalize_text, strip_whitespace

STALE_DOMAINS = f"""
SELECT domain, max(scraped_at) AS last_scraped
FROM (SELECT DISTINCT domain FROM leads) LEFT JOIN reviews USING (domain)
GROUP BY domain HAVING (last_scraped >= {days_ago(7)}) IS NOT TRUE
"""

LEAD_COVERAGE = """
SELECT domain,
    CASE WHEN count(scraped_at) = 0 THEN 'lead_only'
        WHEN count(company_name) = 0 THEN 'reviews_only' ELSE 'both' END AS coverage,
    count(company_name) AS lead_rows, count(DISTINCT company_name) AS company_names,
    count(scraped_at) AS review_rows,
    min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM (FROM leads UNION ALL BY NAME FROM reviews)
WHERE domain IS NOT NULL GROUP BY domain
"""

_NORMALIZED_HOST = rf"rtrim(regexp_replace({strip_whitespace('lower(domain)')}, '^(https?://)?(www\.)?', ''), '/')"

ORPHAN_DOMAINS = f"""
SELECT domain, count(*) AS reviews, (
    SELECT min(domain) FROM leads WHERE {_NORMALIZED_HOST} = host AND host <> ''
) AS lead_domain
FROM (SELECT domain, {_NORMALIZED_HOST} AS host FROM reviews ANTI JOIN leads USING (domain))
WHERE domain IS NOT NULL GROUP BY domain, host
"""

LEAD_ENTITY_RESOLUTION = f"""
WITH RECURSIVE identified AS (
    SELECT DISTINCT domain, {normalize_text("company_name")} AS name, {_NORMALIZED_HOST} AS host FROM leads
), links AS (
    SELECT a.domain AS one, b.domain AS other
    FROM identified a JOIN identified b USING (host) WHERE host <> ''
    UNION
    SELECT a.domain, b.domain FROM identified a JOIN identified b USING (name) WHERE name <> ''
), reached AS (
    SELECT DISTINCT domain, domain AS one FROM leads
    UNION
    SELECT domain, other FROM reached JOIN links USING (one)
)
SELECT domain, min(one) AS account, count(*) AS account_domains,
    coalesce(sum(n), 0)::BIGINT AS account_reviews
FROM reached LEFT JOIN (SELECT domain AS one, count(*) AS n FROM reviews GROUP BY 1) USING (one)
GROUP BY domain
"""
