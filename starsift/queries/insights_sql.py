"""DuckDB reference SQL for the exact (non-approximate) insight queries."""

from starsift.queries.common_sql import (
    AS_OF,
    IN_TREND_PERIOD,
    days_ago,
    normalize_text,
    utc_day,
)

NORMALIZED_PAIN_POINTS = f"""
FROM (
    SELECT * REPLACE (rtrim({normalize_text("pain_point")}, ' .') AS pain_point)
    FROM reviews WHERE sentiment = 'negative'
) WHERE pain_point <> ''
"""

TOP_PAIN_POINTS = f"""
SELECT domain,
    row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, pain_point)::INTEGER AS position,
    pain_point, count(*) AS mentions, max(date_published) AS last_mentioned
FROM ({NORMALIZED_PAIN_POINTS}) WHERE domain IS NOT NULL
GROUP BY domain, pain_point QUALIFY position <= 10
"""

RISING_COMPLAINTS = f"""
WITH labelled AS (
    SELECT *, date_published >= {days_ago(90)} AS is_recent FROM reviews
    WHERE sentiment IS NOT NULL AND date_published >= {days_ago(180)} AND date_published < {AS_OF}
), complaints AS (
    SELECT domain, category, count(*) FILTER (is_recent) AS recent_complaints,
        count(*) FILTER (NOT is_recent) AS prior_complaints
    FROM labelled WHERE sentiment = 'negative' AND category IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT domain, count(*) FILTER (is_recent) AS recent_reviews,
        count(*) FILTER (NOT is_recent) AS prior_reviews
    FROM labelled GROUP BY domain HAVING recent_reviews > 0 AND prior_reviews > 0
)
SELECT *, recent_complaints / recent_reviews - prior_complaints / prior_reviews AS share_change
FROM complaints JOIN totals USING (domain) WHERE share_change > 0
"""

COMPLAINT_TERMS = r"""
WITH bad AS (
    FROM reviews WHERE domain IS NOT NULL AND text IS NOT NULL AND star_rating IN (1, 2)
), uses AS (
    SELECT domain, unnest(list_distinct(regexp_extract_all(lower(text), '\pL{3,}'))) AS term
    FROM bad
), counts AS (
    SELECT domain, term, count(*) AS reviews, count(*) OVER (PARTITION BY term) AS merchants
    FROM uses GROUP BY domain, term
), scored AS (
    SELECT *, round(reviews * ln((SELECT count(DISTINCT domain) FROM bad) / merchants), 6) AS score
    FROM counts
)
SELECT domain,
    row_number() OVER (PARTITION BY domain ORDER BY score DESC, term)::INTEGER AS position,
    term, reviews, merchants, score
FROM scored QUALIFY position <= 10
"""

PAIN_POINT_THEMES = r"""
WITH RECURSIVE points AS (
    SELECT domain, pain_point, count(*) AS mentions,
        list_distinct(regexp_extract_all(lower(pain_point), '\pL+')) AS words
    FROM reviews
    WHERE domain IS NOT NULL AND sentiment = 'negative' AND regexp_matches(pain_point, '\pL')
    GROUP BY domain, pain_point
), links AS MATERIALIZED (
    SELECT domain, a.pain_point AS one, b.pain_point AS other
    FROM points a JOIN points b USING (domain)
    WHERE 5 * len(list_intersect(a.words, b.words)) >= 3 * len(list_distinct(a.words || b.words))
), reached AS (
    SELECT domain, pain_point, mentions, pain_point AS one FROM points
    UNION
    SELECT domain, pain_point, mentions, other FROM reached JOIN links USING (domain, one)
)
SELECT r.domain, r.pain_point, r.mentions, first(one ORDER BY p.mentions DESC, one) AS theme,
    sum(p.mentions)::BIGINT AS theme_mentions
FROM reached r JOIN points p ON p.domain = r.domain AND p.pain_point = r.one
GROUP BY ALL
"""

SUPPORT_LEAD_RANKING = f"""
WITH recent AS (
    SELECT *, sentiment = 'negative' AND category = 'customer_support' AS is_complaint
    FROM reviews WHERE date_published >= {days_ago(365)} AND date_published < {AS_OF}
), counts AS (
    SELECT domain, count(*) AS recent_reviews, count(*) FILTER (is_complaint) AS complaints,
        count(*) FILTER (is_complaint AND NOT company_replied) AS unanswered
    FROM recent GROUP BY domain HAVING complaints > 0
)
SELECT *, rank() OVER (ORDER BY unanswered DESC, complaints DESC) AS priority
FROM (SELECT domain, min(company_name) AS company_name FROM leads GROUP BY domain)
JOIN counts USING (domain)
"""

INDUSTRY_BENCHMARK = """
WITH industries AS (
    SELECT domain, min(industry) AS industry FROM leads WHERE industry <> '' GROUP BY domain
), figures AS (
    SELECT domain, count(*) AS reviews, sum(star_rating) / count(*) AS avg_rating,
        count(*) FILTER (company_replied) / count(*) AS reply_rate
    FROM reviews WHERE star_rating BETWEEN 1 AND 5 GROUP BY domain
)
SELECT *, count(*) OVER peers AS peers, median(avg_rating) OVER peers AS industry_rating,
    median(reply_rate) OVER peers AS industry_reply_rate,
    rank() OVER (peers ORDER BY avg_rating DESC) AS rating_rank
FROM industries JOIN figures USING (domain)
WINDOW peers AS (PARTITION BY industry)
"""

SEGMENT_ROLLUP = """
WITH segments AS (
    SELECT domain, coalesce(min(nullif(industry, '')), 'unknown') AS industry,
        coalesce(min(nullif(country, '')), 'unknown') AS country
    FROM leads GROUP BY domain
)
SELECT industry, country, count(DISTINCT s.domain) AS merchants,
    count(DISTINCT r.domain) AS reviewed_merchants, count(r.domain) AS reviews,
    count(*) FILTER (sentiment = 'negative') AS negative_reviews,
    count(*) FILTER (company_replied) AS replies,
    avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS avg_rating
FROM segments s LEFT JOIN reviews r ON r.domain = s.domain
GROUP BY CUBE (industry, country)
"""

TRAILING_RATING = f"""
WITH rated AS (
    SELECT domain, {utc_day("date_published")} AS day, star_rating
    FROM reviews WHERE {IN_TREND_PERIOD} AND star_rating BETWEEN 1 AND 5
)
SELECT d.domain, d.day,
    count(*) FILTER (r.day > d.day - 90) AS reviews_90d,
    avg(star_rating) FILTER (r.day > d.day - 90) AS rating_90d,
    count(*) FILTER (r.day <= d.day - 90) AS reviews_prior,
    avg(star_rating) FILTER (r.day <= d.day - 90) AS rating_prior
FROM (SELECT DISTINCT domain, day FROM rated) d
JOIN rated r ON r.domain = d.domain AND r.day BETWEEN d.day - 179 AND d.day
GROUP BY ALL
"""

REVIEW_BURSTS = f"""
WITH dated AS (
    SELECT *, {utc_day("date_published")} AS day FROM reviews WHERE {IN_TREND_PERIOD}
), daily AS (
    SELECT domain, day, count(*) AS n FROM dated GROUP BY ALL
), unusual AS (
    FROM daily d WHERE n >= 5 AND 28 * n >= 5 * (
        SELECT count(*) FROM dated e
        WHERE e.domain = d.domain AND e.day BETWEEN d.day - 28 AND d.day - 1
    )
), in_runs AS (
    SELECT *, count(*) OVER (PARTITION BY domain, run, category) AS in_category
    FROM dated JOIN (
        SELECT domain, day,
            day - row_number() OVER (PARTITION BY domain ORDER BY day)::INTEGER AS run
        FROM unusual
    ) USING (domain, day)
)
SELECT domain, min(day) AS first_day, max(day) AS last_day, count(*) AS reviews,
    count(*) FILTER (sentiment = 'negative') AS negative_reviews,
    any_value(category ORDER BY in_category DESC, category) AS top_category
FROM in_runs GROUP BY domain, run
"""

_OFFSET_UPDATE = """, merchants_{step} AS MATERIALIZED (
    SELECT domain, sum(excess - coalesce(shift, 0)) / (count(*) + 5) AS shift
    FROM rated LEFT JOIN people_{previous} USING (name) GROUP BY domain
), people_{step} AS MATERIALIZED (
    SELECT name, sum(excess - shift) / (count(*) + 5) AS shift
    FROM rated JOIN merchants_{step} USING (domain) GROUP BY name
)"""

REVIEWER_ADJUSTED_RATING = f"""
WITH rated AS MATERIALIZED (
    SELECT domain, nullif(reviewer_name, '') AS name, star_rating,
        avg(star_rating) OVER () AS mean, star_rating - mean AS excess
    FROM reviews WHERE domain IS NOT NULL AND star_rating BETWEEN 1 AND 5
), people_0 AS (
    SELECT DISTINCT name, 0 AS shift FROM rated
){"".join(_OFFSET_UPDATE.format(step=step, previous=step - 1) for step in range(1, 11))}
SELECT domain, count(*) AS reviews, avg(star_rating) AS raw_rating,
    any_value(mean + shift) AS adjusted_rating
FROM rated JOIN merchants_10 USING (domain) GROUP BY domain
"""
