"""DuckDB reference SQL for the dashboard queries."""

from starsift.queries.common_sql import AVERAGE_RATING, percent

_RATING_BAND_EXPR = "CASE WHEN avg_rating >= 4 THEN 'high' WHEN avg_rating >= 3 THEN 'medium' ELSE 'low' END"
_REVIEW_LIST_COLUMNS = """domain, reviewer_name, star_rating, date_published, title, text, sentiment, category,
    pain_point, insight, company_replied, language"""
_IS_SHOWN = "sentiment IN ('positive', 'neutral', 'negative') AND star_rating >= 1"

MERCHANT_OVERVIEW = f"""
SELECT domain, company_name, count(*) AS total_reviews, {AVERAGE_RATING} AS avg_rating,
    {percent("count(*) FILTER (sentiment = 'positive')")} AS positive_ratio,
    {percent("count(*) FILTER (sentiment = 'negative')")} AS negative_ratio,
    {percent("count(*) FILTER (sentiment = 'neutral')")} AS neutral_ratio,
    count(*) FILTER (company_replied) AS total_replies,
    {percent("total_replies")} AS reply_ratio,
    {_RATING_BAND_EXPR} AS rating_band
FROM reviews LEFT JOIN (SELECT DISTINCT domain, company_name FROM leads) USING (domain)
WHERE domain IS NOT NULL
GROUP BY domain, company_name
"""

RATING_BAND = (
    f"SELECT DISTINCT domain, avg_rating, rating_band FROM ({MERCHANT_OVERVIEW})"
)

SENTIMENT_LONG = f"""
SELECT domain, unnest(['Positive', 'Neutral', 'Negative']) AS sentiment,
    unnest([positive_ratio, neutral_ratio, negative_ratio]) AS percentage
FROM (SELECT DISTINCT * EXCLUDE (company_name) FROM ({MERCHANT_OVERVIEW}))
"""

CATEGORY_BREAKDOWN = f"""
SELECT domain, category, count(*) AS count,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY domain)")} AS ratio
FROM reviews WHERE domain IS NOT NULL AND category IS NOT NULL
GROUP BY domain, category
"""

RECENT_PAIN_POINTS = """
SELECT domain,
    row_number() OVER (
        PARTITION BY domain
        ORDER BY date_published DESC NULLS LAST, reviewer_name NULLS FIRST, pain_point,
            insight NULLS FIRST, star_rating NULLS FIRST
    )::INTEGER AS position,
    pain_point, insight, star_rating, date_published, reviewer_name
FROM reviews WHERE domain IS NOT NULL AND sentiment = 'negative' AND pain_point IS NOT NULL
QUALIFY position <= 10
"""

REVIEW_DRILLDOWN = f"""
SELECT {_REVIEW_LIST_COLUMNS},
    count(*) FILTER ({_IS_SHOWN}) OVER (PARTITION BY domain) AS shown,
    count(*) OVER (PARTITION BY domain) AS total
FROM reviews WHERE domain IS NOT NULL AND date_published IS NOT NULL
QUALIFY {_IS_SHOWN}
"""

MERCHANT_REVIEW_LOOKUP = f"""
SELECT {_REVIEW_LIST_COLUMNS} FROM reviews
WHERE date_published IS NOT NULL AND sentiment IN ('negative', 'neutral')
    AND star_rating >= 2 AND company_replied
    AND domain = (
        SELECT domain FROM reviews WHERE domain IS NOT NULL
        GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 1
    )
"""

DASHBOARD_REFRESH = f"""
WITH tiles AS (
    SELECT domain, min(company_name) AS company_name, total_reviews, avg_rating, reply_ratio,
        negative_ratio
    FROM ({MERCHANT_OVERVIEW}) GROUP BY ALL
), categories AS (
    SELECT domain, first(category ORDER BY count DESC, category) AS top_category
    FROM ({CATEGORY_BREAKDOWN}) GROUP BY domain
), lists AS (
    SELECT domain,
        least(10, count(pain_point) FILTER (sentiment = 'negative')) AS pain_points_shown,
        count(date_published) AS reviews_listed,
        count(date_published) FILTER ({_IS_SHOWN}) AS reviews_shown
    FROM reviews GROUP BY domain
)
FROM tiles LEFT JOIN categories USING (domain) JOIN lists USING (domain)
"""

MERCHANT_CALL_SHEET = f"""
WITH busiest AS (
    FROM ({DASHBOARD_REFRESH}) ORDER BY total_reviews DESC, domain LIMIT 1
), sheet AS (
    SELECT domain, 'tile' AS section,
        unnest(['avg_rating', 'total_reviews', 'reply_ratio', 'negative_ratio']) AS label,
        unnest([avg_rating, total_reviews, reply_ratio, negative_ratio]) AS value
    FROM busiest
    UNION ALL
    SELECT domain, 'count', unnest(['shown', 'total']),
        unnest([(SELECT count(*) FROM ({MERCHANT_REVIEW_LOOKUP})), reviews_listed])
    FROM busiest
    UNION ALL SELECT domain, 'sentiment', sentiment, percentage FROM ({SENTIMENT_LONG})
    UNION ALL SELECT domain, 'category', category, count FROM ({CATEGORY_BREAKDOWN})
    UNION ALL BY NAME SELECT 'review' AS section, * FROM ({MERCHANT_REVIEW_LOOKUP})
    UNION ALL BY NAME
    SELECT 'pain_point' AS section, position AS value, * EXCLUDE (position)
    FROM ({RECENT_PAIN_POINTS})
)
FROM sheet SEMI JOIN busiest USING (domain)
"""
