"""DuckDB reference SQL for the label queries, assuming the offline stub model."""

from starsift.queries.common_sql import (
    IS_PENDING,
    KEY_COLUMNS,
    LABELS,
    normalize_text,
    json_string,
    strip_whitespace,
    utc_day,
    with_labels,
)
from starsift.schemas import CATEGORIES, SENTIMENTS

_SENTIMENT_FROM_RATING = """CASE WHEN star_rating >= 4 THEN 'positive'
    WHEN star_rating <= 2 THEN 'negative' ELSE 'neutral' END"""


def _build_batches_sql(reviews: str) -> str:
    return f"""
SELECT n // 20 + 1 AS batch, (n % 20 + 1)::INTEGER AS position, domain, date_published,
    nullif(reviewer_name, '') AS reviewer_name, nullif(title, '') AS title, text, star_rating,
    nullif(language, '') AS language
FROM (
    SELECT *, row_number() OVER (
        ORDER BY date_published DESC, domain, reviewer_name NULLS FIRST, title NULLS FIRST, text,
            star_rating NULLS FIRST, language NULLS FIRST
    ) - 1 AS n
    FROM {reviews} WHERE {IS_PENDING}
)"""


def _answers(reviews: str) -> str:
    return f"""
SELECT batch, position, {KEY_COLUMNS}, {_SENTIMENT_FROM_RATING} AS sentiment, 'other' AS category,
    CASE WHEN sentiment = 'negative' THEN text END AS pain_point, NULL::VARCHAR AS insight,
    sum(length(text)) OVER (PARTITION BY batch) > 3500 AS is_too_long
FROM ({_build_batches_sql(reviews)})"""


def _build_labelled_reviews_sql(reviews: str) -> str:
    valid_responses_sql = f"(FROM ({_answers(reviews)}) WHERE NOT is_too_long)"
    return with_labels(reviews, valid_responses_sql, "batch, position")


ENRICHMENT_BATCHES = _build_batches_sql("reviews")

PENDING_ENRICHMENT = f"SELECT * EXCLUDE (batch, position) FROM ({ENRICHMENT_BATCHES})"

BATCH_PROMPTS = f"""
SELECT batch, count(*)::INTEGER AS review_count,
    'Analyze these ' || count(*) || ' reviews:' || string_agg(concat_ws(chr(10), '', '',
        'Review ' || position || ':',
        'Domain: ' || domain,
        'Star rating: ' || coalesce(star_rating::VARCHAR, 'unknown') || '/5',
        'Language: ' || coalesce(language, 'unknown'),
        'Title: ' || coalesce(title, '(no title)'),
        'Text: ' || text
    ), '' ORDER BY position) AS prompt
FROM ({ENRICHMENT_BATCHES}) GROUP BY batch
"""

OFFLINE_MODEL_RESPONSES = f"""
SELECT * EXCLUDE (is_too_long), 'ok' AS outcome FROM ({_answers("reviews")})
"""

FAILED_BATCHES = f"SELECT DISTINCT batch FROM ({_answers('reviews')}) WHERE is_too_long"

REVIEW_ENRICHMENT = _build_labelled_reviews_sql("reviews")

REVIEW_ENRICHMENT_RESTART = (
    f"WITH once AS ({REVIEW_ENRICHMENT}) {_build_labelled_reviews_sql('once')}"
)

ENRICHMENT_SPLIT_RETRY = f"""
WITH RECURSIVE calls AS (
    SELECT batch, 1 AS round, 1 AS first_position, count(*)::INTEGER AS last_position,
        list(length(text) ORDER BY position) AS lengths
    FROM ({ENRICHMENT_BATCHES}) GROUP BY batch
    UNION ALL
    SELECT batch, round + 1,
        unnest([first_position, (first_position + last_position) // 2 + 1]),
        unnest([(first_position + last_position) // 2, last_position]), lengths
    FROM calls
    WHERE last_position > first_position AND list_sum(lengths[first_position:last_position]) > 3500
)
SELECT * EXCLUDE (lengths), list_sum(lengths[first_position:last_position]) <= 3500 AS succeeded
FROM calls
"""

_CLASSIFIED_CALLS = f"""
WITH bodies AS (
    SELECT DISTINCT *, len(sent_reviews) AS sent,
        {strip_whitespace("regexp_replace(response_text, '```(json)?', '', 'g')")} AS body
    FROM model_calls
), classified AS (
    SELECT *,
        CASE WHEN coalesce(body, '') = '' THEN 'no_response'
            WHEN NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(body) < sent THEN 'too_short'
            WHEN NOT list_has_all(['OBJECT'], json_type(body, '$[*]')[1:sent]) THEN 'bad_element'
            ELSE 'ok' END AS outcome
    FROM bodies
)"""

RESPONSE_PARSE_ALIGN = f"""{_CLASSIFIED_CALLS}
SELECT call_id, position, review.*, {", ".join(f"{json_string('j', c)} AS {c}" for c in LABELS)}
FROM (
    SELECT call_id, generate_subscripts(sent_reviews, 1)::INTEGER AS position,
        unnest(sent_reviews) AS review, unnest(json_extract(body, '$[*]')[1:sent]) AS j
    FROM classified WHERE outcome = 'ok'
)
"""

ENRICHMENT_REPLAY = with_labels(
    "reviews",
    f"(FROM ({RESPONSE_PARSE_ALIGN}) JOIN model_calls USING (call_id))",
    "called_at, call_id, position",
)

MODEL_CALL_OUTCOMES = f"""{_CLASSIFIED_CALLS}
SELECT {utc_day("called_at")} AS day, outcome, count(*) AS calls, sum(sent)::BIGINT AS reviews_sent
FROM classified GROUP BY ALL
"""

ENRICHMENT_BACKLOG = f"""
SELECT domain, count(sentiment) AS labelled, count(*) FILTER (waits) AS pending,
    count(*) - labelled - pending AS ineligible,
    count(*) FILTER (waits AND language = 'en') AS pending_english,
    count(*) FILTER (waits AND coalesce(reviewer_name, '') = '') AS pending_nameless,
    coalesce(sum(length(text)) FILTER (waits), 0)::BIGINT AS pending_characters,
    min(scraped_at) FILTER (waits) AS oldest_pending
FROM (SELECT *, {IS_PENDING} AS waits FROM reviews) GROUP BY domain
"""

LABEL_RULE_AUDIT = f"""
SELECT rule, value, count(*) AS reviews, count(DISTINCT domain) AS domains
FROM (
    SELECT 'unknown_sentiment' AS rule, sentiment AS value, domain FROM reviews
    WHERE sentiment NOT IN {SENTIMENTS}
    UNION ALL SELECT 'unknown_category', category, domain FROM reviews
    WHERE category NOT IN {CATEGORIES}
    UNION ALL SELECT 'missing_category', sentiment, domain FROM reviews
    WHERE sentiment IS NOT NULL AND category IS NULL
    UNION ALL SELECT 'missing_sentiment', sentiment, domain FROM reviews
    WHERE sentiment IS NULL AND coalesce(category, pain_point, insight) IS NOT NULL
    UNION ALL SELECT 'missing_pain_point', sentiment, domain FROM reviews
    WHERE sentiment = 'negative' AND coalesce({strip_whitespace("pain_point")}, '') = ''
    UNION ALL SELECT 'unexpected_pain_point', sentiment, domain FROM reviews
    WHERE sentiment IN ('positive', 'neutral') AND pain_point IS NOT NULL
) GROUP BY ALL
"""

LABEL_CONSISTENCY = f"""
SELECT field, stored_value, staged_value, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY field, stored_value) AS share
FROM (
    SELECT unnest(['sentiment', 'category']) AS field,
        unnest([r.sentiment, r.category]) AS stored_value,
        unnest([l.sentiment, l.category]) AS staged_value
    FROM reviews r JOIN staged_labels l USING ({KEY_COLUMNS}) WHERE r.sentiment IS NOT NULL
) GROUP BY field, stored_value, staged_value
"""

SENTIMENT_RATING_AGREEMENT = f"""
SELECT coalesce(nullif(language, ''), 'unknown') AS language, star_rating,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = {_SENTIMENT_FROM_RATING}) / count(*) AS agreement
FROM reviews WHERE star_rating BETWEEN 1 AND 5 AND sentiment IN {SENTIMENTS}
GROUP BY 1, 2
"""

LABEL_REPAIR = f"""
WITH judged AS (
    SELECT reviews AS stored, replace({normalize_text("sentiment")}, ' ', '_') AS tidy_sentiment,
        replace({normalize_text("category")}, ' ', '_') AS tidy_category,
        CASE WHEN tidy_sentiment = 'negative' AND {strip_whitespace("pain_point")} <> ''
            THEN pain_point END AS tidy_pain_point,
        CASE WHEN {strip_whitespace("insight")} <> '' THEN insight END AS tidy_insight,
        CASE WHEN sentiment IS NULL THEN 'kept'
            WHEN (tidy_sentiment IN {SENTIMENTS} AND tidy_category IN {CATEGORIES}
                AND (tidy_sentiment <> 'negative' OR tidy_pain_point IS NOT NULL)) IS NOT TRUE
                THEN 'cleared'
            WHEN {" OR ".join(f"{name} IS DISTINCT FROM tidy_{name}" for name in LABELS)}
                THEN 'mended'
            ELSE 'kept' END AS action
    FROM reviews
)
SELECT stored.*, action FROM judged WHERE action = 'kept'
UNION ALL BY NAME
SELECT stored.* EXCLUDE ({", ".join(LABELS)}), action,
    {", ".join(f"CASE WHEN action = 'mended' THEN tidy_{name} END AS {name}" for name in LABELS)}
FROM judged WHERE action <> 'kept'
"""
