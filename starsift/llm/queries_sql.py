"""DuckDB SQL reference implementations of selected corpus queries.

They compare full strings and all pairs, so use them only to validate results on small tables.
"""


def _words(pattern: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lowercased}, ''), '{pattern}')"


_LETTERS_AND_DIGITS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ALL_BUT_SPACE = _words(r"[^\x20\x09-\x0D]+")

# Transitive closure of ``links``: pairs each ``numbered`` row with itself and all reachable rows.
_REACHED = """
reached(node, other) AS (
    SELECT node, node FROM numbered
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON reached.other = links.node
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
),
usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.node <> b.node
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
),{_REACHED},
classes AS (
    SELECT reached.node, min(vec_id) AS component_id
    FROM reached JOIN numbered ON reached.other = numbered.node
    GROUP BY ALL
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.node = numbered.node) AS n_links,
       component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN classes USING (node)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, {_ALL_BUT_SPACE} AS words FROM documents
),
placed AS (
    SELECT node, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.node, b.node AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.node, other
    FROM shared JOIN sizes a ON a.node = shared.node JOIN sizes b ON b.node = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),{_REACHED},
classes AS (
    SELECT reached.node, min(doc_id) AS component_id
    FROM reached JOIN numbered ON reached.other = numbered.node
    GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM numbered JOIN classes USING (node) LEFT JOIN sizes USING (node)
"""

BENCHMARK_LEAKS = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, {_LETTERS_AND_DIGITS} AS words FROM documents
),
items AS (SELECT item_id::VARCHAR AS item, {_LETTERS_AND_DIGITS} AS words FROM benchmark),
passages AS (
    SELECT DISTINCT item, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items)
    WHERE len(words) > 0
),
placed AS (
    SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered
),
ahead AS (
    SELECT node, place, list(word) OVER ten AS words
    FROM placed
    WINDOW ten AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
runs AS MATERIALIZED (
    SELECT node, place, n, words[1:n] AS passage
    FROM ahead JOIN (SELECT DISTINCT len(passage) AS n FROM passages) ON n <= len(words)
),
hits AS (
    SELECT node, item, unnest(range(place, place + n)) AS hit
    FROM runs JOIN passages USING (passage)
),
totals AS (
    SELECT node,
           count(DISTINCT hit) AS n_hit,
           count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY ALL
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       totals.node IS NOT NULL AS contaminated
FROM numbered LEFT JOIN totals ON numbered.node = totals.node
"""
