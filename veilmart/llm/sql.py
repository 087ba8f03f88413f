"""Brute-force reference implementations of selected queries in DuckDB SQL."""


def _build_reachability_cte(ids_query: str) -> str:
    """Build a recursive CTE pairing each id with itself and smaller ids reachable via ``links``."""
    return f"""reached(id, root) AS (
        SELECT id, id FROM ({ids_query}) AS every(id)
        UNION
        SELECT links.b, root FROM reached JOIN links ON links.a = reached.id WHERE root < links.b
    )"""


def _words(pattern: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercased = f"translate(coalesce(text, ''), '{upper}', '{upper.lower()}')"
    return f"regexp_extract_all({lowercased}, '{pattern}')"


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_DELIMITED_WORDS = _words(r"[^\x20\x09-\x0D]+")

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[place:place + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items)
    WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM runs JOIN windows ON run[1] = phrase[1] AND run[:len(phrase)] = phrase
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other USING (label)
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
{_build_reachability_cte("SELECT vec_id FROM embeddings")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
    min(root) AS component_id, id = min(root) AS kept
FROM reached GROUP BY id
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 1, 1 + least(len(words), 1))),
        lambda place: concat_ws(' ', words[place], words[place + 1], words[place + 2])
    )) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_DELIMITED_WORDS} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM members one JOIN members other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
{_build_reachability_cte("SELECT doc_id FROM documents")}
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT id, min(root) AS component_id FROM reached GROUP BY id) ON id = doc_id
"""
