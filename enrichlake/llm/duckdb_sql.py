"""DuckDB SQL reference implementations of the corpus queries, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES = f"""
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT DISTINCT vec_id,
        list_filter(range(1, len(embedding) + 1),
            lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS ones
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
), distances AS (
    SELECT queries.vec_id AS query_id, items.vec_id,
        (len(queries.ones) + len(items.ones)
            - 2 * len(list_intersect(queries.ones, items.ones)))::INTEGER AS distance
    FROM codes AS queries JOIN codes AS items ON queries.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
    vec_id, distance
FROM distances
QUALIFY rank <= 10
"""
