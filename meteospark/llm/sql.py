"""Brute-force DuckDB reference implementations of some of the ``queries``, run on the same tables."""

CONTAMINATED_DOCUMENTS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
),
words AS (SELECT is_item, id, regexp_extract_all(lower(text), '[^[:space:][:punct:]]+') AS words FROM texts),
places AS (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place FROM words WHERE len(words) > 0),
shingles AS (SELECT DISTINCT is_item, id, array_to_string(words[place:place + 4], ' ') AS shingle FROM places),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, size AS item_shingles,
       count(*) / size AS containment
FROM shingles AS docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.id, items.id, size
HAVING 5 * count(*) >= 4 * size
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT queries.vec_id AS query_id, others.vec_id, list_dot_product(queries.vector, others.vector)::BIGINT AS score
    FROM vectors AS queries JOIN vectors AS others ON queries.vec_id != others.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
words AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
places AS (SELECT *, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS place FROM words WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle FROM places),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other_id) AS component_id
FROM reached
GROUP BY doc_id
"""
