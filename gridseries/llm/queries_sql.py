"""Brute-force DuckDB equivalents of the corpus queries, limited to the columns that can be expressed in SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"

SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD})) AS size FROM documents),
sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""

PAGE_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest_in_hex,
       CASE WHEN page_id = min(page_id) OVER equal THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(min(page_id) OVER equal, page_id) AS refers_to
FROM payloads WINDOW equal AS (PARTITION BY payload)"""

SECRET_PATTERN_COUNTS = r"""
WITH matches AS (
    SELECT doc_id,
           regexp_extract_all(
               body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 2
           ) AS a,
           regexp_extract_all(body, 'AKIA[A-Z0-9]+') AS b, regexp_extract_all(body, '[0-9a-f]+') AS c
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
)
SELECT doc_id, len([x FOR x IN a IF len(x) >= 6]) AS n_assign, len([x FOR x IN b IF len(x) >= 20]) AS n_access,
       len([x FOR x IN c IF len(x) >= 24]) AS n_hex
FROM matches"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(body, {_WORD}) AS words FROM lowered),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * n >= 90 * (l.n_shingles + r.n_shingles - n)
),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

TOP_INNER_PRODUCTS = """
WITH fixed AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM fixed q JOIN fixed c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5"""
