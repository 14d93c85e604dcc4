"""Brute-force DuckDB SQL implementations of the corpus queries that have fully exact results."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id,
            coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(q.vector, v.vector)]), 0) AS score
        FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score::BIGINT AS score
    FROM scores QUALIFY rank <= 5"""

JACCARD_CLASSES = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS n
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM words QUALIFY n <= greatest(n_words - 4, 0)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b
        FROM (FROM shingles JOIN sizes USING (doc_id)) a
        JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
    reachable(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reachable JOIN links ON a = other_id)
    SELECT doc_id, n_shingles, min(other_id) AS component_id
    FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""
