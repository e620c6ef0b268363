"""DuckDB SQL reference implementations of selected reports, intended for small tables."""

EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM shingles a
    JOIN shingles b USING (shingle)
    JOIN sizes size_a ON size_a.doc_id = a.doc_id
    JOIN sizes size_b ON size_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, size_a.n_shingles, size_b.n_shingles
    HAVING 100 * count(*) >= 80 * (size_a.n_shingles + size_b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
