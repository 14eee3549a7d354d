WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start FROM worded WHERE len(words) > 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS of_a ON of_a.doc_id = a
    JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 100 * common >= 85 * (of_a.n_shingles + of_b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
