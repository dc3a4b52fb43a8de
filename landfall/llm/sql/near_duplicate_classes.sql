WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized AS x JOIN sized AS y USING (shingle)
    GROUP BY a, b, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 75 * (x.n_shingles + y.n_shingles - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
