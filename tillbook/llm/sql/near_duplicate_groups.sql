WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, array_to_string(words[first:first + 3], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS first FROM split WHERE len(words) > 0)
    )
),
links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(one) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
