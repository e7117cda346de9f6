WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM worded
), holdings AS (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM holdings a JOIN holdings b USING (shingle)
    GROUP BY a.row_id, a.doc_id, a.size, b.row_id, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(one, other) AS (
    FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(least_id, doc_id) AS component_id
FROM sets LEFT JOIN (SELECT one AS doc_id, min(other) AS least_id FROM reached GROUP BY one) USING (doc_id)
