-- The set of trigrams of every name that has a word.
-- uses: typed_names
WITH padded AS (
    SELECT name, '  ' || lower(unnest(regexp_extract_all(folded, '[A-Za-z0-9]+'))) || ' ' AS word FROM typed_names
), pieces AS (
    SELECT DISTINCT name, substr(word, unnest(range(1, length(word) - 1)), 3) AS trigram FROM padded
)
SELECT name, trigram, count(*) OVER (PARTITION BY name) AS trigrams FROM pieces
