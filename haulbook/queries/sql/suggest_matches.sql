-- uses: name_trigrams
WITH typed AS (
    SELECT raw_driver_name, count(*) AS loads FROM loads WHERE driver_name = 'Unknown' GROUP BY ALL
), scored AS (
    SELECT raw_driver_name, driver_id, driver_name, loads,
           count(*) / (mine.trigrams + theirs.trigrams - count(*)) AS similarity
    FROM typed
    JOIN name_trigrams mine ON mine.name = raw_driver_name
    JOIN name_trigrams theirs USING (trigram)
    JOIN drivers ON driver_name = theirs.name AND driver_name != 'Unknown'
    GROUP BY raw_driver_name, driver_id, driver_name, loads, mine.trigrams, theirs.trigrams
)
SELECT raw_driver_name,
       row_number() OVER (PARTITION BY raw_driver_name ORDER BY similarity DESC, driver_id)::INTEGER AS suggestion_rank,
       driver_id, driver_name, similarity, loads
FROM scored
WHERE similarity >= 0.5
QUALIFY suggestion_rank <= 3
