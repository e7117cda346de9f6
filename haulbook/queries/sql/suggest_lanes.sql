-- DuckDB counts edits in bytes, so each non-ASCII letter is first given a one-byte stand-in.
WITH rated AS (
    SELECT DISTINCT lower(pick_up) AS pick_up, lower(drop_off) AS drop_off FROM rates
), unrated AS (
    SELECT pick_up, drop_off, count(*) AS loads, sum(tons)::DECIMAL(20, 2) AS tons
    FROM (SELECT lower(pick_up) AS pick_up, lower(drop_off) AS drop_off, tons FROM loads)
    ANTI JOIN rated USING (pick_up, drop_off)
    GROUP BY ALL
), alphabet AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (
        SELECT unnest(regexp_extract_all(pick_up || drop_off, '[^[:ascii:]]')) AS letter
        FROM (FROM rated UNION ALL BY NAME FROM unrated)
    )
), near AS (
    SELECT typed.pick_up, typed.drop_off, rated.pick_up AS suggested_pick_up, rated.drop_off AS suggested_drop_off,
           (levenshtein(translate(typed.pick_up, wide, narrow), translate(rated.pick_up, wide, narrow))
            + levenshtein(translate(typed.drop_off, wide, narrow), translate(rated.drop_off, wide, narrow)))::INTEGER
           AS distance
    FROM unrated typed, rated, alphabet
    WHERE distance <= 2
)
SELECT * FROM unrated LEFT JOIN near USING (pick_up, drop_off)
QUALIFY row_number() OVER (PARTITION BY pick_up, drop_off ORDER BY distance, suggested_pick_up, suggested_drop_off) = 1
