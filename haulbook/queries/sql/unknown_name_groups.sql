-- uses: typed_names
WITH RECURSIVE spellings AS (
    SELECT lower(typed_key) AS name_key, count(*) AS loads
    FROM loads JOIN typed_names ON name = raw_driver_name
    WHERE driver_name = 'Unknown' AND typed_key != ''
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one.name_key AS origin, other.name_key AS target
    FROM spellings one JOIN spellings other ON abs(length(one.name_key) - length(other.name_key)) <= 1
    WHERE levenshtein(one.name_key, other.name_key) = 1
), reach(name_key, reached) AS (
    SELECT name_key, name_key FROM spellings
    UNION
    SELECT name_key, target FROM reach JOIN links ON origin = reached
)
SELECT own.name_key, own.loads, first(reached ORDER BY member.loads DESC, reached) AS group_key,
       count(*) AS group_spellings, sum(member.loads)::BIGINT AS group_loads
FROM reach JOIN spellings own USING (name_key) JOIN spellings member ON member.name_key = reached
GROUP BY ALL
