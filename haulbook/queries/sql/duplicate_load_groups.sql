-- Only a load with no link to a lower id can name a group, so the search starts from those.
WITH RECURSIVE traits AS (
    SELECT load_id, 'number' AS kind, lower(regexp_replace(ticket_number, '[^A-Za-z0-9]', '', 'g')) AS trait FROM loads
    UNION ALL SELECT load_id, 'image', ticket_image_url FROM loads
), copies AS (
    SELECT load_id, min(load_id) OVER (PARTITION BY kind, trait) AS original FROM traits WHERE trait != ''
    QUALIFY original < load_id
), links AS (
    SELECT load_id AS origin, original AS target FROM copies UNION SELECT original, load_id FROM copies
), reach(root, load_id) AS (
    SELECT original, original FROM copies WHERE original NOT IN (SELECT load_id FROM copies)
    UNION
    SELECT root, target FROM reach JOIN links ON origin = load_id
)
SELECT load_id, group_id, count(*) OVER members AS group_size, ticket_number, tons,
       (sum(tons) FILTER (load_id != group_id) OVER members)::DECIMAL(20, 2) AS extra_tons
FROM (SELECT load_id, min(root) AS group_id FROM reach GROUP BY load_id) JOIN loads USING (load_id)
WINDOW members AS (PARTITION BY group_id)
