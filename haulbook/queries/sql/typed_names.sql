-- Every distinct name in the tables, folded to ASCII where possible, with its two kinds of key.
-- uses: parse_tickets, merge_driver_edits
WITH names AS (
    SELECT unnest([driver_name, company_name]) AS name FROM drivers
    UNION SELECT unnest([driver_name, company_name]) FROM merge_driver_edits
    UNION SELECT unnest([driver_name, company_name]) FROM raw_tickets
    UNION SELECT unnest([driver_name, company_name]) FROM parse_tickets
    UNION SELECT unnest([raw_driver_name, raw_company_name]) FROM loads
)
SELECT name,
       list_reduce(
           ['øo', 'łl', 'đd', 'ßss', 'æae', 'œoe', 'ØO', 'ŁL', 'ĐD', 'ẞSS', 'ÆAE', 'ŒOE'],
           lambda text, rule: replace(text, rule[1], rule[2:]),
           strip_accents(name)
       ) AS folded,
       regexp_replace(folded, '[^A-Za-z0-9]', '', 'g') AS typed_key,
       regexp_replace(name, '[^A-Za-z0-9]', '', 'g') AS registry_key
FROM names
