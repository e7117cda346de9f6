WITH RECURSIVE trips AS (
    SELECT lower(pick_up) AS origin, lower(drop_off) AS target, tons FROM loads
    WHERE regexp_matches(pick_up, '[A-Za-z0-9]') AND regexp_matches(drop_off, '[A-Za-z0-9]')
), links AS (
    SELECT origin, target FROM trips UNION SELECT target, origin FROM trips
), reach(site, reached) AS (
    SELECT origin, origin FROM links
    UNION
    SELECT site, target FROM reach JOIN links ON origin = reached
), regions AS (
    SELECT site, min(reached) AS region_site, count(*) AS region_sites FROM reach GROUP BY site
), traffic AS (
    SELECT region_site, count(*) AS region_loads, sum(tons)::DECIMAL(20, 2) AS region_tons
    FROM trips JOIN regions ON site = origin
    GROUP BY region_site
)
SELECT * FROM regions JOIN traffic USING (region_site)
