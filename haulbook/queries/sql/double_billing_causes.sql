-- uses: priced_lines
WITH repeated AS (
    SELECT count(*) - 1 AS extra, sum(final_total) - max(final_total) AS again,
           [list(driver_id), list(fsc_id), list(driver_fee_id), list(company_fee_id)] AS sources
    FROM priced_lines
    GROUP BY load_id
    HAVING count(*) > 1
), named AS (
    SELECT *, [if(list_unique(ids) > 1, array_to_string(list_sort(list_distinct(ids)), ','), NULL)
               FOR ids IN sources] AS clashes
    FROM repeated
)
SELECT clashes[1] AS driver_twins, clashes[2] AS surcharge_overlap, clashes[3] AS driver_fee_overlap,
       clashes[4] AS company_fee_overlap, count(*) AS loads, sum(extra)::BIGINT AS extra_lines,
       sum(again)::DECIMAL(28, 2) AS paid_again
FROM named
GROUP BY ALL
