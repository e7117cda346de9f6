-- New loads are numbered after the old ones, in order of arrival.
-- uses: accepted_tickets
SELECT ticket_number, load_id, is_new, company_name, driver_name, delivery_date, truck_number, material, pick_up,
       drop_off, tons, ticket_image_url, statement_date, raw_driver_name, raw_company_name
FROM (
    SELECT *, false AS is_new FROM loads
    UNION ALL BY NAME
    SELECT *, true AS is_new,
           row_number() OVER (ORDER BY ingest_seq) + (SELECT coalesce(max(load_id), 0) FROM loads) AS load_id
    FROM accepted_tickets
)
