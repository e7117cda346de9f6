-- uses: resolve_names
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', submitted_at))) AS hour_start, count(*) AS tickets,
       count(*) FILTER (delivery_date IS NULL OR truck_number IS NULL OR ticket_number IS NULL
                        OR pick_up IS NULL OR drop_off IS NULL OR tons IS NULL) AS incomplete,
       count(*) FILTER (resolved.driver_name = 'Unknown') AS unmatched,
       count(*) FILTER (timezone('UTC', submitted_at)::DATE - delivery_date > 7) AS overdue
FROM raw_tickets JOIN resolve_names resolved USING (ingest_seq)
WHERE submitted_at IS NOT NULL
GROUP BY ALL
