-- uses: requested_lines
SELECT request_id, recipient, count(*) AS line_count, count(*) FILTER (late) AS late_lines,
       (sum(final_total) FILTER (late))::DECIMAL(28, 2) AS late_payout, max(created_at) FILTER (late) AS last_entry
FROM (SELECT *, created_at > requested_at AS late FROM requested_lines WHERE bounded)
GROUP BY request_id, recipient
HAVING bool_or(late)
