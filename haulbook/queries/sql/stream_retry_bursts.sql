-- uses: parse_tickets
WITH submissions AS (
    SELECT DISTINCT submission_id, received_at, ticket_number
    FROM ticket_payloads JOIN parse_tickets USING (submission_id)
    WHERE ticket_number != ''
), openers AS (
    SELECT ticket_number, received_at AS first_at
    FROM submissions
    QUALIFY coalesce(
        epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY ticket_number ORDER BY received_at))
        > 600_000_000, true
    )
)
SELECT submissions.ticket_number, first_at, max(received_at) AS last_at, count(*) AS submissions
FROM submissions ASOF JOIN openers ON submissions.ticket_number = openers.ticket_number AND received_at >= first_at
GROUP BY ALL
HAVING count(*) > 1
