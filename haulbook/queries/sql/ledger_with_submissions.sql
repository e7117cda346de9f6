-- uses: submission_outcomes
SELECT *, false AS is_new FROM loads
UNION ALL BY NAME
SELECT *, true AS is_new, (SELECT coalesce(max(load_id), 0) FROM loads) + row_number() OVER () AS load_id
FROM submission_outcomes WHERE outcome = 'accepted'
