-- The ledger with the corrections that are valid on the given tables, and with the accepted tickets.
-- uses: corrected_ledger, ingest_loads
SELECT *, false AS is_new FROM corrected_ledger
UNION ALL BY NAME
FROM ingest_loads WHERE is_new
