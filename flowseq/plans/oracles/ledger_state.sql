-- The ledger as a set per stage, with first and last record time.
SELECT stage, path, count(*) AS entries, min(processed_at) AS first_at, max(processed_at) AS last_at
FROM ingest_ledger GROUP BY stage, path
