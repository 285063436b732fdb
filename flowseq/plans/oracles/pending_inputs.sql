-- Discovered files each stage has not recorded in the ledger.
SELECT s.stage, f.path
FROM (SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS stem, length, header
  FROM source_files
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/capture/raw'
    AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv') f CROSS JOIN (VALUES ('cleaning'), ('features'), ('sequences')) s(stage)
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.stage = s.stage AND l.path = f.path)
