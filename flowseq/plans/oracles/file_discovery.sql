-- .csv files directly inside the capture folder, named by stem.
SELECT path, stem, length FROM (SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS stem, length, header
  FROM source_files
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/capture/raw'
    AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv') f
