-- Header fields and their clean names.
SELECT path, CAST(i - 1 AS INTEGER) AS position, raw,
       lower(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[^a-zA-Z0-9]', '_', 'g')) AS name
FROM (SELECT path, unnest(string_split(header, ',')) AS raw, generate_subscripts(string_split(header, ','), 1) AS i
      FROM source_files WHERE header IS NOT NULL)
