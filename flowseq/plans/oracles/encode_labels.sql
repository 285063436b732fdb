-- Class id of every row's trimmed label, -1 when unknown.
SELECT f.source, f.line_no, CAST(coalesce(c.label_id, -1) AS INTEGER) AS label_id
FROM flow_records f LEFT JOIN label_catalog c
  ON regexp_replace(f.label, '^\s+|\s+$', '', 'g') = c.label_name
