-- Rows per capture file and raw label value.
SELECT source, label, count(*) AS rows FROM flow_records GROUP BY source, label
