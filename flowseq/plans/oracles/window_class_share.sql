-- Share of each file's 60-row windows per true class (label of the last row).
WITH ends AS (
  SELECT source, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY e, line_no) - 1 AS pos
  FROM (SELECT *, coalesce(CAST(epoch(CASE WHEN regexp_full_match(timestamp, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)')
          THEN try_strptime(timestamp, '%d/%m/%Y %I:%M:%S %p') END) AS BIGINT), 1514764800) AS e FROM flow_records)) o WHERE pos >= 59),
counts AS (SELECT source, label, count(*) AS windows FROM ends GROUP BY source, label)
SELECT source, label, windows, windows / sum(windows) OVER (PARTITION BY source) AS share,
       windows / sum(windows) OVER (PARTITION BY source) > 0.3 AS alert
FROM counts
