-- Dense position of every row in its file, in time order.
SELECT source, pos, line_no, e AS epoch_seconds FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY e, line_no) - 1 AS pos
  FROM (SELECT *, coalesce(CAST(epoch(CASE WHEN regexp_full_match(timestamp, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)')
          THEN try_strptime(timestamp, '%d/%m/%Y %I:%M:%S %p') END) AS BIGINT), 1514764800) AS e FROM flow_records)) o
