-- Epoch seconds per row of files that carry times.
SELECT source, line_no, timestamp,
       coalesce(CAST(epoch(t) AS BIGINT), 1514764800) AS epoch_seconds, t IS NULL AS defaulted
FROM (SELECT source, line_no, timestamp, CASE WHEN regexp_full_match(timestamp, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)')
          THEN try_strptime(timestamp, '%d/%m/%Y %I:%M:%S %p') END AS t FROM flow_records)
WHERE source IN (SELECT source FROM flow_records GROUP BY source HAVING count(timestamp) > 0)
