-- Parsed and defaulted timestamps per capture file.
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE timestamp IS NULL) AS missing,
       count(*) FILTER (WHERE t IS NULL) AS defaulted,
       count(t) AS parsed,
       min(t) AS first_time, max(t) AS last_time
FROM (SELECT source, timestamp, CASE WHEN regexp_full_match(timestamp, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)')
          THEN try_strptime(timestamp, '%d/%m/%Y %I:%M:%S %p') END AS t FROM flow_records)
GROUP BY source
