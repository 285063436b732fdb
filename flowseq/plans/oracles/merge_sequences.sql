-- All windows numbered by source name, then window id.
SELECT source, window_id, ord, label FROM (SELECT w.*, CAST(sum(1) OVER (ORDER BY source, window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS ord
  FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) w) m
