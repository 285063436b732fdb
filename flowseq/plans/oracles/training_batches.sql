-- Consecutive batches of 2,048 training windows, 4 per step.
SELECT ord // 2048 AS batch, ord // 2048 // 4 AS step, count(*) AS windows, min(ord) AS first_t, max(ord) AS last_t
FROM (SELECT m.*, CASE WHEN ord >= (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) x) - floor(0.2 * (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) y)) THEN 'val' ELSE 'train' END AS split
  FROM (SELECT w.*, CAST(sum(1) OVER (ORDER BY source, window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS ord
  FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) w) m) s WHERE split = 'train' GROUP BY ord // 2048
