-- Classes in training windows that validation lacks.
WITH s AS (SELECT m.*, CASE WHEN ord >= (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) x) - floor(0.2 * (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) y)) THEN 'val' ELSE 'train' END AS split
  FROM (SELECT w.*, CAST(sum(1) OVER (ORDER BY source, window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS ord
  FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) w) m)
SELECT label, count(*) AS train_windows FROM s WHERE split = 'train'
  AND label NOT IN (SELECT label FROM s WHERE split = 'val')
GROUP BY label
