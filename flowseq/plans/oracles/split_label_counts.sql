-- Windows per split and class after the top-up, with blocks due.
WITH s AS (SELECT m.*, CASE WHEN ord >= (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) x) - floor(0.2 * (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) y)) THEN 'val' ELSE 'train' END AS split
  FROM (SELECT w.*, CAST(sum(1) OVER (ORDER BY source, window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS ord
  FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) w) m),
q AS (SELECT CAST(greatest(100, floor(0.005 * count(*))) AS BIGINT) AS quota FROM s WHERE split = 'val'),
m AS (SELECT label, count(*) AS n FROM s WHERE split = 'train' AND label NOT IN (SELECT label FROM s WHERE split = 'val')
      GROUP BY label),
moves AS (SELECT label, least((SELECT quota FROM q), n // 2) AS moved FROM m),
base AS (SELECT split, label, count(*) AS windows FROM s GROUP BY split, label),
after AS (
  SELECT b.split, b.label, b.windows - CASE WHEN b.split = 'train' THEN coalesce(mv.moved, 0) ELSE 0 END AS windows
  FROM base b LEFT JOIN moves mv ON b.label = mv.label
  UNION ALL SELECT 'val', label, moved FROM moves),
tot AS (SELECT split, label, sum(windows) AS windows FROM after GROUP BY split, label HAVING sum(windows) > 0)
SELECT split, label, CAST(windows AS BIGINT) AS windows,
       CAST(CASE WHEN split = 'train' AND windows >= 200 AND windows < 50000 THEN (50000 - windows) // 200 ELSE 0 END AS BIGINT) AS blocks
FROM tot
