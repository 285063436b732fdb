-- Balanced class weights of the training windows.
WITH t AS (SELECT label FROM (SELECT m.*, CASE WHEN ord >= (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) x) - floor(0.2 * (SELECT count(*) FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) y)) THEN 'val' ELSE 'train' END AS split
  FROM (SELECT w.*, CAST(sum(1) OVER (ORDER BY source, window_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS ord
  FROM (SELECT source, pos - 59 AS window_id, CAST(label AS INTEGER) AS label FROM flow_features WHERE pos >= 59) w) m) s WHERE split = 'train' AND label >= 0),
c AS (SELECT label, count(*) AS n FROM t GROUP BY label),
k AS (SELECT sum(n) AS total, count(*) AS classes, max(label) AS top FROM c)
SELECT CAST(i AS INTEGER) AS class_id, coalesce(c.n, 0) AS windows,
       CASE WHEN c.n > 0 THEN k.total / (k.classes * c.n) ELSE 0.0 END AS weight
FROM k, range(0, k.top + 1) r(i) LEFT JOIN c ON c.label = r.i
