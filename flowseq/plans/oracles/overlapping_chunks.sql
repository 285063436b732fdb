-- Full chunks of 15,000 windows starting every 7,500.
WITH w AS (SELECT source, greatest(count(*) - 59, 0) AS windows FROM flow_features GROUP BY source)
SELECT source, CAST(c AS INTEGER) AS chunk, c * 7500 AS first_window, c * 7500 + 14999 AS last_window
FROM w, range(0, CASE WHEN windows >= 15000 THEN (windows - 15000) // 7500 + 1 ELSE 0 END) r(c)
