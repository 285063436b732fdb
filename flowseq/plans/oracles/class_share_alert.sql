-- Share of each source's windows per predicted class, with alerts.
WITH counts AS (SELECT source, pred, count(*) AS windows FROM (SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred FROM window_scores) p GROUP BY source, pred)
SELECT source, pred, windows, windows / sum(windows) OVER (PARTITION BY source) AS share,
       windows / sum(windows) OVER (PARTITION BY source) > 0.3 AS alert
FROM counts
