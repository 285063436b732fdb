-- Windows per source, true class and predicted class.
SELECT source, label, pred, count(*) AS windows FROM (SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred FROM window_scores) p GROUP BY source, label, pred
