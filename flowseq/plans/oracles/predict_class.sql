-- Predicted class and its name per window.
SELECT p.source, p.window_id, p.pred, coalesce(c.label_name, CAST(p.pred AS VARCHAR)) AS pred_name
FROM (SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred FROM window_scores) p LEFT JOIN label_catalog c ON p.pred = c.label_id
