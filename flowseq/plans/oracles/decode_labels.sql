-- Class names of scored windows' labels.
SELECT w.source, w.window_id, w.label, coalesce(c.label_name, CAST(w.label AS VARCHAR)) AS label_name
FROM window_scores w LEFT JOIN label_catalog c ON w.label = c.label_id
