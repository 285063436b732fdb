-- Distinct true and predicted classes per source.
SELECT source, count(DISTINCT label) AS true_classes, count(DISTINCT pred) AS pred_classes,
       count(DISTINCT label) >= 2 AS truth_ok, count(DISTINCT pred) >= 2 AS pred_ok
FROM (SELECT *, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred FROM window_scores) p GROUP BY source
