-- Softmax of each window's logits.
SELECT source, window_id,
       list_transform(logits, lambda x: exp(x - list_max(logits))
                      / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs
FROM window_scores
