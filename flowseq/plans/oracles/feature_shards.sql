-- Shards of at most 900,000 consecutive positions per source.
SELECT source, CAST(pos // 900000 + 1 AS INTEGER) AS shard, count(*) AS rows, min(pos) AS first_pos, max(pos) AS last_pos
FROM flow_features GROUP BY source, pos // 900000
