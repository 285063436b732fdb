-- Exact fit-sample size per source.
SELECT source, count(*) AS rows,
       CAST(floor(least(greatest(0.02 * count(*), 100000.0), count(*))) AS BIGINT) AS sample_size
FROM flow_features GROUP BY source
