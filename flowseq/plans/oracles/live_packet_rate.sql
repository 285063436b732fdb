-- Packets per one-second window.
SELECT time_bucket(INTERVAL 1 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 1 SECOND, ts) + INTERVAL 1 SECOND AS window_end, count(*) AS packets
FROM packet_log GROUP BY 1
