WITH timed AS (
    SELECT topic, instant, (epoch_us(broker_time) - epoch_us(instant)) / 1e6 AS lag,
           max(instant) OVER (
               PARTITION BY topic, partition_no ORDER BY offset_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM payload_fields
    WHERE field = 'timestamp' AND decodes
)
SELECT topic, count(*) AS timed_count, count(*) FILTER (lag > 600) AS late_count,
       count(*) FILTER (instant < newest - INTERVAL 10 MINUTE) AS behind_count,
       quantile_disc(lag, 0.5) AS p50_lag, quantile_disc(lag, 0.99) AS p99_lag, max(lag) AS max_lag
FROM timed
GROUP BY topic
