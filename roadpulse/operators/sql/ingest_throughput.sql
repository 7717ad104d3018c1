-- Records per second between the first and last arrival, per partition and (NULL partition) overall.
WITH g AS (
  SELECT topic_partition, count(*) AS messages, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
         epoch_us(max(arrival_time)) - epoch_us(min(arrival_time)) AS us
  FROM sensor_messages GROUP BY ROLLUP (topic_partition)
)
SELECT topic_partition, messages, first_arrival, last_arrival, us / 1e6 AS elapsed_seconds,
       CASE WHEN us = 0 THEN 0.0
            ELSE CAST((CAST(messages AS HUGEINT) * 200000000 + us) // (2 * us) AS DOUBLE) / 100 END AS throughput
FROM g
