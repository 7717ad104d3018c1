-- Byte-identical values sent by two or more records.
SELECT arg_min(msg_id, (arrival_time, msg_id)) AS first_msg_id, count(*) AS copies,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       count(DISTINCT topic_partition) AS partitions
FROM sensor_messages GROUP BY value HAVING count(*) >= 2
