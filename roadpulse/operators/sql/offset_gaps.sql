-- Runs of offsets missing between each partition's least and greatest stored offset.
SELECT topic_partition, topic_offset + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - topic_offset - 1 AS missing
FROM (
  SELECT topic_partition, topic_offset,
         lead(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS next_offset
  FROM sensor_messages
) WHERE next_offset - topic_offset > 1
