-- Records at or after the lake-lander group's latest committed position per partition.
WITH latest AS (
  SELECT topic_partition, arg_max(next_offset, (committed_at, commit_id)) AS position
  FROM offset_commits WHERE group_id = 'lake-lander' GROUP BY topic_partition
)
SELECT m.msg_id, m.topic_partition, m.topic_offset, m.arrival_time
FROM sensor_messages m LEFT JOIN latest l ON m.topic_partition = l.topic_partition
WHERE l.position IS NULL OR m.topic_offset >= l.position
