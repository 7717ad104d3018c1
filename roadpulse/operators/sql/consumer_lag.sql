-- Each group's position, partition end and records at or after the position.
WITH latest AS (
  SELECT group_id, topic_partition,
         arg_max(next_offset, (committed_at, commit_id)) AS position,
         arg_max(committed_at, (committed_at, commit_id)) AS last_commit
  FROM offset_commits GROUP BY group_id, topic_partition
)
SELECT l.group_id, l.topic_partition, l.position,
       (SELECT max(topic_offset) + 1 FROM sensor_messages m WHERE m.topic_partition = l.topic_partition) AS end_offset,
       (SELECT count(*) FROM sensor_messages m
         WHERE m.topic_partition = l.topic_partition AND m.topic_offset >= l.position) AS lag,
       l.last_commit
FROM latest l
