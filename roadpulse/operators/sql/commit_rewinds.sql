-- Commits whose next_offset is below the previous commit of the same group and partition.
SELECT commit_id, group_id, topic_partition, previous_offset, next_offset,
       previous_offset - next_offset AS rewound, committed_at
FROM (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic_partition
                                   ORDER BY committed_at, commit_id) AS previous_offset
  FROM offset_commits
) WHERE next_offset < previous_offset
