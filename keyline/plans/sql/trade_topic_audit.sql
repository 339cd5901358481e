SELECT topic_partition, COUNT(*) AS rows, COUNT(DISTINCT log_offset) AS records,
       COUNT(*) - COUNT(DISTINCT log_offset) AS copies, min(log_offset) AS min_offset,
       max(log_offset) AS max_offset,
       max(log_offset) - min(log_offset) + 1 - COUNT(DISTINCT log_offset) AS missing_offsets,
       max(log_time) AS max_log_time
FROM trades GROUP BY topic_partition
