WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL)
SELECT topic_partition, log_offset, symbol,
       COUNT(*) OVER (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count_so_far
FROM t
