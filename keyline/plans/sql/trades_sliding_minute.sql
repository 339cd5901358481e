WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND transaction_timestamp IS NOT NULL)
SELECT a.topic_partition, a.log_offset, a.symbol, a.transaction_timestamp, COUNT(*) AS trades_last_minute
FROM t a JOIN t b ON a.symbol = b.symbol
 AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 60 SECOND
 AND b.transaction_timestamp <= a.transaction_timestamp
GROUP BY a.topic_partition, a.log_offset, a.symbol, a.transaction_timestamp
