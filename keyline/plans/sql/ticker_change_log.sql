WITH k AS (SELECT DISTINCT * FROM ticker_prices)
SELECT topic_partition, log_offset, symbol, log_time, price AS new_price,
       lag(price) OVER (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset) AS old_price,
       price IS NULL AS is_delete
FROM k
