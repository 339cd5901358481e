WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT topic_partition, log_offset, (epoch_us(purchase_date) // 1000) AS epoch_millis,
       strftime(purchase_date, '%Y-%m-%d') AS purchase_day,
       strftime(purchase_date, '%H:%M:%S') AS purchase_clock,
       strftime(purchase_date, '%Y-%m-%d %H:%M:%S') AS purchase_datetime
FROM p
