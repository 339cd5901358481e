WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT topic_partition, log_offset, customer_id, department,
       CASE WHEN lower(department) = 'coffee' THEN 'coffee' ELSE 'electronics' END AS route
FROM p WHERE lower(department) IN ('coffee', 'electronics')
