WITH p AS (
  SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL
)
SELECT customer_id,
       last_name || ',' || first_name AS reward_key,
       topic_partition, log_offset, log_time,
       price * quantity AS purchase_total,
       CAST(trunc(price * quantity) AS BIGINT) AS points,
       CAST(SUM(CAST(trunc(price * quantity) AS BIGINT)) OVER (
         PARTITION BY customer_id ORDER BY log_time, topic_partition, log_offset
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_points
FROM p
