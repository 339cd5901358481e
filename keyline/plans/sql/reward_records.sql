WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL)
SELECT topic_partition, log_offset, customer_id, last_name || ',' || first_name AS reward_key,
       price * quantity AS purchase_total, CAST(trunc(price * quantity) AS BIGINT) AS reward_points
FROM p
