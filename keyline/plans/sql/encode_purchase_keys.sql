WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL AND price > 5.00)
SELECT topic_partition, log_offset,
       unhex(lpad(printf('%X', (epoch_us(purchase_date) // 1000)), 16, '0')) AS msg_key,
       CAST((epoch_us(purchase_date) // 1000) AS VARCHAR) AS key_text
FROM p
