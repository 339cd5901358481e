WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL AND price > 5.00),
m AS (SELECT *, string_split(regexp_replace(credit_card_number, '-+$', ''), '-') AS parts FROM p)
SELECT (epoch_us(purchase_date) // 1000) AS purchase_key, topic_partition, log_offset, customer_id,
       CASE WHEN len(parts) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || parts[4] END AS credit_card_number,
       item_purchased, price, quantity
FROM m
