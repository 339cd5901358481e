WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL),
m AS (SELECT *, string_split(regexp_replace(credit_card_number, '-+$', ''), '-') AS parts FROM p)
SELECT topic_partition, log_offset, customer_id, first_name, last_name,
       CASE WHEN len(parts) < 4 THEN 'xxxx' ELSE 'xxxx-xxxx-xxxx-' || parts[4] END AS credit_card_number,
       item_purchased, department, quantity, price, purchase_date, zip_code, store_id
FROM m
