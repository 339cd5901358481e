WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL)
SELECT topic_partition, log_offset, zip_code, item_purchased AS item, purchase_date AS date,
       CAST(price * quantity AS DOUBLE) AS amount
FROM p
