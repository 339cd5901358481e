WITH p AS (SELECT DISTINCT * FROM purchases WHERE credit_card_number IS NOT NULL),
c AS (SELECT * FROM p WHERE lower(department) = 'coffee'),
e AS (SELECT * FROM p WHERE lower(department) = 'electronics')
SELECT c.customer_id, c.topic_partition AS coffee_partition, c.log_offset AS coffee_offset,
       e.topic_partition AS electronics_partition, e.log_offset AS electronics_offset,
       list_filter([c.item_purchased, e.item_purchased], lambda x: x IS NOT NULL) AS items_purchased,
       c.price + e.price AS total_amount,
       c.purchase_date AS first_purchase_time, e.purchase_date AS second_purchase_time
FROM c JOIN e ON c.customer_id = e.customer_id
 AND e.purchase_date >= c.purchase_date - INTERVAL 20 MINUTE
 AND e.purchase_date <= c.purchase_date + INTERVAL 5 SECOND
