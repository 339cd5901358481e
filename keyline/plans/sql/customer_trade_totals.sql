WITH t AS (SELECT DISTINCT * FROM trades WHERE share_price IS NOT NULL)
SELECT customer_id, CAST(SUM(shares) AS BIGINT) AS total_shares,
       SUM(share_price * shares) AS total_price,
       CASE WHEN SUM(shares) = 0 THEN NULL ELSE SUM(share_price * shares) / SUM(shares) END AS average_price
FROM t GROUP BY customer_id
