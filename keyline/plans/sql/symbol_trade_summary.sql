WITH a AS (SELECT max(transaction_timestamp) AS as_of FROM trades),
t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
g AS (SELECT symbol, SUM(share_price) AS amount,
             CAST(COALESCE(SUM(CASE WHEN purchase THEN shares END), 0) AS BIGINT) AS shares_purchased,
             CAST(COALESCE(SUM(CASE WHEN NOT purchase THEN shares END), 0) AS BIGINT) AS shares_sold,
             max(transaction_timestamp) AS last_updated
      FROM t GROUP BY symbol)
SELECT symbol, amount, shares_purchased, shares_sold, last_updated,
       (a.as_of - last_updated) <= INTERVAL 1 HOUR AS recently_updated
FROM g, a
