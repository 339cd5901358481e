WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND share_price IS NOT NULL),
held AS (
  SELECT customer_id, symbol,
         CAST(sum(CASE WHEN purchase THEN shares ELSE -shares END) AS BIGINT) AS shares_held,
         coalesce(sum(share_price * shares) FILTER (purchase), 0) AS bought_value,
         coalesce(sum(share_price * shares) FILTER (NOT purchase), 0) AS sold_value
  FROM t GROUP BY ALL),
price AS (
  SELECT symbol, price FROM ticker_prices
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1),
name AS (
  SELECT customer_id, full_name FROM account_names
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1)
SELECT customer_id, symbol, full_name AS customer_name, shares_held, bought_value, sold_value, price AS ticker_price,
       shares_held * price AS market_value, shares_held * price + sold_value - bought_value AS gain
FROM held LEFT JOIN price USING (symbol) LEFT JOIN name USING (customer_id)
