WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND transaction_timestamp IS NOT NULL),
x AS (SELECT t.*, (epoch_us(transaction_timestamp) // 30000000) * 30000000 - k * 30000000 AS ws
      FROM t, range(0, 10) r(k)),
w AS (SELECT customer_id, symbol, industry, make_timestamp(ws) AS window_start,
             make_timestamp(ws + 300000000) AS window_end, COUNT(*) AS trade_count,
             max(transaction_timestamp) AS latest_trade
      FROM x WHERE epoch_us(transaction_timestamp) < ws + 300000000 GROUP BY ALL),
j AS (SELECT w.*, n.headline FROM w JOIN industry_news n ON n.industry = w.industry AND n.log_time <= w.latest_trade
      QUALIFY row_number() OVER (PARTITION BY w.customer_id, w.symbol, w.industry, w.window_start
                                 ORDER BY n.log_time DESC, n.topic_partition DESC, n.log_offset DESC) = 1)
SELECT customer_id, symbol, industry, window_start, window_end, trade_count, latest_trade,
       CAST(trade_count AS VARCHAR) || ' shares purchased ' || symbol || ' related news [' || headline || ']' AS message
FROM j WHERE headline IS NOT NULL
