WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND transaction_timestamp IS NOT NULL),
g AS (SELECT customer_id, symbol, industry, transaction_timestamp AS ts,
             CASE WHEN lag(transaction_timestamp) OVER w IS NULL
                    OR transaction_timestamp - lag(transaction_timestamp) OVER w > INTERVAL 15 SECOND
                  THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY customer_id, symbol, industry ORDER BY transaction_timestamp)),
h AS (SELECT *, SUM(brk) OVER (PARTITION BY customer_id, symbol, industry ORDER BY ts, brk DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, symbol, industry, min(ts) AS session_start, max(ts) AS session_end, COUNT(*) AS trade_count
FROM h GROUP BY customer_id, symbol, industry, sid
