WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND transaction_timestamp IS NOT NULL),
w AS (SELECT customer_id, symbol, industry,
             make_timestamp((epoch_us(transaction_timestamp) // 60000000) * 60000000) AS window_start,
             COUNT(*) AS summary_count
      FROM t GROUP BY ALL),
c AS (SELECT symbol, company_name FROM companies
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_offset DESC) = 1),
n AS (SELECT customer_id, full_name FROM account_names
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1)
SELECT w.customer_id, w.symbol, w.industry, w.window_start, w.window_start + INTERVAL 1 MINUTE AS window_end,
       w.summary_count, c.company_name, n.full_name AS customer_name
FROM w LEFT JOIN c ON w.symbol = c.symbol LEFT JOIN n ON w.customer_id = n.customer_id
