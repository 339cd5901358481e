WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND transaction_timestamp IS NOT NULL),
c AS (SELECT DISTINCT * FROM link_clicks WHERE symbol IS NOT NULL),
td AS (SELECT symbol, CAST(transaction_timestamp AS DATE) AS day, COUNT(*) AS trade_count,
              CAST(COALESCE(SUM(CASE WHEN purchase THEN shares END), 0) AS BIGINT) AS shares_bought,
              CAST(COALESCE(SUM(CASE WHEN NOT purchase THEN shares END), 0) AS BIGINT) AS shares_sold,
              SUM(share_price * shares) / NULLIF(SUM(CASE WHEN share_price IS NOT NULL THEN shares END), 0) AS vwap
       FROM t GROUP BY ALL),
cd AS (SELECT symbol, CAST(click_time AS DATE) AS day, COUNT(*) AS click_count FROM c GROUP BY ALL),
co AS (SELECT symbol, company_name FROM companies
       QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_offset DESC) = 1)
SELECT COALESCE(td.symbol, cd.symbol) AS symbol, COALESCE(td.day, cd.day) AS day,
       COALESCE(td.trade_count, 0) AS trade_count, COALESCE(td.shares_bought, 0) AS shares_bought,
       COALESCE(td.shares_sold, 0) AS shares_sold, td.vwap, COALESCE(cd.click_count, 0) AS click_count,
       co.company_name
FROM td FULL OUTER JOIN cd ON td.symbol = cd.symbol AND td.day = cd.day
LEFT JOIN co ON co.symbol = COALESCE(td.symbol, cd.symbol)
