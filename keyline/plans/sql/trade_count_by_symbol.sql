WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL)
SELECT symbol, COUNT(*) AS trade_count FROM t GROUP BY symbol
