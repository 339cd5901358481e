WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
f AS (SELECT symbol, industry FROM t
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset) = 1),
s AS (SELECT symbol, CAST(SUM(shares) AS BIGINT) AS total_shares FROM t GROUP BY symbol)
SELECT s.symbol, s.total_shares, f.industry FROM s JOIN f ON s.symbol = f.symbol
