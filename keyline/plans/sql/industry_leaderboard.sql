WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
f AS (SELECT symbol, industry FROM t
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset) = 1),
v AS (SELECT t.symbol, CAST(SUM(shares) AS BIGINT) AS total_shares, any_value(f.industry) AS industry
      FROM t JOIN f ON t.symbol = f.symbol GROUP BY t.symbol),
r AS (SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY total_shares DESC, symbol) AS INTEGER) AS rank,
             symbol, total_shares FROM v)
SELECT industry,
       string_agg(CAST(rank AS VARCHAR) || ')' || symbol || ':' || format('{:,}', total_shares) || ' ', '' ORDER BY rank) AS leaderboard
FROM r WHERE rank <= 5 GROUP BY industry
