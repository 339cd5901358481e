WITH k AS (SELECT * FROM ticker_prices
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1)
SELECT symbol, price, log_time FROM k WHERE price IS NOT NULL
