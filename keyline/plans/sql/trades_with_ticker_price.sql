WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
j AS (SELECT t.topic_partition, t.log_offset, t.symbol, t.shares, t.share_price, k.price AS ticker_price
      FROM t JOIN ticker_prices k ON k.symbol = t.symbol AND k.log_time <= t.log_time
      QUALIFY row_number() OVER (PARTITION BY t.topic_partition, t.log_offset
                                 ORDER BY k.log_time DESC, k.topic_partition DESC, k.log_offset DESC) = 1)
SELECT * FROM j WHERE ticker_price IS NOT NULL
