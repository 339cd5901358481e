SELECT DISTINCT topic_partition, log_offset, log_time, symbol, sector, industry, shares, share_price,
       customer_id, transaction_timestamp, purchase
FROM trades
