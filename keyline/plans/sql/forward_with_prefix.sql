WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL)
SELECT 'new-' || symbol AS out_key, topic_partition, log_offset, shares, share_price, transaction_timestamp FROM t
