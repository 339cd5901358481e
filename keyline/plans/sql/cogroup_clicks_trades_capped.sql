WITH records AS (
  SELECT 'click' AS kind, topic_partition, log_offset, symbol, log_time, link, click_time, NULL AS customer_id, NULL::INTEGER AS shares,
         NULL::DOUBLE AS share_price, NULL::TIMESTAMP AS transaction_timestamp, NULL::BOOLEAN AS purchase
  FROM (SELECT DISTINCT * FROM link_clicks WHERE symbol IS NOT NULL)
  UNION ALL
  SELECT 'trade', topic_partition, log_offset, symbol, log_time, NULL, NULL, customer_id, shares, share_price, transaction_timestamp, purchase
  FROM (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL)),
ticked AS (
  SELECT *, make_timestamp((epoch_us(log_time) // 3600000000 + 1) * 3600000000) AS own,
         min(log_time) FILTER (kind = 'click') OVER (PARTITION BY symbol) AS click_from,
         min(log_time) FILTER (kind = 'trade') OVER (PARTITION BY symbol) AS trade_from
  FROM records)
SELECT kind, topic_partition, log_offset,
       greatest(own, make_timestamp((epoch_us(greatest(click_from, trade_from)) // 3600000000 + 1) * 3600000000)) AS tick,
       symbol, log_time, link, click_time, customer_id, shares, share_price, transaction_timestamp, purchase
FROM ticked WHERE click_from IS NOT NULL AND trade_from IS NOT NULL
