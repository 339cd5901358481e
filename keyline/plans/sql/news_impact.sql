WITH news AS (SELECT DISTINCT topic_partition, log_offset, industry, log_time AS news_time FROM industry_news WHERE headline IS NOT NULL),
t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND transaction_timestamp IS NOT NULL AND share_price > 0 AND shares > 0),
met AS (
  SELECT n.*, t.symbol, t.shares, t.shares * t.share_price AS value, t.transaction_timestamp >= n.news_time AS after
  FROM news n LEFT JOIN t ON t.industry = n.industry AND t.transaction_timestamp >= n.news_time - INTERVAL 1 HOUR
                          AND t.transaction_timestamp < n.news_time + INTERVAL 1 HOUR),
symbols AS (
  SELECT topic_partition, log_offset, industry, news_time, symbol,
         sum(shares) FILTER (NOT after) AS b, sum(shares) FILTER (after) AS a,
         sum(value) FILTER (NOT after) AS vb, sum(value) FILTER (after) AS va
  FROM met GROUP BY ALL)
SELECT topic_partition, log_offset, industry, news_time, CAST(coalesce(sum(b), 0) AS BIGINT) AS volume_before,
       CAST(coalesce(sum(a), 0) AS BIGINT) AS volume_after, avg(((va / a) / (vb / b) - 1) * 100) AS price_change
FROM symbols GROUP BY ALL
