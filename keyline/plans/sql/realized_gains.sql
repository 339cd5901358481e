-- Shares sold beyond those held raise the debt: the lowest point of the plain balance so far.
WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND share_price IS NOT NULL AND shares >= 1),
sums AS (
  SELECT *, sum(CASE WHEN purchase THEN shares ELSE -shares END) OVER w AS balance, sum(CASE WHEN purchase THEN shares ELSE 0 END) OVER w AS bought,
         sum(CASE WHEN purchase THEN 0 ELSE shares END) OVER w AS sold
  FROM t WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY log_time, topic_partition, log_offset)),
debts AS (
  SELECT *, greatest(0, max(-balance) OVER w) AS debt
  FROM sums WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY log_time, topic_partition, log_offset)),
steps AS (
  SELECT *, debt - lag(debt, 1, 0) OVER (PARTITION BY customer_id, symbol ORDER BY log_time, topic_partition, log_offset) AS unmatched
  FROM debts),
sales AS (SELECT *, sold - debt AS upto, sold - debt - (shares - unmatched) AS since FROM steps WHERE NOT purchase),
buys AS (SELECT *, bought AS upto, bought - shares AS since FROM steps WHERE purchase)
SELECT s.topic_partition AS sale_partition, s.log_offset AS sale_offset, b.topic_partition AS buy_partition, b.log_offset AS buy_offset,
       customer_id, symbol, CAST(least(s.upto, b.upto) - greatest(s.since, b.since) AS INTEGER) AS matched_shares,
       CAST(least(s.upto, b.upto) - greatest(s.since, b.since) AS DOUBLE) * (s.share_price - b.share_price) AS gain
FROM sales s JOIN buys b USING (customer_id, symbol) WHERE least(s.upto, b.upto) > greatest(s.since, b.since)
UNION ALL
SELECT topic_partition, log_offset, NULL, NULL, customer_id, symbol, CAST(unmatched AS INTEGER), NULL FROM sales WHERE unmatched > 0
