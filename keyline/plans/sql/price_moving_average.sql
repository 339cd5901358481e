WITH t AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND share_price IS NOT NULL),
s AS (SELECT symbol, log_time, topic_partition, log_offset, share_price, shares,
             COUNT(*) OVER w20 AS n20, AVG(share_price) OVER w20 AS ap, AVG(shares) OVER w20 AS av,
             COUNT(*) OVER wp AS np, AVG(share_price) OVER wp AS pp, AVG(shares) OVER wp AS pv,
             list(share_price) OVER w20 AS lp, list(CAST(shares AS DOUBLE)) OVER w20 AS lv
      FROM t
      WINDOW w20 AS (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             wp AS (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
q AS (SELECT *, CASE WHEN np = 20 THEN (share_price / pp - 1) * 100 ELSE 0.0 END AS price_differential,
             CASE WHEN np = 20 THEN (shares / pv - 1) * 100 ELSE 0.0 END AS share_differential,
             CASE WHEN n20 = 20 THEN ap END AS current_average_price,
             CASE WHEN n20 = 20 THEN av END AS current_average_volume
      FROM s)
SELECT topic_partition, log_offset, symbol, share_price, current_average_price AS moving_average FROM q
