WITH d AS (SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL),
t AS (SELECT *, lead(log_time) OVER (PARTITION BY symbol ORDER BY log_time, topic_partition, log_offset) AS next_time FROM d),
ticks AS (SELECT make_timestamp(x) AS tick
          FROM (SELECT min(epoch_us(log_time)) AS lo, max(epoch_us(log_time)) AS hi FROM trades) b,
               range((b.lo // 3600000000 + 1) * 3600000000, (b.hi // 3600000000 + 1) * 3600000000 + 1, 3600000000) r(x))
SELECT k.tick, '[NEXT-KEY]' || t.symbol AS store_key, t.topic_partition, t.log_offset, t.shares, t.share_price
FROM ticks k JOIN t ON t.log_time < k.tick AND (t.next_time IS NULL OR k.tick <= t.next_time)
