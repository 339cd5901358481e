WITH r AS (
  SELECT DISTINCT * FROM turbine_states WHERE topic = 'reported-state-events'),
told AS (
  SELECT *, coalesce(wind_speed_mph > 65, false) AND power = 'ON' AS ordered FROM r
  WHERE power = 'OFF' OR (wind_speed_mph > 65 AND power = 'ON')),
numbered AS (
  SELECT *, sum(CASE WHEN power = 'OFF' THEN 1 ELSE 0 END) OVER (
    PARTITION BY turbine_id ORDER BY log_time, topic_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stops
  FROM told)
SELECT arg_min(topic_partition, (log_time, topic_partition, log_offset)) FILTER (ordered) AS start_partition,
       arg_min(log_offset, (log_time, topic_partition, log_offset)) FILTER (ordered) AS start_offset, turbine_id,
       min(log_time) FILTER (ordered) AS started_at, min(log_time) FILTER (NOT ordered) AS stopped_at,
       count(*) FILTER (ordered) AS order_count, max(wind_speed_mph) FILTER (ordered) AS peak_wind
FROM numbered GROUP BY turbine_id, coalesce(stops, 0) HAVING order_count > 0
