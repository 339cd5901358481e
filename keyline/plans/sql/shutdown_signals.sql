WITH d AS (SELECT DISTINCT * FROM turbine_states),
r AS (SELECT * FROM d WHERE topic = 'reported-state-events'),
s AS (SELECT topic_partition, log_offset, log_time, 0 AS pos, turbine_id, state_time, wind_speed_mph, power, state_type FROM r
      UNION ALL
      SELECT topic_partition, log_offset, log_time, 1 AS pos, turbine_id, state_time, wind_speed_mph, 'OFF', 'DESIRED' FROM r
      WHERE wind_speed_mph > 65 AND power = 'ON')
SELECT topic_partition, log_offset, pos, turbine_id, state_time, wind_speed_mph, power, state_type FROM s
