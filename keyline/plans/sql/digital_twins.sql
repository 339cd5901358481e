WITH d AS (SELECT DISTINCT * FROM turbine_states),
r AS (SELECT * FROM d WHERE topic = 'reported-state-events'),
s AS (SELECT topic_partition, log_offset, log_time, 0 AS pos, turbine_id, state_time, wind_speed_mph, power, state_type FROM r
      UNION ALL
      SELECT topic_partition, log_offset, log_time, 1 AS pos, turbine_id, state_time, wind_speed_mph, 'OFF', 'DESIRED' FROM r
      WHERE wind_speed_mph > 65 AND power = 'ON'),
i AS (SELECT * FROM s UNION ALL
      SELECT topic_partition, log_offset, log_time, 0, turbine_id, state_time, wind_speed_mph, power, state_type
      FROM d WHERE topic = 'desired-state-events'),
x AS (SELECT *, {'state_time': state_time, 'wind_speed_mph': wind_speed_mph, 'power': power, 'state_type': state_type} AS st,
             COALESCE(state_type = 'DESIRED', false) AS is_desired FROM i)
SELECT topic_partition, log_offset, pos, turbine_id,
       last_value(CASE WHEN is_desired THEN st END IGNORE NULLS) OVER w AS desired,
       last_value(CASE WHEN NOT is_desired THEN st END IGNORE NULLS) OVER w AS reported
FROM x WINDOW w AS (PARTITION BY turbine_id ORDER BY log_time, topic_partition, log_offset, pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
