WITH tv AS (SELECT CASE WHEN json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.id') AS BIGINT) END AS title_id, json_extract_string(msg_value, '$.title') AS title,
              CASE WHEN json_type(msg_value, '$.onSchedule') = 'BOOLEAN' THEN CAST(json_extract_string(msg_value, '$.onSchedule') AS BOOLEAN) END AS on_schedule,
              log_time, topic_partition, log_offset
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'titles') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')
SELECT title_id, title, on_schedule FROM tv WHERE title_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1
