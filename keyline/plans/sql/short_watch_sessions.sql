WITH s AS (SELECT topic_partition, log_offset, CASE WHEN json_type(msg_value, '$.sessionId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.sessionId') AS INTEGER) END AS session_id,
            json_extract_string(msg_value, '$.titleId') AS title_id, try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at
     FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'watch-starts') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' AND try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL), e AS (SELECT topic_partition, log_offset, CASE WHEN json_type(msg_value, '$.sessionId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.sessionId') AS INTEGER) END AS session_id,
            json_extract_string(msg_value, '$.titleId') AS title_id, try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at
     FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'watch-ends') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' AND try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL)
SELECT s.topic_partition AS start_partition, s.log_offset AS start_offset, e.topic_partition AS end_partition,
       e.log_offset AS end_offset, s.title_id, s.session_id
FROM s JOIN e ON s.session_id = e.session_id
 AND e.created_at >= s.created_at - INTERVAL 2 MINUTE AND e.created_at <= s.created_at + INTERVAL 2 MINUTE
