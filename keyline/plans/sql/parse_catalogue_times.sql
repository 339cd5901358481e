WITH m AS (SELECT DISTINCT * FROM raw_messages WHERE topic IN ('production-changes', 'watch-starts', 'watch-ends')),
t AS (SELECT topic, topic_partition, log_offset,
             CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN json_extract_string(msg_value, '$.createdAt') END AS created_text FROM m)
SELECT topic, topic_partition, log_offset, created_text,
       try_strptime(replace(created_text, chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at,
       try_strptime(replace(created_text, chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL AS valid
FROM t
